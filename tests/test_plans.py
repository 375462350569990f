"""Plan shapes that the design relies on, read from Spark's physical plans."""

from __future__ import annotations

import pytest

from support import data_folder
from tessera.plans import profiling, text, wrangling


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


WRANGLING = [
    wrangling.facet_filter_vehicles, wrangling.facet_counts_vehicles, wrangling.edit_status_values, wrangling.clean_contact_text,
    wrangling.parse_signup_dates, wrangling.split_updated_at, wrangling.vehicle_math_transforms, wrangling.cast_amount,
    wrangling.cluster_company_fingerprint, wrangling.cluster_company_ngram, wrangling.cluster_make_levenshtein,
    profiling.contact_column_profile, profiling.vehicle_numeric_summary,
]


@pytest.mark.parametrize("job", WRANGLING, ids=[j.__name__ for j in WRANGLING])
def test_wrangling_plans_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, data_folder("sf0.001")))
    assert "EvalPython" not in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_facets_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(wrangling.facet_filter_vehicles(spark, data_folder("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for pushed in ("StringStartsWith(make,K)", "GreaterThan(weight,1500.0)", "LessThan(listed_at", "IsNull(fuel_type)"):
        assert pushed in plan


def test_document_frequency_reuses_term_counts(spark):
    folder = data_folder("sf0.01")
    df = text.review_tf_idf(spark, folder)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate explode") == 1 or "ReusedExchange" in plan
