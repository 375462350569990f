"""Wrangling jobs over the contact list and the vehicle listings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import dates, numbers, text
from tessera.operators import cluster, columns, edits, ordering
from tessera.operators.facets import (
    NumericFacet,
    TextFacet,
    TimelineFacet,
    ValidityFacet,
    ValueFacet,
    apply_facets,
    facet_refresh,
    facet_value_counts,
)
from tessera.plans import recipe
from tessera.session import job_dir
from tessera.sources.tables import read_table


def _contacts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contacts_raw")


def _vehicles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vehicles")


# ---- value clustering -------------------------------------------------------------

def cluster_company_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of company spellings sharing a word fingerprint."""
    return cluster.cluster_fingerprint(_contacts(spark, folder), "company")


def cluster_company_ngram(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of company spellings sharing a character-bigram key."""
    return cluster.cluster_ngram(_contacts(spark, folder), "company", 2)


def cluster_make_levenshtein(spark: SparkSession, folder: str) -> DataFrame:
    """Each rare make spelling pointed to its closest more frequent spelling (distance <= 2)."""
    return cluster.cluster_levenshtein(_vehicles(spark, folder), "make", 2)


def replace_company_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Company spellings replaced by their fingerprint cluster's recommended value."""
    df = _contacts(spark, folder)
    mapping = cluster.cluster_map(cluster.cluster_fingerprint(df, "company"))
    return edits.replace_by_map(df.select("row_key", "company"), "company", mapping)


def contact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Rows describing the same contact: same name, company fingerprint and e-mail."""
    df = _contacts(spark, folder)
    parts = [F.lower(F.trim("full_name")), text.fingerprint(F.col("company")), F.lower(F.trim("email"))]
    return cluster.duplicate_groups(df, "row_key", parts)


def contact_master_list(spark: SparkSession, folder: str) -> DataFrame:
    """One record per contact, with the newest known value of every field."""
    parts = [F.lower(F.trim("full_name")), text.fingerprint(F.col("company")), F.lower(F.trim("email"))]
    return cluster.merge_duplicates(_contacts(spark, folder), "row_key", parts, "updated_at")


# ---- facets and edits -------------------------------------------------------------

VEHICLE_FACETS = [
    TextFacet("make", "starts", "K"),
    ValueFacet("fuel_type", ["petrol", "null"]),
    NumericFacet("weight", 1500, 3000),
    TimelineFacet("listed_at", dt.date(2023, 6, 1), dt.date(2025, 6, 1)),
    ValidityFacet("mpg"),
]


def facet_filter_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles passing a text, value, numeric, timeline and validity facet."""
    return apply_facets(_vehicles(spark, folder), VEHICLE_FACETS)


def facet_counts_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Value counts of each facet column among rows passing the other facets."""
    facets = [
        ValueFacet("origin", ["north", "east"]),
        ValueFacet("transmission", ["manual"]),
        ValueFacet("fuel_type", ["petrol", "diesel"]),
    ]
    return facet_value_counts(_vehicles(spark, folder), facets, ["origin", "transmission", "fuel_type"])


REFRESH_FACETS = [
    ValueFacet("origin", ["north", "east"]),
    NumericFacet("weight", 1500, 3000),
    TimelineFacet("listed_at", dt.date(2023, 6, 1), dt.date(2025, 6, 1)),
    ValidityFacet("mpg"),
]


def facet_refresh_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """All facets refreshed at once: value counts, numeric and time bounds, validity counts,
    each among the rows passing the other facets."""
    return facet_refresh(_vehicles(spark, folder), REFRESH_FACETS)


def edit_status_values(spark: SparkSession, folder: str) -> DataFrame:
    """'Active' to 'active' everywhere; missing status to 'unknown' where the city is known."""
    df = _contacts(spark, folder)
    df = edits.edit_all(df, "status", "Active", "active")
    df = edits.edit_all(df, "status", edits.NULL_TARGET, "unknown", [ValidityFacet("city")])
    return df.select("row_key", "status")


def edit_company_cell(spark: SparkSession, folder: str) -> DataFrame:
    """One company cell edited by row key when it still holds the expected text."""
    df = edits.edit_cell(_contacts(spark, folder), "row_key", 50000000002, "company", "Lumo Labs", "Lumo Laboratories")
    return df.select("row_key", "company")


def initcap_active_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Initial capitals on name and city of active contacts only."""
    df = _contacts(spark, folder)
    active = [TextFacet("status", "is", "active", ignore_case=True, trim=True)]
    return edits.apply_where(df, ["full_name", "city"], F.initcap, active).select("row_key", "full_name", "city")


def fill_vehicle_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls filled with typed constants; NaN left as it is."""
    df = edits.fill_null(_vehicles(spark, folder), {"fuel_type": "unknown", "cylinders": 0, "horsepower": 0.0})
    return df.select("vehicle_id", "fuel_type", "cylinders", "horsepower")


def drop_powerful_keep_null(spark: SparkSession, folder: str) -> DataFrame:
    """Vehicles without horsepower above 300; unknown horsepower kept."""
    df = _vehicles(spark, folder)
    return edits.drop_rows(df, F.col("horsepower") > 300, column="horsepower", keep_null=True).select("vehicle_id", "horsepower")


def message_rows_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Conversation id, time and text of messages, rows with a null among them dropped."""
    df = read_table(spark, folder, "messages").select("message_id", "conversation_id", "sent_at", "body")
    return df.dropna(subset=["conversation_id", "sent_at", "body"])


# ---- column operations --------------------------------------------------------------

def cast_amount(spark: SparkSession, folder: str) -> DataFrame:
    """amount text read as a double without failing on bad values."""
    df = _contacts(spark, folder).select("row_key", "amount")
    return df.withColumn("amount_double", numbers.text_to_double(F.col("amount")))


def nest_company_city_status(spark: SparkSession, folder: str) -> DataFrame:
    """Company, city and status joined to one bracketed label."""
    df = _contacts(spark, folder)
    return df.select("row_key", columns.nest_columns(["company", "city", "status"], " | ", "[", "]").alias("label"))


def unnest_signup_date(spark: SparkSession, folder: str) -> DataFrame:
    """signup_date split on '/' into three columns after it."""
    df = _contacts(spark, folder).select("row_key", "signup_date")
    return columns.unnest_column(df, "signup_date", "/", 3)


def clean_contact_text(spark: SparkSession, folder: str) -> DataFrame:
    """Company white space normalised, notes stripped of symbols, names in initial capitals."""
    df = _contacts(spark, folder)
    return df.select(
        "row_key",
        text.collapse_ws(text.trim_ws(F.col("company"))).alias("company"),
        text.clean_symbols(F.col("notes")).alias("notes"),
        F.initcap("full_name").alias("full_name"),
    )


def split_phone(spark: SparkSession, folder: str) -> DataFrame:
    """phone split after its fourth character."""
    return columns.split_at_position(_contacts(spark, folder).select("row_key", "phone"), "phone", 4)


def parse_signup_dates(spark: SparkSession, folder: str) -> DataFrame:
    """signup_date text parsed day first into New_signup_date."""
    df = _contacts(spark, folder).select("row_key", "signup_date")
    return columns.place_after(df, "signup_date", {"New_signup_date": dates.parse_date(F.col("signup_date"), "DMY")})


def split_updated_at(spark: SparkSession, folder: str) -> DataFrame:
    """updated_at split into date, 12-hour time and calendar parts."""
    df = columns.split_datetime(_contacts(spark, folder).select("row_key", "updated_at"), "updated_at")
    return df.drop("updated_at")


def vehicle_math_transforms(spark: SparkSession, folder: str) -> DataFrame:
    """Regression inputs replaced by square, cube, quartic, root, log and exponent transforms."""
    df = _vehicles(spark, folder)
    mapping = {
        "square": ["acceleration"], "cube": ["cylinders"], "quartic": ["model_year"],
        "sqrt": ["horsepower"], "log10": ["weight"], "exp": ["displacement"],
    }
    out = columns.transform_columns(df, mapping, scale={"displacement": 1000.0})
    return out.select("vehicle_id", "acceleration", "cylinders", "model_year", "horsepower", "weight", "displacement")


def vehicles_by_mpg_page(spark: SparkSession, folder: str) -> DataFrame:
    """Positions 101 to 200 of vehicles by mpg (desc), weight, vehicle_id."""
    df = _vehicles(spark, folder).select("vehicle_id", "mpg", "weight")
    page = ordering.sorted_range(df, [("mpg", "desc"), ("weight", "asc"), ("vehicle_id", "asc")], 101, 200)
    return page.select("position", "vehicle_id", "mpg", "weight")


# ---- recipes -------------------------------------------------------------------------

# The contact-list cleaning recipe: ordered verbs with their parameters.
CONTACT_RECIPE = [
    {"verb": "drop_rows", "facets": [{"type": "text", "column": "status", "mode": "is", "value": "closed", "ignore_case": True, "trim": True}]},
    {"verb": "trim_ws", "columns": ["company"]},
    {"verb": "collapse_ws", "columns": ["company"]},
    {"verb": "edit_all", "column": "company", "old": "(NULL)", "new": "unknown"},
    {"verb": "parse_date", "column": "signup_date", "order": "DMY", "output": "signup_day"},
    {"verb": "to_number", "column": "amount", "output": "amount_value", "signs": "-"},
]


def replay_recipe_job(spark: SparkSession, folder: str, table: str, steps: list[dict], dataset_name: str) -> DataFrame:
    """Replay ``steps`` on ``table`` and write the result as ``dataset_name``'s final version.

    The recipe is checked against the schema step by step before any job runs.
    """
    root = job_dir(spark, f"recipes/{dataset_name}", folder)
    return recipe.run_recipe(spark, read_table(spark, folder, table), steps, root)


def replay_contact_recipe(spark: SparkSession, folder: str) -> DataFrame:
    """The contact cleaning recipe replayed and written as the dataset's final version."""
    return replay_recipe_job(spark, folder, "contacts_raw", CONTACT_RECIPE, "contacts")


def undo_contact_recipe(spark: SparkSession, folder: str) -> DataFrame:
    """The contact recipe without its last step, written as the current version."""
    root = job_dir(spark, "recipes/contacts", folder)
    return recipe.run_recipe(spark, _contacts(spark, folder), CONTACT_RECIPE[:-1], root)


def preview_city_upper(spark: SparkSession, folder: str) -> DataFrame:
    """One step (city upper case) kept in the recipe, previewed on 1000 rows with the full count."""
    df = _contacts(spark, folder)
    step = {"verb": "upper", "columns": ["city"]}
    root = job_dir(spark, "recipes/contacts", folder)
    steps = recipe.load_recipe(spark, f"{root}/recipe")
    if steps[-1:] != [step]:
        recipe.save_recipe(spark, f"{root}/recipe", steps + [step])
    out = recipe.preview(recipe.apply_step(df, step), "row_key", 1000)
    return out.select("position", "row_key", "city", "total_rows")


CONTACTS_BY_CITY_SQL = """
SELECT NULLIF(LOWER(TRIM(city)), '') AS city_key,
       COUNT(*) AS contacts,
       COUNT(DISTINCT LOWER(TRIM(company))) AS companies,
       MIN(signup_date) AS first_signup_text
FROM contacts
GROUP BY NULLIF(LOWER(TRIM(city)), '')
"""


def contacts_by_city_sql(spark: SparkSession, folder: str) -> DataFrame:
    """A user SQL statement over the contact list, validated before it runs."""
    return recipe.sql_step(spark, _contacts(spark, folder), CONTACTS_BY_CITY_SQL, "contacts")


CUSTOMER_RANKS_SQL = """
WITH placed AS (
  SELECT c_custkey, n_name AS nation, coalesce(placed, 0) AS orders
  FROM customer
  LEFT JOIN (SELECT o_custkey, count(*) AS placed FROM orders GROUP BY o_custkey) ON o_custkey = c_custkey
  LEFT JOIN nation ON n_nationkey = c_nationkey
), levels AS (
  SELECT nation AS level_nation, orders AS level,
         1 + coalesce(sum(count(*)) OVER (PARTITION BY nation ORDER BY orders DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS rank_in_nation
  FROM placed GROUP BY nation, orders
)
SELECT c_custkey, nation, orders, rank_in_nation FROM placed JOIN levels ON nation <=> level_nation AND orders = level
"""


def customer_ranks_sql(spark: SparkSession, folder: str) -> DataFrame:
    """A user SQL statement over three datasets: customers ranked by orders within their nation.

    Ranks are counted per number of orders, so no task sorts all customers of a nation.
    """
    customer, orders, nation = (read_table(spark, folder, t) for t in ("customer", "orders", "nation"))
    return recipe.sql_step(spark, customer, CUSTOMER_RANKS_SQL, "customer", {"orders": orders, "nation": nation})


STANDARD_RECIPE = [
    {"verb": "merge_spellings", "column": "company"},
    {"verb": "cast", "column": "signup_date", "type": "timestamp_ntz", "order": "DMY"},
    {"verb": "cast", "column": "updated_at", "type": "timestamp_ntz", "order": "DMY"},
]


def standardise_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Company spellings merged and text dates read as times, written as a final version of the contact list."""
    return replay_recipe_job(spark, folder, "contacts_raw", STANDARD_RECIPE, "contacts_standard")


VEHICLE_ROLLUP_STEP = """
SELECT origin, fuel_type, grouping_id(origin, fuel_type) AS level, count(*) AS vehicles,
       avg(CASE WHEN isnan(mpg) THEN NULL ELSE mpg END) AS mean_mpg
FROM vehicles
GROUP BY ROLLUP (origin, fuel_type)
"""


def vehicle_rollup_sql(spark: SparkSession, folder: str) -> DataFrame:
    """A user SQL step with ROLLUP: vehicles and mean mpg per origin and fuel type, per origin, and overall."""
    return recipe.sql_step(spark, _vehicles(spark, folder), VEHICLE_ROLLUP_STEP, "vehicles")


# Column verbs of a recipe: duplicate, move, blank, rename.
COLUMN_RECIPE = [
    {"verb": "duplicate", "column": "company"},
    {"verb": "move", "column": "city", "position": "before", "anchor": "full_name"},
    {"verb": "blank", "column": "notes"},
    {"verb": "rename", "column": "status", "new_name": "state"},
]


def reshape_contact_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The contact list after a recipe of column verbs, written as the dataset's final version."""
    root = job_dir(spark, "recipes/contacts_columns", folder)
    return recipe.run_recipe(spark, _contacts(spark, folder), COLUMN_RECIPE, root)


# ---- reference SQL (DuckDB dialect) for the jobs above, over the tables as views ----

VEHICLE_ROLLUP_REFERENCE_SQL = """
SELECT origin, fuel_type, grouping_id(origin, fuel_type)::INT AS level, count(*)::BIGINT AS vehicles,
       avg(CASE WHEN isnan(mpg) THEN NULL ELSE mpg END) AS mean_mpg
FROM vehicles GROUP BY ROLLUP (origin, fuel_type)
"""

CONTACT_COLUMNS_RESHAPED_SQL = """
SELECT row_key, city, full_name, company, company AS company_copy, signup_date, amount, phone, email,
       status AS state, NULL::VARCHAR AS notes, updated_at
FROM contacts_raw
"""

_FINGERPRINT_SQL = """array_to_string(list_sort(list_distinct(list_filter(regexp_split_to_array(
    regexp_replace(strip_accents(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))), '[^\\p{{L}}\\p{{Nd}}\\s]', '', 'g'),
    '\\s+'), lambda w: w <> ''))), ' ')"""

COMPANY_FINGERPRINT_CLUSTERS_SQL = f"""
WITH v AS (SELECT company AS value, count(*) AS n FROM contacts_raw WHERE company IS NOT NULL GROUP BY company),
k AS (SELECT *, {_FINGERPRINT_SQL.format(c='value')} AS fingerprint FROM v)
SELECT fingerprint, list_sort(list(value)) AS "values", sum(n)::BIGINT AS rows,
       first(value ORDER BY n DESC, value) AS recommended
FROM k GROUP BY fingerprint HAVING count(*) >= 2
"""

_TIME_SQL = """CASE WHEN regexp_full_match(trim({c}), '([0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}|[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}|[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?')
    THEN try_strptime(trim({c}), ['%d/%m/%Y', '%d-%m-%Y', '%Y-%m-%d', '%d/%m/%Y %H:%M:%S', '%d-%m-%Y %H:%M:%S', '%Y-%m-%d %H:%M:%S']) END"""

STANDARD_CONTACTS_SQL = f"""
WITH v AS (SELECT company AS value, count(*) AS n FROM contacts_raw WHERE company IS NOT NULL GROUP BY company),
k AS (SELECT value, first_value(value) OVER (PARTITION BY {_FINGERPRINT_SQL.format(c='value')} ORDER BY n DESC, value) AS best FROM v)
SELECT c.* REPLACE (coalesce(k.best, c.company) AS company, {_TIME_SQL.format(c='signup_date')} AS signup_date, {_TIME_SQL.format(c='updated_at')} AS updated_at)
FROM contacts_raw c LEFT JOIN k ON c.company = k.value
"""

CONTACT_MASTER_LIST_SQL = f"""
SELECT min(row_key) AS master_key, count(*) AS merged_rows,
""" + ", ".join(
    f"first({c} ORDER BY updated_at DESC NULLS LAST, row_key) FILTER (regexp_matches({c}, '\\S')) AS {c}"
    for c in ("full_name", "company", "city", "signup_date", "amount", "phone", "email", "status", "notes", "updated_at")
) + f"""
FROM contacts_raw GROUP BY lower(trim(full_name)), {_FINGERPRINT_SQL.format(c='company')}, lower(trim(email))
"""

CUSTOMER_RANKS_REFERENCE_SQL = """
WITH p AS (SELECT c_custkey, n_name AS nation, (SELECT count(*) FROM orders WHERE o_custkey = c_custkey) AS orders
           FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey)
SELECT *, rank() OVER (PARTITION BY nation ORDER BY orders DESC) AS rank_in_nation FROM p
"""

COMPANY_NGRAM_CLUSTERS_SQL = """
WITH v AS (SELECT company AS value, count(*) AS n FROM contacts_raw WHERE company IS NOT NULL GROUP BY company),
c AS (SELECT *, regexp_replace(strip_accents(lower(value)), '[^\\p{L}\\p{Nd}]', '', 'g') AS s FROM v),
k AS (SELECT value, n, CASE WHEN length(s) < 2 THEN '' ELSE array_to_string(list_sort(list_distinct(
        list_transform(range(1, length(s)), lambda i: substring(s, i, 2)))), '') END AS ngram_key FROM c)
SELECT ngram_key, list_sort(list(value)) AS "values", sum(n)::BIGINT AS rows,
       first(value ORDER BY n DESC, value) AS recommended
FROM k GROUP BY ngram_key HAVING count(*) >= 2
"""

MAKE_LEVENSHTEIN_NEIGHBOURS_SQL = """
WITH v AS (SELECT make AS value, count(*) AS n FROM vehicles WHERE make IS NOT NULL GROUP BY make),
p AS (SELECT a.value AS a, a.n AS na, b.value AS b, b.n AS nb, levenshtein(a.value, b.value) AS d
      FROM v a JOIN v b ON b.n > a.n AND abs(length(a.value) - length(b.value)) <= 2)
SELECT a AS value, any_value(na)::BIGINT AS rows, first(b ORDER BY d, nb DESC, b) AS recommended, min(d)::INT AS distance
FROM p WHERE d <= 2 GROUP BY a
"""

COMPANY_CLUSTER_REPLACEMENT_SQL = f"""
WITH v AS (SELECT company AS value, count(*) AS n FROM contacts_raw WHERE company IS NOT NULL GROUP BY company),
k AS (SELECT *, {_FINGERPRINT_SQL.format(c='value')} AS fp FROM v),
c AS (SELECT fp, first(value ORDER BY n DESC, value) AS rec FROM k GROUP BY fp HAVING count(*) >= 2),
m AS (SELECT k.value, c.rec FROM k JOIN c USING (fp))
SELECT row_key, coalesce(m.rec, company) AS company FROM contacts_raw LEFT JOIN m ON company = m.value
"""

CONTACT_DUPLICATE_GROUPS_SQL = f"""
WITH k AS (SELECT row_key, lower(trim(full_name)) AS a, {_FINGERPRINT_SQL.format(c='company')} AS b, lower(trim(email)) AS c
           FROM contacts_raw)
SELECT row_key, min(row_key) OVER (PARTITION BY a, b, c) AS group_key,
       count(*) OVER (PARTITION BY a, b, c)::BIGINT AS group_size
FROM k
"""

VEHICLE_FACET_FILTER_SQL = """
SELECT * FROM vehicles
WHERE starts_with(make, 'K') AND (fuel_type = 'petrol' OR fuel_type IS NULL)
  AND weight > 1500 AND weight < 3000
  AND CAST(listed_at AS DATE) > DATE '2023-06-01' AND CAST(listed_at AS DATE) < DATE '2025-06-01'
  AND mpg IS NOT NULL AND NOT isnan(mpg)
"""

VEHICLE_FACET_COUNTS_SQL = """
WITH f AS (SELECT origin, transmission, fuel_type,
                  coalesce(origin IN ('north', 'east'), false) AS fo,
                  coalesce(transmission = 'manual', false) AS ft,
                  coalesce(fuel_type IN ('petrol', 'diesel'), false) AS ff FROM vehicles)
SELECT 'origin' AS facet_column, origin AS value, count_if(ft AND ff)::BIGINT AS n FROM f GROUP BY origin
UNION ALL SELECT 'transmission', transmission, count_if(fo AND ff)::BIGINT FROM f GROUP BY transmission
UNION ALL SELECT 'fuel_type', fuel_type, count_if(fo AND ft)::BIGINT FROM f GROUP BY fuel_type
"""

STATUS_EDITS_SQL = """
WITH s1 AS (SELECT row_key, city, CASE WHEN status = 'Active' THEN 'active' ELSE status END AS status FROM contacts_raw)
SELECT row_key, CASE WHEN (status IS NULL OR status = '') AND city IS NOT NULL AND city <> '' THEN 'unknown' ELSE status END AS status
FROM s1
"""

COMPANY_CELL_EDIT_SQL = """
SELECT row_key, CASE WHEN row_key = 50000000002 AND (company = 'Lumo Labs' OR company IS NULL OR company = '')
                     THEN 'Lumo Laboratories' ELSE company END AS company
FROM contacts_raw
"""

FILL_VEHICLE_NULLS_SQL = """
SELECT vehicle_id, coalesce(fuel_type, 'unknown') AS fuel_type, coalesce(cylinders, 0) AS cylinders,
       coalesce(horsepower, 0.0) AS horsepower FROM vehicles
"""

DROP_POWERFUL_KEEP_NULL_SQL = """
SELECT vehicle_id, horsepower FROM vehicles WHERE horsepower IS NULL OR isnan(horsepower) OR horsepower <= 300
"""

MESSAGE_ROWS_COMPLETE_SQL = """
SELECT message_id, conversation_id, sent_at, body FROM messages
WHERE conversation_id IS NOT NULL AND sent_at IS NOT NULL AND body IS NOT NULL
"""

AMOUNT_TO_DOUBLE_SQL = """
SELECT row_key, amount,
       CASE WHEN regexp_matches(trim(amount), '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN CAST(trim(amount) AS DOUBLE)
            WHEN trim(amount) = 'NaN' THEN 'NaN'::DOUBLE END AS amount_double
FROM contacts_raw
"""

NESTED_LABEL_SQL = """
SELECT row_key, '[' || concat_ws(' | ', company, city, status) || ']' AS label FROM contacts_raw
"""

UNNESTED_SIGNUP_SQL = """
SELECT row_key, signup_date, string_split(signup_date, '/')[1] AS signup_date_1,
       string_split(signup_date, '/')[2] AS signup_date_2, string_split(signup_date, '/')[3] AS signup_date_3
FROM contacts_raw
"""

CLEAN_CONTACT_TEXT_SQL = """
SELECT row_key,
       regexp_replace(regexp_replace(company, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS company,
       regexp_replace(regexp_replace(regexp_replace(replace(notes, '"', ''), '[^A-Za-z0-9 ]+', ' ', 'g'), ' +', ' ', 'g'),
                      '^\\s+|\\s+$', '', 'g') AS notes,
       array_to_string(list_transform(string_split(lower(full_name), ' '),
                       lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), ' ') AS full_name
FROM contacts_raw
"""

PHONE_SPLIT_SQL = """
SELECT row_key, phone, substring(phone, 1, 4) AS Col1_phone, substring(phone, 5) AS Col2_phone FROM contacts_raw
"""

SIGNUP_DATES_DMY_SQL = """
WITH t AS (SELECT row_key, signup_date, trim(signup_date) AS s FROM contacts_raw)
SELECT row_key, signup_date,
       coalesce(CASE WHEN regexp_matches(s, '^\\d{1,2}/\\d{1,2}/\\d{4}$') THEN try_strptime(s, '%d/%m/%Y')::DATE END,
                CASE WHEN regexp_matches(s, '^\\d{1,2}-\\d{1,2}-\\d{4}$') THEN try_strptime(s, '%d-%m-%Y')::DATE END,
                CASE WHEN regexp_matches(s, '^\\d{4}-\\d{2}-\\d{2}$') THEN try_strptime(s, '%Y-%m-%d')::DATE END) AS New_signup_date
FROM t
"""

UPDATED_AT_PARTS_SQL = """
WITH t AS (SELECT row_key, try_strptime(updated_at, '%Y-%m-%d %H:%M:%S') AS ts FROM contacts_raw)
SELECT row_key, ts::DATE AS date_updated_at, strftime(ts, '%-I:%-M:%-S %p') AS time_updated_at,
       year(ts)::INT AS Year_updated_at, month(ts)::INT AS Month_updated_at, day(ts)::INT AS Day_updated_at,
       strftime(ts, '%-I') AS Hours_updated_at, strftime(ts, '%-M') AS Minutes_updated_at, strftime(ts, '%-S') AS Seconds_updated_at
FROM t
"""

VEHICLE_MATH_TRANSFORMS_SQL = """
WITH r AS (SELECT vehicle_id,
       CASE WHEN isnan(acceleration) THEN NULL ELSE acceleration END AS acc,
       cylinders::DOUBLE AS cyl, model_year::DOUBLE AS yr,
       CASE WHEN isnan(horsepower) THEN NULL ELSE horsepower END AS hp,
       CASE WHEN isnan(weight) THEN NULL ELSE weight END AS w,
       CASE WHEN isnan(displacement) THEN NULL ELSE displacement END / 1000.0 AS disp FROM vehicles)
SELECT vehicle_id, acc ^ 2 AS acceleration, cyl ^ 3 AS cylinders, yr ^ 4 AS model_year,
       CASE WHEN hp >= 0 THEN sqrt(hp) END AS horsepower, CASE WHEN w > 0 THEN log10(w) END AS weight,
       CASE WHEN disp < 709 THEN exp(disp) END AS displacement
FROM r
"""

VEHICLES_BY_MPG_PAGE_SQL = """
WITH o AS (SELECT vehicle_id, mpg, weight,
                  row_number() OVER (ORDER BY CASE WHEN isnan(mpg) THEN NULL ELSE mpg END DESC NULLS LAST, weight, vehicle_id) AS position
           FROM vehicles)
SELECT position::INT AS position, vehicle_id, mpg, weight FROM o WHERE position BETWEEN 101 AND 200
"""

_RECIPE_STEPS_1_TO_4_SQL = """
WITH s AS (SELECT * FROM contacts_raw WHERE NOT coalesce(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'closed', false)),
c AS (SELECT * REPLACE (regexp_replace(regexp_replace(company, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS company) FROM s),
u AS (SELECT * REPLACE (CASE WHEN company IS NULL OR company = '' THEN 'unknown' ELSE company END AS company) FROM c),
d AS (SELECT *, coalesce(
        CASE WHEN regexp_matches(trim(signup_date), '^\\d{1,2}/\\d{1,2}/\\d{4}$') THEN try_strptime(trim(signup_date), '%d/%m/%Y')::DATE END,
        CASE WHEN regexp_matches(trim(signup_date), '^\\d{1,2}-\\d{1,2}-\\d{4}$') THEN try_strptime(trim(signup_date), '%d-%m-%Y')::DATE END,
        CASE WHEN regexp_matches(trim(signup_date), '^\\d{4}-\\d{2}-\\d{2}$') THEN try_strptime(trim(signup_date), '%Y-%m-%d')::DATE END
      ) AS signup_day FROM u)
"""

CONTACT_RECIPE_SQL = _RECIPE_STEPS_1_TO_4_SQL + """
SELECT row_key, full_name, company, city, signup_date, signup_day, amount,
       CASE WHEN regexp_matches(trim(amount), '^-?[0-9]+(\\.[0-9]+)?$') THEN CAST(trim(amount) AS DOUBLE) END AS amount_value,
       phone, email, status, notes, updated_at
FROM d
"""

CONTACT_RECIPE_UNDO_SQL = _RECIPE_STEPS_1_TO_4_SQL + """
SELECT row_key, full_name, company, city, signup_date, signup_day, amount, phone, email, status, notes, updated_at FROM d
"""

CITY_UPPER_PREVIEW_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY row_key)::INT AS position, row_key, upper(city) AS city,
                      count(*) OVER ()::BIGINT AS total_rows FROM contacts_raw) WHERE position <= 1000
"""

CONTACTS_BY_CITY_REFERENCE_SQL = """
SELECT nullif(lower(trim(city)), '') AS city_key, count(*)::BIGINT AS contacts,
       count(DISTINCT lower(trim(company)))::BIGINT AS companies, min(signup_date) AS first_signup_text
FROM contacts_raw GROUP BY 1
"""

ACTIVE_INITCAP_SQL = """
SELECT row_key,
       CASE WHEN lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'active' THEN array_to_string(list_transform(
            string_split(lower(full_name), ' '), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), ' ') ELSE full_name END AS full_name,
       CASE WHEN lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'active' THEN array_to_string(list_transform(
            string_split(lower(city), ' '), lambda w: upper(substring(w, 1, 1)) || substring(w, 2)), ' ') ELSE city END AS city
FROM contacts_raw
"""

_REFRESH_PASS = {
    "o": "coalesce(origin IN ('north', 'east'), false)",
    "w": "coalesce(weight > 1500 AND weight < 3000 AND NOT isnan(weight), false)",
    "t": "coalesce(listed_at >= TIMESTAMP '2023-06-02' AND listed_at < TIMESTAMP '2025-06-01', false)",
    "m": "coalesce(mpg IS NOT NULL AND NOT isnan(mpg), false)",
}

VEHICLE_FACET_REFRESH_SQL = f"""
WITH f AS (SELECT *, {_REFRESH_PASS['o']} AS po, {_REFRESH_PASS['w']} AS pw, {_REFRESH_PASS['t']} AS pt, {_REFRESH_PASS['m']} AS pm FROM vehicles)
SELECT 'origin' AS facet_column, 'ValueFacet' AS facet, 'count' AS item, origin AS value, count_if(pw AND pt AND pm)::BIGINT AS n
FROM f GROUP BY origin
UNION ALL
SELECT 'mpg', 'ValidityFacet', CASE WHEN mpg IS NULL OR isnan(mpg) THEN 'invalid' ELSE 'valid' END, NULL,
       count_if(po AND pw AND pt)::BIGINT FROM f GROUP BY 3
UNION ALL
SELECT 'weight', 'NumericFacet', m.item, m.value, m.n FROM (
  SELECT unnest([{{'item': 'min', 'value': CAST(min(weight) AS VARCHAR)}}, {{'item': 'max', 'value': CAST(max(weight) AS VARCHAR)}}], recursive := true),
         count(*)::BIGINT AS n
  FROM f WHERE po AND pt AND pm AND weight IS NOT NULL AND NOT isnan(weight)) m
UNION ALL
SELECT 'listed_at', 'TimelineFacet', m.item, m.value, m.n FROM (
  SELECT unnest([{{'item': 'min', 'value': strftime(min(listed_at), '%Y-%m-%d %H:%M:%S.%f')}},
                 {{'item': 'max', 'value': strftime(max(listed_at), '%Y-%m-%d %H:%M:%S.%f')}}], recursive := true),
         count(*)::BIGINT AS n
  FROM f WHERE po AND pw AND pm AND listed_at IS NOT NULL) m
"""
