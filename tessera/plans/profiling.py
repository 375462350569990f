"""Profiling jobs: frequencies, extremes, validity, kinds, lengths and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import columns, ordering, profile
from tessera.sources.tables import read_table

VEHICLE_NUMBERS = ["cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "mpg"]


def company_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Top 1000 company spellings by rows."""
    return profile.value_frequency(read_table(spark, folder, "contacts_raw"), "company", 1000)


def vehicle_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Extremes of the vehicles' number and time columns."""
    return profile.min_max(read_table(spark, folder, "vehicles"), VEHICLE_NUMBERS + ["listed_at"])


def invalid_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid cells per column of the contact list and the vehicle listings."""
    return ordering.union_all(
        [
            profile.invalid_counts(read_table(spark, folder, "contacts_raw"), "contacts_raw"),
            profile.invalid_counts(read_table(spark, folder, "vehicles"), "vehicles"),
        ]
    )


def amount_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of the amount texts (number, string, alphanumeric, null)."""
    return profile.kind_frequency(read_table(spark, folder, "contacts_raw"), "amount")


def message_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Length statistics of message bodies."""
    return profile.length_profile(read_table(spark, folder, "messages"), "body")


def contact_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of every column of the contact list."""
    return profile.column_profile(read_table(spark, folder, "contacts_raw"), numeric_order=("row_key",))


def vehicle_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per value of every categorical vehicle column."""
    df = read_table(spark, folder, "vehicles")
    return profile.category_counts(df, ["make", "model_name", "fuel_type", "transmission", "origin"])


def vehicle_category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct categories per column and the tree models' category limit."""
    df = read_table(spark, folder, "vehicles")
    return profile.category_cardinality(df, ["make", "fuel_type", "transmission", "origin"])


def vehicle_numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Moments and extremes of the numeric features and mpg."""
    return profile.numeric_summary(read_table(spark, folder, "vehicles"), VEHICLE_NUMBERS)


def contact_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The contact list's schema as rows."""
    return columns.schema_listing(spark, read_table(spark, folder, "contacts_raw"))


def distinct_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages with exact repeated deliveries removed."""
    return ordering.distinct_rows(read_table(spark, folder, "messages"))


# ---- reference SQL (DuckDB dialect) for the jobs above, over the tables as views ----

COMPANY_FREQUENCY_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY count(*) DESC, company)::INT AS rank, company AS value, count(*)::BIGINT AS n
               FROM contacts_raw WHERE company IS NOT NULL GROUP BY company) WHERE rank <= 1000
"""

VEHICLE_MIN_MAX_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, min(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END) AS min_number, "
     f"max(CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END) AS max_number, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM vehicles"
     for c in VEHICLE_NUMBERS]
    + ["SELECT 'listed_at', NULL, NULL, strftime(min(listed_at), '%Y-%m-%d %H:%M:%S.%f'), strftime(max(listed_at), '%Y-%m-%d %H:%M:%S.%f') FROM vehicles"]
)

AMOUNT_KINDS_SQL = """
SELECT CASE WHEN amount IS NULL THEN 'Null/Invalid' WHEN NOT regexp_matches(amount, '[0-9]') THEN 'String'
            WHEN regexp_matches(amount, '^[0-9]+(\\.[0-9]+)?$') THEN 'Numbers' ELSE 'AlphaNumeric' END AS kind,
       count(*)::BIGINT AS n
FROM contacts_raw GROUP BY 1
"""

MESSAGE_LENGTH_PROFILE_SQL = """
SELECT count(l)::BIGINT AS count, count_if(l = 0)::BIGINT AS zeros, min(l)::INT AS min, max(l)::INT AS max,
       (max(l) - min(l))::INT AS range, sum(l)::BIGINT AS sum, avg(l) AS mean, var_samp(l) AS variance,
       stddev_samp(l) AS stddev, quantile_cont(l, 0.5) AS median
FROM (SELECT length(body) AS l FROM messages WHERE body IS NOT NULL)
"""

VEHICLE_CATEGORY_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*)::BIGINT AS n FROM vehicles GROUP BY {c}"
    for c in ["make", "model_name", "fuel_type", "transmission", "origin"]
)

VEHICLE_CATEGORY_CARDINALITY_SQL = """
WITH d AS (SELECT count(DISTINCT make) AS make, count(DISTINCT fuel_type) AS fuel_type,
                  count(DISTINCT transmission) AS transmission, count(DISTINCT origin) AS origin FROM vehicles)
SELECT column_name, n_distinct::BIGINT AS n_distinct, greatest(make, fuel_type, transmission, origin)::BIGINT AS max_categories
FROM d, (SELECT 'make' AS column_name, make AS n_distinct FROM d UNION ALL SELECT 'fuel_type', fuel_type FROM d
         UNION ALL SELECT 'transmission', transmission FROM d UNION ALL SELECT 'origin', origin FROM d)
"""

VEHICLE_NUMERIC_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, round(avg(x), 4) AS mean, round(stddev_samp(x), 4) AS stddev, round(min(x), 4) AS min,
       round(max(x), 4) AS max,
       round(avg((x - m) ^ 3) / (avg((x - m) ^ 2) ^ 1.5), 4) AS skewness,
       round(avg((x - m) ^ 4) / (avg((x - m) ^ 2) ^ 2) - 3, 4) AS kurtosis,
       round(var_samp(x), 4) AS variance
FROM (SELECT x, avg(x) OVER () AS m FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS x FROM vehicles) WHERE x IS NOT NULL)"""
    for c in VEHICLE_NUMBERS
)

DISTINCT_MESSAGES_SQL = "SELECT DISTINCT * FROM messages"

# Column kinds of the two profiled tables, for the reference SQL below.
_CONTACT_COLUMNS = ["row_key", "full_name", "company", "city", "signup_date", "amount", "phone", "email", "status", "notes", "updated_at"]
_VEHICLE_COLUMNS = {
    "vehicle_id": "int", "make": "text", "model_name": "text", "cylinders": "int", "displacement": "float", "horsepower": "float",
    "weight": "float", "acceleration": "float", "model_year": "int", "fuel_type": "text", "transmission": "text", "origin": "text",
    "mpg": "float", "listed_at": "time",
}


def _invalid_sql(table: str, c: str, kind: str) -> str:
    cond = f"{c} IS NULL" + (f" OR {c} = ''" if kind == "text" else "") + (f" OR isnan({c})" if kind == "float" else "")
    return f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS total, count(*) FILTER (WHERE {cond})::BIGINT AS invalid FROM {table}"


INVALID_CELL_COUNTS_SQL = "\nUNION ALL\n".join(
    [_invalid_sql("contacts_raw", c, "int" if c == "row_key" else "text") for c in _CONTACT_COLUMNS]
    + [_invalid_sql("vehicles", c, k) for c, k in _VEHICLE_COLUMNS.items()]
)


def _profile_sql(c: str, numeric: bool) -> str:
    v = f"CAST({c} AS VARCHAR)"
    order = f"{c}" if numeric else v
    return f"""SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE {c} IS NOT NULL AND trim(regexp_replace({v}, '\\s', ' ', 'g')) = '')::BIGINT AS blanks,
       count(DISTINCT {c})::BIGINT AS distinct,
       (SELECT {v} FROM contacts_raw WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {order} LIMIT 1) AS top_value,
       (SELECT count(*) FROM contacts_raw WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {order} LIMIT 1)::BIGINT AS top_count,
       CAST(min({order}) AS VARCHAR) AS min_value, CAST(max({order}) AS VARCHAR) AS max_value
FROM contacts_raw"""


CONTACT_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(c, c == "row_key") for c in _CONTACT_COLUMNS)
