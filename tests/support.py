"""Helpers shared by the tests: dataset folders, DuckDB views, multiset comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = [
    "messages", "reviews", "vehicles", "contacts_raw", "series_points", "baskets", "cluster_points", "lexicon_words",
    "valence_words", "lemma_forms", "stop_words", "sentiment_history",
    "customer", "orders", "nation", "events",
]


def data_folder(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int | None):
    """Comparable form of a value: floats rounded (for ordering) or kept, NaN as text."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if digits is not None else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def _sorted_rows(rows) -> list:
    full = [tuple(_norm(x, None) for x in r) for r in rows]
    return sorted(full, key=lambda r: repr(tuple(_norm(x, 3) if isinstance(x, float) else x for x in r)))


def rows_of_spark(df) -> list:
    return _sorted_rows(df.collect())


def rows_of_duck(con, sql: str) -> list:
    return _sorted_rows(con.execute(sql).fetchall())


def assert_same_rows(spark_df, con, sql: str, rel: float = 1e-6) -> None:
    """Same multiset of rows, floats equal within a relative tolerance."""
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs reference {len(want)}"
    diff = [(g, w) for g, w in zip(got, want) if not _close(g, w, rel)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
