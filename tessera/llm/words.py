"""Words of whole texts: runs of anything but the six ASCII white-space characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK, NO_BLANK = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{BLANK}+"), "")


def count_of(text: Column, pattern: str) -> Column:
    """How often a regular expression matches in a text; 0 for a null text."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("long")


def word_count(text: Column) -> Column:
    return count_of(text, f"{NO_BLANK}+")
