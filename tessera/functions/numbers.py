"""Numeric expressions: safe casts, half-up rounding, relationship transforms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_to_double(c: Column) -> Column:
    """Trimmed text of an optional sign, digits and optional '.digits' becomes a double;
    'NaN' becomes NaN; anything else null.  Never fails on a value."""
    return number_from_text(c, signs="+-", nan=True)


def number_from_text(c: Column, signs: str = "-", nan: bool = False) -> Column:
    """Trimmed text of an optional sign (from ``signs``), digits and an optional
    '.digits' part becomes its double; everything else null ('NaN' too unless ``nan``)."""
    s = F.trim(c)
    sign = f"[{re_escape(signs)}]?" if signs else ""
    out = F.when(s.rlike(f"^{sign}[0-9]+(\\.[0-9]+)?\\z"), s.try_cast("double"))
    return out.when(s == "NaN", F.lit(float("nan"))) if nan else out


def re_escape(chars: str) -> str:
    return "".join("\\" + ch for ch in chars)


def round_half_up(c: Column, scale: int) -> Column:
    """Decimal half-up rounding (Spark's ``round``), NaN and null kept."""
    return F.round(c, scale)


def real(c: Column) -> Column:
    """Null for null, NaN and infinite values; otherwise the value as double."""
    d = c.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == float("inf")), None).otherwise(d)


# Relationship transforms for regression inputs: kind -> expression of a double,
# null wherever the result is undefined or not finite.
TRANSFORMS = {
    "square": lambda x: F.pow(x, 2),
    "cube": lambda x: F.pow(x, 3),
    "quartic": lambda x: F.pow(x, 4),
    "sqrt": lambda x: F.when(x >= 0, F.sqrt(x)),
    "log10": lambda x: F.when(x > 0, F.log10(x)),
    "exp": lambda x: F.exp(x),
}


def transform(kind: str, c: Column) -> Column:
    """Apply a relationship transform; null for null/NaN input and non-finite output."""
    return real(TRANSFORMS[kind](real(c)))
