"""Text expressions built from Spark built-ins, so they stay inside code generation."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _accent_table() -> tuple[str, str]:
    """Latin letters with diacritics and the ASCII letter they decompose to.

    Built by rule from Unicode decomposition over the Latin-1 Supplement and Latin
    Extended-A/B/Additional blocks; letters without an ASCII base (such as 'ß') are not listed.
    """
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        base = unicodedata.normalize("NFKD", ch)[:1]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_ACCENTED, _ASCII_BASE = _accent_table()


def unaccent(c: Column) -> Column:
    """Replace accented Latin letters by their ASCII base letter ('ö' -> 'o')."""
    return F.translate(c, _ACCENTED, _ASCII_BASE)


def trim_ws(c: Column) -> Column:
    """Trim spaces, tabs and line breaks at both ends (Spark's ``trim`` removes spaces only)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def collapse_ws(c: Column) -> Column:
    """Every run of white space (space, tab, line break) becomes one space."""
    # Most white space is a single space already, which this pattern leaves alone.
    return F.regexp_replace(c, r"[\t-\r]\s*| \s+", " ")


def unquote(c: Column) -> Column:
    """Remove every double quote."""
    return F.regexp_replace(c, '"', "")


def replace_symbols(c: Column, allow: str = "") -> Column:
    """Each run of characters outside ASCII letters, digits, space and ``allow`` becomes one space."""
    escaped = "".join("\\" + ch if ch in r"\^-]" else ch for ch in allow)
    return F.regexp_replace(c, f"[^A-Za-z0-9 {escaped}]+", " ")


def clean_symbols(c: Column) -> Column:
    """Quotes removed, symbol runs to a space, space runs collapsed, trimmed."""
    return trim_ws(F.regexp_replace(replace_symbols(unquote(c)), " +", " "))


def letters_only(c: Column) -> Column:
    """Delete every character except ASCII letters and space (words joined by
    other white space fuse; accented letters vanish)."""
    # The JVM matches this many times faster than one class of all that stays.
    return F.regexp_replace(c, r"(?! )\P{Alpha}", "")


def word_tokens(c: Column) -> Column:
    """Lower-case word tokens: split at every character other than an ASCII letter,
    digit or '_', empty pieces dropped; order and repeats kept."""
    # The JVM matches this class many times faster than the same one written as ranges.
    return F.filter(F.split(F.lower(c), r"\W+"), lambda t: t != F.lit(""))


def letter_tokens(c: Column) -> Column:
    """Tokens of the letters-only cleaning: delete non-letters, lower-case, split on spaces."""
    return F.filter(F.split(F.lower(letters_only(c)), " +"), lambda t: t != F.lit(""))


def fingerprint(c: Column) -> Column:
    """Key-collision fingerprint of a value.

    trim; lower-case; accents to ASCII; drop characters that are not letters,
    digits or white space; split on white space; distinct words sorted by code
    point, joined by one space.
    """
    cleaned = F.regexp_replace(unaccent(F.lower(trim_ws(c))), r"[^\p{L}\p{Nd}\s]", "")
    words = F.filter(F.split(cleaned, r"\s+"), lambda t: t != F.lit(""))
    return F.array_join(F.array_sort(F.array_distinct(words)), " ")


def ngram_fingerprint(c: Column, n: int = 2) -> Column:
    """Character n-gram key: lower-case, accents to ASCII, keep letters and digits
    only, distinct n-grams sorted by code point and concatenated ("" when shorter than n)."""
    s = F.regexp_replace(unaccent(F.lower(c)), r"[^\p{L}\p{Nd}]", "")
    grams = F.when(
        F.char_length(s) >= n,
        F.transform(F.sequence(F.lit(1), F.char_length(s) - (n - 1)), lambda i: F.substring(s, i, n)),
    ).otherwise(F.array().cast("array<string>"))
    return F.array_join(F.array_sort(F.array_distinct(grams)), "")


def word_ngrams(tokens: Column, n: int = 2) -> Column:
    """Consecutive word n-grams joined by one space; fewer than n tokens give []."""
    return F.when(
        F.size(tokens) >= n,
        F.transform(
            F.sequence(F.lit(0), F.size(tokens) - n),
            lambda i: F.array_join(F.slice(tokens, i + 1, n), " "),
        ),
    ).otherwise(F.array().cast("array<string>"))


def deletion_variants(c: Column, k: int) -> Column:
    """All strings made by deleting up to ``k`` characters (the value itself included).

    Two values within edit distance k share at least one such variant, so joining
    on variants finds every close pair without comparing all pairs.
    """
    def drop_one(arr: Column) -> Column:
        return F.flatten(
            F.transform(
                arr,
                lambda s: F.transform(
                    F.sequence(F.lit(1), F.greatest(F.char_length(s), F.lit(1))),
                    lambda i: F.concat(F.substring(s, 1, i - 1), F.substring(s, i + 1, 1 << 30)),
                ),
            )
        )

    level = F.array(c)
    out = level
    for _ in range(k):
        level = F.array_distinct(drop_one(level))
        out = F.array_union(out, level)
    return out
