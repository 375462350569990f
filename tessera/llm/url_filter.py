"""URL filters: prefix rules, and a list of blocked pages of any length.

The canonical URLs of the list set bits in a blocked Bloom filter: one hash picks a block, and
a few more pick bits inside it, so a look-up reads one row of a table of fixed size.  URLs
that pass are joined with the list itself, which removes the false positives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class PrefixRule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host (A-Z only) and path of a URL; both empty for a null, or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://(.*)\z", 1)
    host = F.regexp_extract(rest, r"\A[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"\A[^?#]*", 0)
    return F.translate(host, CAPITALS, SMALL), path


def canonical(host: Column, path: Column) -> Column:
    """One spelling per page: no ``www.``, ``m.`` or port, no trailing slash, ``index`` page or ``.html``."""
    return F.concat(F.regexp_replace(host, r"\A(?:www\.|m\.)|:[0-9]*\z", ""), F.regexp_replace(path, r"(?:/index)?(?:\.html?)?/*\z", ""))


def _bits(url: Column, per_url: int) -> Column:
    """A 64-bit word with ``per_url`` bits chosen by one hash of the URL."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftrightunsigned(F.xxhash64(url, F.lit(2)), 6 * k), F.lit(64)).cast("int")) for k in range(per_url)]
    return reduce(Column.bitwiseOR, bits)


def bloom_filter(urls: DataFrame, url: str, blocks: int, per_url: int) -> DataFrame:
    """(block, word): at most ``blocks`` rows, whatever the length of the list."""
    return urls.groupBy(F.pmod(F.xxhash64(url), F.lit(blocks)).alias("block")).agg(F.bit_or(_bits(F.col(url), per_url)).alias("word"))


def judge_urls(df: DataFrame, url: str, rules: list[PrefixRule], listed: DataFrame, blocks: int = 1 << 17, per_url: int = 5) -> DataFrame:
    """Host, path, rule (the longest that fits, else null) and verdict of every row, and the row itself as a struct.

    A URL without a rule is blocked if its canonical form is in ``listed`` (one column of canonical
    URLs; nulls and repeats don't matter), else allowed.  Null and malformed URLs are allowed.  The
    filter has at most ``blocks`` rows of 16 bytes.  For lists much longer than ``8 * blocks`` more URLs
    reach the exact join; the verdicts stay the same.
    """
    host, path = host_and_path(F.col(f"row.{url}"))
    parts = df.select(F.struct("*").alias("row")).withColumns({"host": host, "path": path})
    rule = verdict = F.when(F.lit(False), F.lit(""))
    for r in sorted(rules, key=lambda r: -len(r.name)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = rule.when(fits, F.lit(r.name)), verdict.when(fits, F.lit(r.verdict))
    page = F.when(F.col("rule").isNull() & (F.col("host") != ""), canonical(F.col("host"), F.col("path")))
    ruled = parts.withColumns({"rule": rule, "verdict": verdict}).withColumn("page", page)
    entries = listed.toDF("entry").where("entry is not null").distinct()
    words = F.broadcast(bloom_filter(entries, "entry", blocks, per_url))
    asked = _bits(F.col("page"), per_url)
    tested = ruled.join(words, F.pmod(F.xxhash64("page"), F.lit(blocks)) == F.col("block"), "left").withColumn("hit", F.coalesce(F.col("word").bitwiseAND(asked) == asked, F.lit(False)))
    # Only rows that pass the filter are shuffled for the exact join.
    exact = tested.where("hit").join(entries, F.col("page") == F.col("entry"), "left").withColumn("verdict", F.when(F.col("entry").isNotNull(), "block").otherwise("allow"))
    result = ["row", "host", "path", "rule", "verdict"]
    return exact.select(result).union(tested.where("not hit").withColumn("verdict", F.coalesce("verdict", F.lit("allow"))).select(result))
