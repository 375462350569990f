"""How the words of each source differ from those of its language and of the other sources.

Texts are cut into chunks at white space.  Each task counts the chunks of its documents and deals
the counts out by chunk, so that a chunk is taken apart into terms only once, wherever it is met.
Its terms are joined back to the counts, which are dealt out again by term.  Documents are told apart
as far as a term's fate depends on it: a chunk in enough documents of one task settles its terms.

Shares of terms are whole numbers in billionths, so that results don't depend on the order of sums.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.packed import PACKED, bucket_count, for_each_bucket, pack
from tessera.session import checkpointed

# Letters: ASCII ones and all other characters beyond ASCII.
TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
# ASCII characters that no term holds, and that don't part chunks; chunks are counted without those at their ends.
MARKS = "".join(c for c in map(chr, range(128)) if not c.isalpha() and c not in "\t\n\v\f\r ")
BILLION = 1_000_000_000
# Characters of text whose chunks are counted at once.
BLOCK = 1 << 24
SALTS = 16
# Columns of counted chunks and, later, terms; and the document number that stands for many.
ROW = ["term", "lang", "source", "doc", "times"]
EVERY = -1


def count_chunks(langs: pa.Array, sources: pa.Array, texts: pa.Array, first: int, least: int) -> pa.RecordBatch:
    """(term or chunk, lang, source, doc, times), with documents numbered from ``first``; ``EVERY`` stands for ``least`` or more of them."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    doc = pc.list_parent_indices(words).to_numpy()
    chunks = pc.ascii_trim(words.flatten(), characters=MARKS).dictionary_encode()
    lang, source = langs.dictionary_encode(), sources.dictionary_encode()
    group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
    keys = group[doc] * len(chunks.dictionary) + chunks.indices.to_numpy()
    order = np.argsort(keys, kind="stable")
    keys, doc = keys[order], doc[order]
    new_key = np.diff(keys, prepend=-1) != 0
    new_doc = new_key | (np.diff(doc, prepend=-1) != 0)
    # Rows of documents, unless there are so many that one row can stand for all.
    documents = np.bincount(np.cumsum(new_key)[new_doc] - 1)
    many = np.repeat(documents >= least, documents)[np.cumsum(new_doc) - 1]
    starts = np.flatnonzero(np.where(many, new_key, new_doc))
    group, chunk = np.divmod(keys[starts], max(1, len(chunks.dictionary)))
    lang_of, source_of = np.divmod(group, max(1, len(source.dictionary)))
    columns = [
        chunks.dictionary.take(pa.array(chunk)), lang.dictionary.take(pa.array(lang_of)), source.dictionary.take(pa.array(source_of)),
        pa.array(np.where(many[starts], EVERY, doc[starts] + np.int64(first))), pa.array(np.diff(starts, append=len(keys)), pa.int64()),
    ]
    found = pa.RecordBatch.from_arrays(columns, names=ROW)
    return found.filter(pc.not_equal(found.column(0), ""))


def _pack_by_first(rows: pa.RecordBatch | pa.Table, buckets: int) -> pa.RecordBatch:
    """Rows packed by a hash of their first column."""
    column = rows.column(0)
    coded = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).dictionary_encode()
    hashes = np.array([crc32(x) for x in coded.dictionary.cast(pa.binary()).to_pylist()], np.int64)
    return pack(rows, (hashes % buckets)[coded.indices.to_numpy()])


def _to_terms(chunks: pa.Table) -> pa.Table:
    """The rows of chunks as rows of their terms; each distinct chunk is taken apart once."""
    coded = chunks.column(0).combine_chunks().dictionary_encode()
    found = pa.array([TERMS.findall(c) for c in coded.dictionary.to_pylist()], pa.list_(pa.string()))
    terms = found.take(coded.indices)
    rows = chunks.select(ROW[1:]).take(pc.list_parent_indices(terms)).add_column(0, ROW[0], terms.flatten())
    return rows.group_by(ROW[:4]).aggregate([("times", "sum")]).rename_columns(ROW)


def _kept_terms(least: int) -> Callable[[pa.Table], pa.Table]:
    def keep(rows: pa.Table) -> pa.Table:
        by_lang = rows.group_by(["lang", "term"]).aggregate([("doc", "min"), ("doc", "count_distinct")])
        kept = by_lang.filter(pc.or_(pc.equal(by_lang["doc_min"], EVERY), pc.greater_equal(by_lang["doc_count_distinct"], least))).select(["lang", "term"])
        uses = rows.join(kept, ["lang", "term"], join_type="inner").group_by(["lang", "term", "source"]).aggregate([("times", "sum")])
        found = uses.group_by(["lang", "term"]).aggregate([("times_sum", "sum"), ("source", "list"), ("times_sum", "list")])
        return found.select(["lang", "term", "times_sum_sum", "source_list", "times_sum_list"]).rename_columns(["lang", "term", "total", "used_by", "uses"])

    return keep


def term_counts(rows: DataFrame, least: int) -> DataFrame:
    """(lang, term, total, used_by, uses) of each term in at least ``least`` documents of its language; the last two are its sources and uses in each.

    ``rows`` has the columns lang, source and text, without nulls; each row is a document.
    """
    buckets = bucket_count(rows.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for b in batches:
            sizes = np.cumsum(pc.binary_length(b.column(2)).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(sizes // BLOCK, prepend=0)) if b.num_rows else []
            for start, end in zip([0, *cuts], [*cuts, b.num_rows], strict=True):
                part = b.slice(start, end - start)
                yield _pack_by_first(count_chunks(*part.columns, number + start, least), buckets)
            number += b.num_rows

    chunks = rows.select("lang", "source", "text").mapInArrow(count, PACKED)
    terms = for_each_bucket(chunks, lambda found: pa.Table.from_batches([_pack_by_first(_to_terms(found), buckets)]), PACKED)
    return for_each_bucket(terms, _kept_terms(least), "lang string, term string, total long, used_by array<string>, uses array<long>")


def _share(times: Column, words: Column, terms: Column) -> Column:
    """1 + the share, in billionths, of a term that two more uses were added to for every term."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.call_function("div", F.lit(BILLION).cast("decimal(10,0)") * wide(times + 2), wide(words + 2 * terms)) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, a, b, value): differences between the shares of two sources, by number, summed over the terms of a task."""
    sums: dict[str, np.ndarray] = {}
    for b in batches:
        langs = b.column(0).dictionary_encode()
        for number, lang in enumerate(langs.dictionary.to_pylist()):
            shares = b.column(1).filter(pc.equal(langs.indices, number))
            p = shares.flatten().to_numpy().reshape(len(shares), -1)
            found = np.stack([((p - one[:, None]) ** 2 // (p + one[:, None])).sum(0) for one in p.T])
            sums[lang] = sums.get(lang, 0) + found
    for lang, found in sums.items():
        where = np.indices(found.shape, np.int32).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * found.size), *map(pa.array, where), pa.array(found.ravel())], names=["lang", "a", "b", "value"])


def audit_sources(df: DataFrame, lang: str, source: str, text: str, least: int = 10, top: int = 10) -> DataFrame:
    """Distance between the sources of each language, and the terms that set a source apart.

    Nulls are read as empty strings, and each row is a document, repeated or not.  A language keeps
    the terms in at least ``least`` of its documents.  With p and q the shares of a term in billionths,
    counted with two more uses of every term, a term's difference is (p - q)^2 / (p + q), rounded down.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has each other source of the
    language with the sum of all differences; part ``term`` has the ``top`` terms whose share in the
    source is above that in the language.  An empty table gives an empty result.
    """
    rows = df.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    terms = checkpointed(term_counts(rows, least))
    words = terms.select("lang", F.inline(F.arrays_zip("used_by", "uses"))).groupBy("lang", F.col("used_by").alias("source")).agg(F.sum("uses").alias("words"))
    sources = rows.select("lang", "source").distinct().join(words, ["lang", "source"], "left").select("lang", F.struct("source", F.coalesce("words", F.lit(0)).alias("words")).alias("one"))
    langs = sources.groupBy("lang").agg(F.sort_array(F.collect_list("one")).alias("sources"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("words"))
    # The terms of one language are spread over several tasks, and each gets its own row about the language.
    about = langs.join(kept, "lang").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    joined = terms.withColumn("salt", F.pmod(F.xxhash64("term"), F.lit(SALTS)).cast("int")).join(about, ["lang", "salt"]).withColumn("times_in", F.map_from_arrays("used_by", "uses"))
    times = F.transform("sources", lambda s: F.coalesce(F.try_element_at("times_in", s["source"]), F.lit(0)))
    shares = F.transform(F.arrays_zip("sources", "times"), lambda s: _share(s["times"], s["sources"]["words"], F.col("terms")))
    dense = joined.withColumn("times", times).select("lang", "term", "sources", "times", shares.alias("shares"), _share(F.col("total"), F.col("words"), F.col("terms")).alias("usual"))

    sums = dense.select("lang", "shares").mapInArrow(_pair_sums, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    ends = langs.select("lang", "sources", F.posexplode("sources").alias("a", "one")).select("lang", "a", F.col("one.source").alias("source"), F.posexplode("sources").alias("b", "other"))
    pairs = ends.where("a != b").join(sums, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))

    each = dense.select("lang", "term", "usual", F.explode(F.arrays_zip("sources", "times", "shares")).alias("in")).where("in.times > 0 and in.shares > usual")
    telling = each.select("lang", F.col("in.sources.source").alias("source"), F.lit("term").alias("part"), F.col("term").alias("item"), _difference(F.col("in.shares"), F.col("usual")).alias("value"))
    ranked = lambda part: part.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    return ranked(pairs).unionByName(ranked(telling).where(F.col("rank") <= top))
