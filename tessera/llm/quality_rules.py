"""Quality rules for texts, learned as a decision list.

Sequential covering: a rule for rejected texts grows by the threshold condition with the best
gain, until it holds none of the good texts or nothing helps; then it is pruned on labelled rows
set apart, and the rows that it covers leave before the next rule grows.  If nothing of a rule
holds there, another grows from a different first condition.  Rules are learned in memory, from
a few numbers per labelled row, and the list is one conditional Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import BLANK, NO_BLANK, count_of, words

SYMBOLS = "[#*$%&|<>]"

WINDOW = 3
# Losing a good text costs as much as missing this many bad ones.
GOOD_WEIGHT = 20
# A rule may owe its precision to luck with this probability at most, all tries together.
LUCK = 0.01


def _pinned(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with columns that are computed once per row.

    A generator's output is never merged into the expressions that use it, as a plain column
    would be when a later filter moves down; inside a lambda that would repeat it per element.
    """
    return df.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def text_measures(df: DataFrame, text: str) -> DataFrame:
    """``df`` with counts over the whole ``text``; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that
    equal an earlier line), n_repeat_words (words in three-word windows that occur twice or more).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(NO_BLANK))
    split = _pinned(df, __words=words(body), __lines=lines)
    at = lambda i: F.get("__words", i)
    windows = F.sequence(F.lit(0), F.greatest(F.size("__words") - WINDOW, F.lit(0)))
    hashed = _pinned(split, __hashes=F.transform(windows, lambda i: F.xxhash64(at(i), at(i + 1), at(i + 2))))
    # Equal windows get neighbours: sorted numbers of a hash's high bits, then the position in as many low bits as the text needs.
    hashed = _pinned(hashed, __high=-F.pow(2.0, F.length(F.bin(F.size("__hashes")))).cast("long"))
    placed = F.sort_array(F.transform("__hashes", lambda h, i: h.bitwiseAND(F.col("__high")).bitwiseOR(i.cast("long"))))
    # Only texts with a repeated window sort their windows.
    ordered = _pinned(hashed, __ordered=F.when(F.size(F.array_distinct("__hashes")) < F.size("__hashes"), placed))
    position = lambda x: x.bitwiseAND(F.bitwise_not("__high")).cast("int")
    near = lambda x, y: F.coalesce((x.bitwiseXOR(y).bitwiseAND(F.col("__high")) == 0) & (F.get("__hashes", position(x)) == F.get("__hashes", position(y))), F.lit(False))
    repeats = F.filter("__ordered", lambda x, j: near(x, F.get("__ordered", j - 1)) | near(x, F.get("__ordered", j + 1)))
    starts = F.sort_array(F.transform(repeats, position))
    nothing = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(starts, nothing, lambda s, i: F.struct(i.alias("last"), (s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n")), lambda s: s["n"])
    measured = _pinned(
        ordered, n_words=F.size("__words").cast("long"), word_chars=F.length(body).cast("long") - count_of(body, BLANK), n_symbols=count_of(body, SYMBOLS),
        n_dup_lines=(F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"), n_repeat_words=F.coalesce(covered, F.lit(0)).cast("long"),
    )
    return measured.drop("__words", "__lines", "__hashes", "__high", "__ordered")


def _per_word(column: Column) -> Column:
    return F.coalesce(F.try_divide(column.cast("double"), F.col("n_words")), F.lit(0.0))


def features(text: str) -> dict[str, Column]:
    """What rules may test, from the columns of :func:`text_measures` and the text."""
    body = F.col(text)
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": _per_word(F.col("word_chars")),
        "symbols_per_word": _per_word(F.col("n_symbols")),
        "marks_per_word": _per_word(count_of(body, r"\p{Punct}")),
        "repeated_words": _per_word(F.col("n_repeat_words")),
        "repeated_lines_per_word": _per_word(F.col("n_dup_lines")),
        "capitals_per_word": _per_word(count_of(body, r"\p{Lu}")),
        "digits_per_word": _per_word(count_of(body, "[0-9]")),
    }


@dataclass(frozen=True)
class Condition:
    """``feature`` at or above a threshold, or below it; ``bin`` is the threshold's number."""

    feature: str
    bin: int
    threshold: float
    above: bool

    def on(self, values: Column | np.ndarray, threshold: float) -> Column | np.ndarray:
        return values >= threshold if self.above else values < threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:g}"


Rule = tuple[Condition, ...]
# Positions of thresholds, by feature and side.
Aside = dict[tuple[str, bool], list[int]]


@dataclass(frozen=True)
class Examples:
    """Labelled rows: whether each is bad, and per feature how many of its thresholds each reaches."""

    bad: np.ndarray
    bins: dict[str, np.ndarray]

    def where(self, rows: np.ndarray) -> Examples:
        return Examples(self.bad[rows], {f: b[rows] for f, b in self.bins.items()})

    def meet(self, rule: Rule) -> np.ndarray:
        out = np.ones(len(self.bad), bool)
        for c in rule:
            out &= c.on(self.bins[c.feature], c.bin)
        return out


def _thresholds(values: np.ndarray, bad: np.ndarray, bins: int) -> np.ndarray:
    """Quantiles of the good and of the bad rows, from least to largest, and the next value above each that fills several."""
    shares = np.linspace(0, 1, bins)
    cuts = [np.quantile(values[of], shares, method="inverted_cdf") for of in (bad, ~bad) if of.any()]
    full = [c[1:][c[1:] == c[:-1]] for c in cuts]
    distinct = np.unique(values)
    after = np.searchsorted(distinct, np.concatenate([*full, []]), side="right")
    return np.unique(np.concatenate([*cuts, distinct[after[after < len(distinct)]]]))


def _best_condition(rows: Examples, thresholds: dict[str, np.ndarray], aside: Aside) -> Condition | None:
    """The condition with the highest information gain for bad rows, other than those set ``aside``."""
    all_rows, all_bad = len(rows.bad), int(rows.bad.sum())
    if not all_bad:
        return None
    best, best_gain = None, 1e-9
    for feature, cuts in sorted(thresholds.items()):
        reached = [np.bincount(rows.bins[feature][of], minlength=len(cuts) + 1)[::-1].cumsum()[-2::-1] for of in (rows.bad, slice(None))]
        for above, bad, n in ((True, *reached), (False, all_bad - reached[0], all_rows - reached[1])):
            gain = bad * np.log2(np.maximum(bad, 1) * all_rows / (np.maximum(n, 1) * all_bad))
            gain[aside.get((feature, above), [])] = 0
            # Of equally good thresholds, the one that rejects less.
            k = len(cuts) - 1 - int(gain[::-1].argmax()) if above else int(gain.argmax())
            if gain[k] > best_gain or above and gain[k] == best_gain:
                best, best_gain = Condition(feature, k + 1, float(cuts[k]), above), gain[k]
    return best


def _grow(rows: Examples, thresholds: dict[str, np.ndarray], longest: int, aside: Aside) -> Rule:
    rule: Rule = ()
    while len(rule) < longest and (found := _best_condition(rows, thresholds, {} if rule else aside)):
        rule += (found,)
        rows = rows.where(rows.meet((found,)))
    return rule


def _surprise(bad: int, n: int, share: float) -> float:
    """A bound on luck: that ``bad`` or more of ``n`` rows are bad has a probability of exp(-surprise) at most where ``share`` of all are."""
    return sum(k * math.log(k / (n * s)) for k, s in ((bad, share), (n - bad, 1 - share)) if k) if bad > share * n else 0.0


def _prune(rows: Examples, rule: Rule, precision: float, tries: int) -> Rule:
    """The start of ``rule`` that does best on rows it has not seen; nothing if none is precise enough, or only by luck in so many ``tries``."""
    share, worth = rows.bad.mean(), {}
    for k in range(1, len(rule) + 1):
        met = rows.bad[rows.meet(rule[:k])]
        n, bad = len(met), int(met.sum())
        if n and bad >= precision * n and _surprise(bad, n, share) >= math.log(tries / LUCK):
            worth[k] = (bad - GOOD_WEIGHT * (n - bad), -k)
    return rule[: max(worth, key=worth.get)] if worth else ()


def learn_rules(rows: DataFrame, names: list[str], bins: int = 128, longest: int = 3, most: int = 12, precision: float = 0.98) -> list[Rule]:
    """An ordered list of rules for bad texts.

    ``rows`` holds a column per feature of ``names``, ``bad`` (0 or 1) and ``grows``, which parts the
    rows that rules grow on from those they are pruned on.  A rule stays if at least ``precision`` of
    the latter that it covers are bad, and too many for luck.  The first condition of a rule that
    fails is set aside, and the list ends when no other is left.  Without labelled rows, or with one
    class, the list is empty.
    """
    table = rows.select("bad", "grows", *names).toArrow()
    bad, grows = (table[c].to_numpy().astype(bool) for c in ("bad", "grows"))
    values = {f: table[f].to_numpy() for f in names}
    thresholds = {f: _thresholds(v, bad, bins) for f, v in values.items()}
    examples = Examples(bad, {f: np.searchsorted(thresholds[f], v, side="right") for f, v in values.items()})
    growing, unseen = examples.where(grows), examples.where(~grows)
    rules: list[Rule] = []
    # Rows that leave are nearly all bad, so a condition that failed gets no purer later.
    aside: Aside = {}
    tries = 0
    while len(rules) < most and unseen.bad.any() and (grown := _grow(growing, thresholds, longest, aside)):
        tries += 1
        if rule := _prune(unseen, grown, precision, tries):
            rules.append(rule)
            growing, unseen = (part.where(~part.meet(rule)) for part in (growing, unseen))
        else:
            aside.setdefault((grown[0].feature, grown[0].above), []).append(grown[0].bin - 1)
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that a row meets, else null; features are columns of their name."""
    out = F.when(F.lit(False), F.lit(0))
    for k, rule in enumerate(rules, start=1):
        out = out.when(reduce(and_, (c.on(F.col(c.feature), c.threshold) for c in rule)), F.lit(k))
    return out


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge_quality(df: DataFrame, key: str, text: str, labels: DataFrame, training_rows: int = 20_000) -> DataFrame:
    """The measures of every row's text, base_failed, rule (the learned rule that rejects it), kept, and the row itself as a struct.

    ``labels`` has rows (id, quality), 0 for bad.  Rules are learned from about ``training_rows``
    of them, chosen by a hash of the id, and judge every row of ``df``.  Labels without a text,
    null labels and null ids are passed over.  A null or empty text fails the base rules.
    """
    known = labels.toDF("id", "quality").where("id is not null and quality is not null")
    share = min(1.0, training_rows / max(1, known.count()))
    chosen = known.where(F.shiftrightunsigned(F.xxhash64("id"), 11) < share * 2**53)
    rows, body = df.select(F.struct("*").alias("row")), f"row.{text}"
    # The chosen labels are about training_rows at most, so they fit every executor.
    labelled = text_measures(rows.join(F.broadcast(chosen), F.col(f"row.{key}") == F.col("id")), body).where(~base_failed())
    grows = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(3)) > 0
    values = features(body)
    examples = labelled.select((F.col("quality") == 0).cast("int").alias("bad"), grows.alias("grows"), *(v.alias(f) for f, v in values.items()))
    rules = learn_rules(examples, list(values))
    judged = _pinned(text_measures(rows, body), **values).withColumn("base_failed", base_failed())
    return judged.withColumn("rule", F.when(~F.col("base_failed"), first_rule(rules))).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*values)
