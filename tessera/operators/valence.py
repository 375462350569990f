"""Rule-based valence sentiment (after Hutto and Gilbert, 2014), on a caller's word table.

Rules kept: word valence; boosters in the three preceding words (scaled by 1,
0.95, 0.9 and signed like the word); negation in the three preceding words
(x -0.74); an all-capital word among mixed-case text (+0.733 in its direction);
exclamation marks (up to 4, 0.292 each) on the sum.  compound = s / sqrt(s^2 + 15);
neg, neu and pos are shares of the summed (|valence| + 1) masses and neutral words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.diagnostics import totals_before
from tessera.operators.text import explode_tokens

NEGATION_SCALAR = -0.74
CAPS_INCREMENT = 0.733
EXCLAMATION_INCREMENT = 0.292
ALPHA = 15.0
DECAY = (1.0, 0.95, 0.9)


def valence_table(words: DataFrame) -> DataFrame:
    return words.select(F.lower(F.col("term")).alias("__term"), F.col("valence").alias("__valence"), F.col("kind").alias("__kind")).dropDuplicates(["__term"])


def _sign(x: Column) -> Column:
    return F.when(x < 0, F.lit(-1.0)).otherwise(F.lit(1.0))


def valence_scores(df: DataFrame, key: str, text: str, words: DataFrame) -> DataFrame:
    """(key, neg, neu, pos, compound, compound_scaled) per text; null text is left out."""
    src = df.filter(F.col(text).isNotNull())
    excl = F.least(F.length(F.regexp_replace(text, "[^!]", "")), F.lit(4))
    is_caps = lambda w: w.rlike("[A-Z].*[A-Z]") & ~w.rlike("[a-z]")
    raw = src.select(key, excl.alias("__excl"), F.filter(F.split(F.col(text), r"\s+"), lambda w: w != "").alias("__words"))
    raw = raw.select("*", F.size("__words").alias("__n"), F.forall("__words", is_caps).alias("__all_caps"))
    of_text = [key, "__excl", "__n", "__all_caps"]
    tok = explode_tokens(raw, of_text, "__words").withColumn("__tok", F.lower(F.regexp_replace("token", r"^[^\w]+|[^\w]+$", "")))
    table = valence_table(words)
    tok = tok.join(table, tok["__tok"] == table["__term"], "left")
    # Only words of the table say something; of the others, a text's first one stays so that no text is lost.
    item = F.when(F.col("__term").isNotNull(), F.struct("pos", F.col("__valence").alias("v"), F.coalesce("__kind", F.lit("none")).alias("k"), is_caps(F.col("token")).alias("c")))
    tok = tok.where(F.col("__term").isNotNull() | F.coalesce(F.col("pos") == 0, F.lit(True)))
    items = tok.groupBy(*of_text).agg(F.array_sort(F.collect_list(item)).alias("items"))

    arr = F.col("items")
    decay = F.array(*map(F.lit, DECAY))

    def word_value(x: Column, i: Column) -> Column:
        v = x["v"]
        base = v + F.when(x["c"] & ~F.col("__all_caps"), CAPS_INCREMENT * _sign(v)).otherwise(0.0)
        boost = F.lit(0.0)
        negated = F.lit(False)
        for back in (1, 2, 3):
            prev = F.get(arr, i - back)
            is_near = F.coalesce(x["pos"] - prev["pos"] <= 3, F.lit(False))
            boost = boost + F.when(is_near & (prev["k"] == "booster"), prev["v"] * F.get(decay, x["pos"] - prev["pos"] - 1) * _sign(v)).otherwise(0.0)
            negated = negated | (is_near & (prev["k"] == "negation"))
        value = base + boost
        return F.when(x["k"] == "valence", F.when(negated, value * NEGATION_SCALAR).otherwise(value)).otherwise(F.lit(0.0))

    vals = F.transform(arr, word_value)
    scored = items.select(key, vals.alias("__vals"), "__excl", (F.col("__n") - F.size(arr)).alias("__others"), F.transform(arr, lambda x: x["k"]).alias("__kinds"))
    s0 = F.aggregate("__vals", F.lit(0.0), lambda acc, v: acc + v)
    s = s0 + F.when(s0 != 0, F.col("__excl") * EXCLAMATION_INCREMENT * _sign(s0)).otherwise(0.0)
    pos_mass = F.aggregate(F.filter("__vals", lambda v: v > 0), F.lit(0.0), lambda acc, v: acc + v + 1)
    neg_mass = F.aggregate(F.filter("__vals", lambda v: v < 0), F.lit(0.0), lambda acc, v: acc + F.abs(v) + 1)
    neu = F.col("__others") + F.size(F.filter(F.arrays_zip(F.col("__vals").alias("v"), F.col("__kinds").alias("k")), lambda z: (z["v"] == 0) & (z["k"] != "booster") & (z["k"] != "negation"))).cast("double")
    total = pos_mass + neg_mass + neu
    compound = s / F.sqrt(s * s + ALPHA)
    share = lambda m: F.when(total > 0, F.round(m / total, 3)).otherwise(0.0)
    return scored.select(
        key,
        share(neg_mass).alias("neg"),
        F.when(total > 0, F.round(neu / total, 3)).otherwise(1.0).alias("neu"),
        share(pos_mass).alias("pos"),
        F.round(compound, 4).alias("compound"),
        F.round((compound + 1) / 2, 4).alias("compound_scaled"),
    )


# Words of joined texts: runs of letters and apostrophes.
WORD = r"[\p{L}']+"


def joined_valence(df: DataFrame, group: str, order: list[str], text: str, words: DataFrame) -> DataFrame:
    """(group, compound) of each group's texts as if they were one, joined by spaces in the given ``order``.

    The rules are those above.  Words are numbered through all texts, and a booster or negation reaches
    the three numbers after its own, in this text or the next ones.  So no task needs a whole
    group: all that is shuffled is a row for each word of the table.  The last column of ``order`` is
    the key of ``df``.
    """
    key = order[-1]
    found = df.select(group, *order, F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("__words"), F.length(F.regexp_replace(text, "[^!]", "")).alias("__excl"))
    is_caps = lambda w: w.rlike("[A-Z].*[A-Z]") & ~w.rlike("[a-z]")
    groups = found.groupBy(group).agg(F.bool_and(F.forall("__words", is_caps)).alias("__all_caps"), F.least(F.sum("__excl"), F.lit(4)).alias("__excl"))
    sized = found.select(group, *order, F.size("__words").cast("long").alias("__n"))
    numbered = totals_before(sized, [F.col(group), *map(F.col, order)], "__n", "__before").select(key, "__before")
    each = found.select(group, key, F.posexplode("__words").alias("pos", "token"))
    hits = each.join(valence_table(words), F.lower("token") == F.col("__term")).join(numbered, key)
    hits = hits.select(group, (F.col("__before") + F.col("pos")).alias("at"), is_caps(F.col("token")).alias("caps"), F.col("__valence").alias("v"), F.col("__kind").alias("kind"))

    reach = hits.where("kind != 'valence'").select(group, F.col("at").alias("from"), F.col("v").alias("increment"), "kind", F.explode(F.array(*map(F.lit, (1, 2, 3)))).alias("d"))
    decay = F.element_at(F.array(*map(F.lit, DECAY)), F.col("d"))
    reach = reach.groupBy(group, (F.col("from") + F.col("d")).alias("at")).agg(F.sum(F.when(F.col("kind") == "booster", F.col("increment") * decay)).alias("boost"), F.bool_or(F.col("kind") == "negation").alias("negated"))
    valued = hits.where("kind = 'valence' and v is not null").join(reach, [group, "at"], "left")
    sign = _sign(F.col("v"))
    turn = F.when(F.col("negated"), NEGATION_SCALAR).otherwise(1.0)
    # Capitals count only among other words, which is known for the group as a whole.
    sums = valued.groupBy(group).agg(
        F.sum((F.col("v") + F.coalesce("boost", F.lit(0.0)) * sign) * turn).alias("__plain"),
        F.sum(F.when(F.col("caps"), CAPS_INCREMENT * sign * turn).otherwise(0.0)).alias("__caps"),
    )
    total = F.coalesce(F.col("__plain") + F.when(F.col("__all_caps"), 0.0).otherwise(F.col("__caps")), F.lit(0.0))
    joined = groups.join(sums, group, "left").withColumn("__s", total)
    loud = F.col("__s") + F.when(F.col("__s") != 0, F.col("__excl") * EXCLAMATION_INCREMENT * _sign(F.col("__s"))).otherwise(0.0)
    return joined.select(group, (loud / F.sqrt(loud * loud + ALPHA)).alias("compound"))
