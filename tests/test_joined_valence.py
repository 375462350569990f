"""Valence of joined messages against plain scoring of the whole text; the messages are made up for the test."""

from __future__ import annotations

import math
import random
import re
from tessera.operators.valence import joined_valence

TABLE = [("good", 2.0, "valence"), ("bad", -1.5, "valence"), ("Fine", 0.8, "valence"), ("odd", None, "valence"), ("very", 0.293, "booster"), ("hardly", -0.293, "booster"), ("not", None, "negation")]


def plain_score(text):
    table = {t.lower(): (v, k) for t, v, k in TABLE}
    words = re.findall(r"[^\W\d_']+(?:'+[^\W\d_']*)*|'[^\W\d_']*", text)
    caps = [bool(re.search("[A-Z].*[A-Z]", w)) and not re.search("[a-z]", w) for w in words]
    known = [table.get(w.lower(), (None, "none")) for w in words]
    total = 0.0
    for i, (v, kind) in enumerate(known):
        if kind != "valence" or v is None:
            continue
        sign = math.copysign(1, v)
        value = v + (0.733 * sign if caps[i] and not all(caps) else 0)
        before = [(known[i - d], x) for d, x in ((1, 1.0), (2, 0.95), (3, 0.9)) if i >= d]
        value += sum(b * x * sign for (b, k), x in before if k == "booster")
        total += value * (-0.74 if any(k == "negation" for (_, k), _ in before) else 1)
    if total:
        total += min(4, text.count("!")) * 0.292 * math.copysign(1, total)
    return total / math.sqrt(total**2 + 15)


def test_rules_reach_over_the_ends_of_messages(spark):
    pick = random.Random(7)
    words = ["good", "bad", "fine", "odd", "very", "hardly", "not", "GOOD", "it", "is", "so!", "NOT", "12"]
    rows = [(c, i % 7, 100 * c + i, " ".join(pick.choices(words, k=pick.randint(0, 4)))) for c in range(12) for i in range(9)] + [(50, 1, 9001, "GOOD"), (50, 2, 9002, "VERY BAD"), (51, 1, 9003, "")]
    df = spark.createDataFrame(rows, "conv int, at int, id int, body string").repartition(5)
    found = {r.conv: r.compound for r in joined_valence(df, "conv", ["at", "id"], "body", spark.createDataFrame(TABLE, "term string, valence double, kind string")).collect()}
    texts = {}
    for conv, _, _, body in sorted(rows):
        texts[conv] = f"{texts.get(conv, '')} {body}"
    assert set(found) == set(texts) and all(abs(found[c] - plain_score(t)) < 1e-9 for c, t in texts.items())
