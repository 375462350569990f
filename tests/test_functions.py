"""Column functions against plain-Python versions on generated strings (odd ones included)."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata

from pyspark.sql import functions as F

from tessera.functions import dates, numbers, text

ALPHABET = list("0123456789/-. ,aZ+") + ["\t", " ", "é", "Ö", "!", "'", '"']


def _strings(seed: int, n: int = 3000) -> list:
    rnd = random.Random(seed)
    out = ["", " ", None, "NaN", " 12 ", "-3.5", "1,234.00", "31/02/2024", "2024-13-01", "05/03/2024", "5-3-2024", "2024-02-29"]
    for _ in range(n):
        k = rnd.randint(0, 12)
        out.append("".join(rnd.choice(ALPHABET) for _ in range(k)))
        d = dt.date(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 2000))
        out.append(rnd.choice([f"{d.day}/{d.month}/{d.year}", f"{d.day:02d}-{d.month:02d}-{d.year}", d.isoformat(), f" {d.month}/{d.day}/{d.year} "]))
    return out


def _py_date_dmy(s):
    if s is None:
        return None
    s = s.strip(" ")
    for regex, fmt in [(r"\d{1,2}/\d{1,2}/\d{4}", "%d/%m/%Y"), (r"\d{1,2}-\d{1,2}-\d{4}", "%d-%m-%Y"), (r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d")]:
        if re.fullmatch(regex, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                pass
    return None


def _py_number(s):
    if s is None:
        return None
    t = s.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return float(t)
    return "NaN" if t == "NaN" else None


def _py_fingerprint(s):
    if s is None:
        return None
    s = re.sub(r"^\s+|\s+$", "", s, flags=re.ASCII).lower()
    s = "".join(unicodedata.normalize("NFKD", ch)[0] if "À" <= ch <= "ɏ" and unicodedata.normalize("NFKD", ch)[0].isascii()
                and unicodedata.normalize("NFKD", ch)[0].isalpha() else ch for ch in s)
    s = "".join(ch for ch in s if ch.isalpha() or ch.isdecimal() or ch in " \t\n\r\f\x0b")
    return " ".join(sorted(set(w for w in re.split(r"[ \t\n\r\f\x0b]+", s) if w)))


def test_date_ladder_and_number_parsing(spark):
    values = _strings(1)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, s string")
    rows = df.select("i", dates.parse_date(F.col("s"), "DMY").alias("d"), numbers.text_to_double(F.col("s")).alias("x")).collect()
    for r in rows:
        assert r["d"] == _py_date_dmy(values[r["i"]]), values[r["i"]]
        x = r["x"]
        want = _py_number(values[r["i"]])
        assert ("NaN" if x is not None and x != x else x) == want, values[r["i"]]


def test_fingerprint_and_tokens(spark):
    values = _strings(2) + ["Acme, Inc.", "inc ACME", "Ärger  Öl", "  x\ty  ", "a-b_c d"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, s string")
    rows = df.select("i", text.fingerprint(F.col("s")).alias("f"), text.word_tokens(F.col("s")).alias("w"),
                     text.letter_tokens(F.col("s")).alias("l")).collect()
    for r in rows:
        v = values[r["i"]]
        assert r["f"] == _py_fingerprint(v), v
        if v is None:
            continue
        assert r["w"] == [t for t in re.split(r"[^a-z0-9_]+", v.lower()) if t], v
        assert r["l"] == [t for t in re.sub(r"[^A-Za-z ]", "", v).lower().split(" ") if t], v


def test_week_and_month_buckets(spark):
    rnd = random.Random(3)
    times = [dt.datetime(2023, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 3 * 365 * 24 * 60)) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    out = df.select("t", *[dates.period_start(F.col("t"), F.lit(g)).alias(g) for g in dates.GRAINS]).collect()
    for r in out:
        t = r["t"]
        d = t.date()
        assert r["hour"] == t.replace(minute=0, second=0, microsecond=0)
        assert r["day"] == dt.datetime.combine(d, dt.time())
        sunday = d + dt.timedelta(days=(6 - d.weekday()) % 7)
        assert r["week"] == dt.datetime.combine(sunday, dt.time()) and sunday.weekday() == 6 and 0 <= (sunday - d).days < 7
        assert r["month"] == dt.datetime(d.year, d.month, 1)
        assert r["quarter"] == dt.datetime(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def test_results_do_not_depend_on_the_session_time_zone(spark):
    from support import data_folder
    from tessera.plans import forecasting, wrangling

    folder = data_folder("sf0.01")
    jobs = [wrangling.split_updated_at, wrangling.facet_filter_vehicles, wrangling.facet_refresh_vehicles,
            forecasting.regularize_series, forecasting.series_future_dates]
    utc = [sorted(map(tuple, j(spark, folder).collect())) for j in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = [sorted(map(tuple, j(spark, folder).collect())) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
