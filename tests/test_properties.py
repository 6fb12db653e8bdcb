"""Column functions against brute-force Python on generated values."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from churnlens.functions import parse_join_date, rounded_mean, utc_date
from churnlens.functions.text import strip_junk

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_join_date(text):
    import re

    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    y, m, d = (int(p) for p in text.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


date_texts = st.one_of(
    st.builds(
        lambda y, m, d, pad: f"{y:04d}-{m:02d}-{d:02d}" if pad else f"{y}-{m}-{d}",
        st.integers(1900, 2099),
        st.integers(0, 13),
        st.integers(0, 32),
        st.booleans(),
    ),
    st.sampled_from(["", "N/A", "2019/01/05", "31/12/2018", "2019-1-5 ", "2019-001-05", "0000-00-00"]),
    st.none(),
)


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_join_date_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_join_date("s")).collect()]
    assert got == [python_join_date(t) for t in texts]


money = st.decimals(min_value=Decimal("-99999.99"), max_value=Decimal("99999.99"), places=2, allow_nan=False)


@SETTINGS
@given(st.lists(st.one_of(money, st.none()), min_size=1, max_size=30))
def test_rounded_mean_matches_exact_fractions(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    got = df.agg(rounded_mean("v")).first()[0]
    present = [v for v in values if v is not None]
    if not present:
        assert got is None
        return
    mean = Fraction(sum(present)) / len(present)
    sign = -1 if mean < 0 else 1
    # half away from zero: floor(|mean| * 100 + 1/2), sign restored
    cents = sign * int(abs(mean) * 100 + Fraction(1, 2))
    assert got == float(Decimal(cents) / 100), values


surnames = st.text(alphabet="abcAZ ?'-éøÖÓüá", max_size=12)


@SETTINGS
@given(st.lists(st.one_of(surnames, st.none()), min_size=1, max_size=30))
def test_surname_cleaning_and_folding(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    rows = df.select(strip_junk("s").alias("c")).collect()
    for n, r in zip(names, rows):
        assert r.c == (None if n is None else n.replace("?", ""))


@SETTINGS
@given(st.lists(st.integers(-2_000_000_000, 4_000_000_000), min_size=1, max_size=30))
def test_utc_date_ignores_session_zone(spark, seconds):
    df = spark.createDataFrame([(s,) for s in seconds], "s long").select(F.timestamp_seconds("s").alias("ts"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(utc_date("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.date(1970, 1, 1) + dt.timedelta(days=s // 86400) for s in seconds]
