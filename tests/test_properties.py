"""Properties of the report that hold for any data."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitreport.operators import missing_periods
from pitreport.plans.pipeline import ReportBuild
from pitreport.plans.ratings import expand_context
from pitreport.sources.read import Sources


@pytest.fixture(scope="module")
def sources(spark, data_dir):
    return Sources.read(spark, str(data_dir / "odd"))


@pytest.fixture(scope="module")
def report(sources):
    return Counter(map(tuple, ReportBuild(sources).report.collect()))


def _report(sources):
    return Counter(map(tuple, ReportBuild(sources).report.collect()))


def test_row_order_and_partitioning_do_not_matter(sources, report):
    def shuffle(df):
        return df.repartition(7).orderBy(F.rand(5)).repartition(3)

    shuffled = Sources(*(shuffle(d) for d in (sources.ratings, sources.balances, sources.statements, sources.entities)))
    assert _report(shuffled) == report


def test_repeated_balance_rows_change_no_total(sources, report):
    doubled = Sources(sources.ratings, sources.balances.unionByName(sources.balances), sources.statements, sources.entities)
    assert _report(doubled) == report


def test_rows_loaded_after_every_cutoff_change_nothing(sources, report):
    def later(df):
        return df.withColumn("sourcepopulateddate_", F.col("sourcepopulateddate_") + F.expr("INTERVAL 30 YEARS"))

    bal = later(sources.balances).withColumn("versionid_", F.col("versionid_") + F.lit(10**12))
    stm = later(sources.statements)
    more = Sources(sources.ratings, sources.balances.unionByName(bal), sources.statements.unionByName(stm), sources.entities)
    assert _report(more) == report


def test_total_debt_is_short_plus_long(sources):
    t = ReportBuild(sources).totals
    z = F.lit(0)
    bad = t.where(F.coalesce("totalbankingdebt", z) != F.coalesce("shorttermbankingdebt", z) + F.coalesce("longtermbankingdebt", z))
    assert bad.count() == 0


def test_gaps_and_years_fill_each_range(sources):
    r = ReportBuild(sources).report
    years = {}
    for row in r.select("entityid", "financialid", "fnc_year").collect():
        years.setdefault((row.entityid, row.financialid), set()).add(int(row.fnc_year))
    gaps = {}
    for row in missing_periods(r, ["entityid", "financialid"], F.col("fnc_year").cast("int")).collect():
        gaps.setdefault((row.entityid, row.financialid), set()).add(row.dates)
    for key, ys in years.items():
        g = gaps.get(key, set())
        assert not (g & ys)
        assert g | ys == set(range(min(ys), max(ys) + 1))


# ------------------------------------------------------------ context decoding
def decode(ctx: str):
    """Character-by-character reading of the context rules, for comparison."""
    colon = ctx.find(":")
    fin = ctx if colon < 0 else ctx[:colon]
    version = None
    for i, ch in enumerate(ctx):
        if ch != ";":
            continue
        j = i + 1
        while j < len(ctx) and ctx[j] not in ";#":
            j += 1
        if j < len(ctx) and ctx[j] == "#":
            version = ctx[i + 1:j]
            break
    start = 0
    for k in range(len(ctx) - 1):
        if ctx[k] == "#" and ctx[k + 1] not in ":*":
            start = k + 1
    ids = []
    for token in ctx[start:].split(";"):
        digits = ""
        for ch in token:
            if not ch.isascii() or not ch.isdigit():
                break
            digits += ch
        if digits:
            ids.append(digits)
    return fin, version, ids


contexts = st.builds(
    lambda fin, rest: fin + ":" + rest,
    st.from_regex(r"[1-9][0-9]{0,5}", fullmatch=True),
    st.text(alphabet="0123456789:#;*x", min_size=0, max_size=30),
).filter(lambda c: decode(c)[1] is None or (decode(c)[1].isdigit() and len(decode(c)[1]) <= 9))


@settings(max_examples=3, deadline=None)
@given(st.lists(contexts, min_size=150, max_size=150))
def test_context_decoding_matches_character_reading(spark, batch):
    import datetime as dt

    t = dt.datetime(2022, 1, 1)
    rows = [(str(i), c, t, t, t) for i, c in enumerate(batch)]
    df = spark.createDataFrame(
        rows,
        "entityid string, financialcontext string, approveddate timestamp_ntz, updateddate_ timestamp_ntz, sourcepopulateddate_ timestamp_ntz",
    )
    got = {}
    for r in expand_context(df).collect():
        got.setdefault(r.entityid, []).append((r.financialid, r.entityversion, r.statementid))
    for i, c in enumerate(batch):
        fin, version, ids = decode(c)
        want = [(int(fin), None if version is None else int(version), s) for s in ids]
        assert sorted(got.get(str(i), [])) == sorted(want), c


def test_session_time_zone_does_not_matter(spark, sources, report):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        shifted = _report(sources)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == report


# ---------------------------------------------------------------- decimal maths
cents = st.decimals(min_value=-10**9, max_value=10**9, places=2, allow_nan=False, allow_infinity=False)
fourths = st.decimals(min_value=-10**6, max_value=10**6, places=4, allow_nan=False, allow_infinity=False)


@settings(max_examples=2, deadline=None)
@given(st.lists(st.tuples(cents, fourths), min_size=300, max_size=300))
def test_ratio_rounds_exactly_half_away_from_zero(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    from pitreport.functions import ratio

    # A few exact half-cent cases and zero-rounding denominators among the random ones.
    pairs = list(pairs) + [(Decimal("201.00"), Decimal("200.0000")), (Decimal("-1.00"), Decimal("0.0040")), (Decimal("1.00"), Decimal("-0.0050"))]
    df = spark.createDataFrame([(i, n, d) for i, (n, d) in enumerate(pairs)], "i int, n decimal(19,2), d decimal(18,4)")
    got = {r.i: r.r for r in df.select("i", ratio(F.col("n"), F.col("d")).alias("r")).collect()}
    import decimal

    decimal.getcontext().prec = 60
    cent = Decimal("0.01")
    for i, (n, d) in enumerate(pairs):
        d2 = d.quantize(cent, rounding=ROUND_HALF_UP)
        want = Decimal("0.00") if d2 == 0 else (n / d2).quantize(cent, rounding=ROUND_HALF_UP)
        assert got[i] == want, (n, d)
