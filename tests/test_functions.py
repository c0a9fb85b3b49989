"""Column helpers: labels, percentages, key checks, ticks and time zones."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from blockboard.functions import numbers as num
from blockboard.functions import text
from blockboard.functions import time as t


def one(spark, column, value=None, ddl="s string"):
    df = spark.createDataFrame([(value,)], ddl)
    return df.select(column.alias("x")).first()["x"]


@pytest.mark.parametrize(
    "key, short",
    [
        ("0x" + "a" * 96, "0xaaaaaa..aaaaaa"),
        ("abc", "abc..abc"),
        ("p", "p..p"),
        ("構築者七八九十一二三", "構築者七八九十一..八九十一二三"),
    ],
)
def test_short_key_counts_code_points_and_overlaps(spark, key, short):
    assert one(spark, text.short_key(F.col("s")), key) == short


def test_org_label_prefers_alias_then_nonempty_description(spark):
    df = spark.createDataFrame(
        [("alpha", "alpha-1", "abc"), (None, "", "abc"), (None, " ", "abc"), (None, None, "abcdefghij")],
        "v string, d string, k string",
    )
    got = [r["x"] for r in df.select(text.org_label(F.col("v"), F.col("d"), F.col("k")).alias("x")).collect()]
    assert got == ["alpha", "abc..abc", " ", "abcdefgh..efghij"]


@pytest.mark.parametrize(
    "key, canonical, repaired",
    [
        ("0x" + "ab" * 48, True, "0x" + "ab" * 48),
        ("0x" + "AB" * 48, False, "0x" + "ab" * 48),
        ("0X" + "ab" * 48, False, "0x" + "ab" * 48),
        ("0x" + "ab" * 48 + " ", False, "0x" + "ab" * 48),
        ("0x" + "ab" * 48 + "\n", False, "0x" + "ab" * 48),
        ("0x" + "ab" * 47, False, None),
        ("0xzz" + "ab" * 47, False, None),
    ],
)
def test_canonical_keys_and_repair(spark, key, canonical, repaired):
    assert one(spark, text.is_canonical_key(F.col("s")), key) is canonical
    assert one(spark, text.repaired_key(F.col("s")), key) == repaired


@pytest.mark.parametrize(
    "part, total, tenths, shown",
    [
        (1, 16, 63, "6.3%"),
        (45, 80, 563, "56.3%"),
        (1, 80, 13, "1.3%"),
        (10, 10, 1000, "100.0%"),
        (0, 3, 0, "0.0%"),
        (1, 3, 333, "33.3%"),
        (2, 3, 667, "66.7%"),
        (1999, 2000, 1000, "100.0%"),
        (10**15, 3 * 10**15, 333, "33.3%"),
    ],
)
def test_percent_rounds_half_up_exactly(spark, part, total, tenths, shown):
    df = spark.createDataFrame([(part, total)], "p bigint, t bigint")
    row = df.select(
        num.percent_tenths(F.col("p"), F.col("t")).alias("tenths"),
        num.percent_text(num.percent_tenths(F.col("p"), F.col("t"))).alias("shown"),
    ).first()
    assert (row["tenths"], row["shown"]) == (tenths, shown)


def test_checked_int_fails_on_overflow(spark):
    assert one(spark, num.checked_int(F.col("n")), 2**31 - 1, "n bigint") == 2**31 - 1
    with pytest.raises(Exception, match="32-bit"):
        one(spark, num.checked_int(F.col("n")), 2**31, "n bigint")


@pytest.mark.parametrize(
    "text_value, delta",
    [
        ("1 day", timedelta(days=1)),
        ("7 days", timedelta(days=7)),
        ("10 minutes", timedelta(minutes=10)),
        ("1 day 1 microsecond", timedelta(days=1, microseconds=1)),
        (30, timedelta(days=30)),
    ],
)
def test_parse_duration(text_value, delta):
    assert t.parse_duration(text_value) == delta


@pytest.mark.parametrize("bad", ["", "day", "1", "one day", "1 fortnight"])
def test_parse_duration_rejects(bad):
    with pytest.raises(ValueError):
        t.parse_duration(bad)


@pytest.mark.parametrize(
    "stamp, days",
    [
        ("2024-01-01 20:00:00", ["2024-01-02 08:00:00"]),
        ("2024-01-02 08:00:00", ["2024-01-02 08:00:00", "2024-01-03 08:00:00"]),
        ("2024-01-02 08:00:00.000001", ["2024-01-03 08:00:00"]),
        ("2024-01-02 07:59:59.999999", ["2024-01-02 08:00:00"]),
        ("1970-01-01 00:00:00", ["1970-01-01 08:00:00"]),
    ],
)
def test_day_ticks_close_both_ends(spark, stamp, days):
    got = one(spark, t.day_ticks(F.col("s").cast("timestamp_ntz")), stamp)
    assert got == [datetime.fromisoformat(d) for d in days]


def test_null_timestamp_has_no_day(spark):
    assert one(spark, t.day_ticks(F.col("s").cast("timestamp_ntz")), None) == []


def test_instants_do_not_depend_on_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    stamp = "2024-01-02 08:00:00.000001"
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            ntz = F.col("s").cast("timestamp_ntz")
            back = one(spark, t.instant_to_ntz(t.ntz_to_instant(ntz)), stamp)
            micros = one(spark, F.unix_micros(t.ntz_to_instant(ntz)), stamp)
            assert back == datetime.fromisoformat(stamp)
            assert micros == 1704182400000001
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_latest_tick():
    assert t.latest_tick_at_or_before(datetime(2026, 6, 30, 23, 53)) == datetime(2026, 6, 30, 8)
    assert t.latest_tick_at_or_before(datetime(2026, 6, 30, 7, 0)) == datetime(2026, 6, 29, 8)
    assert t.latest_tick_at_or_before(datetime(2026, 6, 30, 8, 0)) == datetime(2026, 6, 30, 8)


def test_percent_text_matches_decimal_half_up(spark):
    from decimal import ROUND_HALF_UP, Decimal

    pairs = [(p, t_) for t_ in (1, 2, 3, 7, 16, 80, 999, 12345, 10**12 + 7) for p in range(0, 40)] + [
        (t_, t_) for t_ in (1, 9, 10**12)
    ]
    df = spark.createDataFrame([(p, q) for p, q in pairs if p <= q], "p bigint, t bigint")
    got = {
        (r.p, r.t): r.shown
        for r in df.select("p", "t", num.percent_text(num.percent_tenths(F.col("p"), F.col("t"))).alias("shown")).collect()
    }
    for (p, q), shown in got.items():
        tenths = (Decimal(1000 * p) / Decimal(q)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
        assert shown == f"{int(tenths) // 10}.{int(tenths) % 10}%"
