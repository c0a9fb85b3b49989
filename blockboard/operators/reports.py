"""The builder leaderboard and the organisation share report.

Each report is *count* then *rank*: the count step reads the fact table once
and produces one row per key and tick; the rank step
(:mod:`blockboard.operators.ranking`) is shared by a single moment, a range of
ticks and a stream's closed days.

* **Builder leaderboard** -- keys with more than ``above`` delivered rows in
  the trailing window, the ``limit`` busiest with their raw registry
  description, then ``('others', total - listed, 'others')``.
* **Organisation share** -- blocks per organisation label, the ``limit``
  busiest, each with its share of *all* window rows as text.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockboard.functions import time as t
from blockboard.operators import counts as c
from blockboard.operators import digest, labels, ranking

LEADERBOARD = "builder_leaderboard"
ORG_SHARE = "org_share"
LEADERBOARD_COLUMNS = ("builder_pubkey", "blocks", "description")
ORG_SHARE_COLUMNS = ("org", "blocks", "share")


def moment(spark_df: DataFrame, as_of: datetime | str) -> DataFrame:
    """A one-row ``as_of`` frame: the single group of a one-moment report."""
    return spark_df.sparkSession.range(1).select(t.ts_lit(as_of).alias("as_of"))


def leaderboard_at(
    deliveries: DataFrame,
    registry: DataFrame,
    as_of: datetime | str,
    lookback: timedelta | str | int = "1 day",
    above: int = 10,
    limit: int = 20,
) -> DataFrame:
    """``(as_of, pos, builder_pubkey, blocks, description)`` at one moment."""
    counts = c.window_counts(deliveries, as_of, lookback)
    return ranking.leaderboard(counts, registry, moment(deliveries, as_of), above, limit)


def org_share_at(
    deliveries: DataFrame,
    registry: DataFrame,
    aliases: DataFrame,
    as_of: datetime | str,
    lookback: timedelta | str | int = "1 day",
    limit: int = 10,
) -> DataFrame:
    """``(as_of, pos, org, blocks, share)`` at one moment."""
    counts = c.window_counts(deliveries, as_of, lookback)
    return ranking.org_share(counts, labels.resolve_labels(registry, aliases), limit)


def leaderboard_series(
    counts: DataFrame,
    registry: DataFrame,
    ticks: DataFrame,
    above: int = 10,
    limit: int = 20,
) -> DataFrame:
    """The leaderboard for every tick of ``ticks``, from daily counts."""
    return ranking.leaderboard(counts, registry, ticks, above, limit)


def org_share_series(
    counts: DataFrame, registry: DataFrame, aliases: DataFrame, limit: int = 10
) -> DataFrame:
    """The organisation share report for every tick holding rows."""
    return ranking.org_share(counts, labels.resolve_labels(registry, aliases), limit)


def range_counts(
    deliveries: DataFrame,
    start: date | datetime | str,
    end: date | datetime | str,
    at: str | time | timedelta = t.DEFAULT_AT,
) -> DataFrame:
    """Daily counts ``(as_of, builder_pubkey, n)`` for the ticks of a date range."""
    return c.daily_counts(deliveries, start, end, at)


def digests(
    board: DataFrame | None,
    share: DataFrame | None,
    ticks: DataFrame,
) -> DataFrame:
    """``(report, as_of, message)`` for both reports (either may be None)."""
    parts = []
    if board is not None:
        parts.append(
            digest.render(board, ticks, LEADERBOARD, digest.LEADERBOARD_TITLE, LEADERBOARD_COLUMNS)
        )
    if share is not None:
        parts.append(
            digest.render(share, ticks, ORG_SHARE, digest.ORG_SHARE_TITLE, ORG_SHARE_COLUMNS)
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def multi_lookback_counts(
    deliveries: DataFrame, as_of: datetime | str, lookback_days: list[int]
) -> DataFrame:
    """``(lookback_days, builder_pubkey, n)`` for several windows in one scan.

    The scan reads the longest window once.  Each row is counted once, under
    the shortest lookback whose window holds it (its *band*); the counts of a
    lookback are then the sums over its band and all shorter ones, taken from
    the small per-band counts.
    """
    days = sorted(set(lookback_days))
    end = t.to_datetime(as_of)
    rows = c.w.trailing_window(deliveries, end, days[-1]).select("builder_pubkey", "inserted_at")
    band = F.lit(days[-1])
    for d in reversed(days[:-1]):
        band = F.when(F.col("inserted_at") >= t.ts_lit(end - t.parse_duration(d)), F.lit(d)).otherwise(band)
    per_band = c.key_counts(rows.select("builder_pubkey", band.alias("band")), by=["band"])
    holding = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: d >= F.col("band"))
    return (
        per_band.select("builder_pubkey", "n", F.explode(holding).alias("lookback_days"))
        .groupBy("lookback_days", "builder_pubkey")
        .agg(F.sum("n").cast("bigint").alias("n"))
    )
