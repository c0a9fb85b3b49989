"""Arrival-order checks: which records came in behind newer ones.

The running maximum of ``inserted_at`` in id (arrival) order is a prefix scan
over the whole table.  A window ordered by id without a partition would pull
every row into one task, so the scan runs in two levels instead:

1. ids are cut into contiguous buckets of at most about ``rows_per_bucket``
   rows, and at least a few per core; a window per bucket gives each row the
   maximum of the earlier rows of its own bucket, in parallel;
2. the per-bucket maxima (one row for a million records) get an exclusive running maximum, which is broadcast back so each
   row also sees the maximum of all earlier buckets.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockboard.functions import time as t

ROWS_PER_BUCKET = 1_000_000


def prefix_max_before(
    rows: DataFrame,
    order: str,
    value: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    bounds: tuple[int, int, int] | None = None,
) -> DataFrame:
    """``rows`` plus ``max_before``: the greatest ``value`` among rows with a smaller ``order``.

    ``order`` must be unique.  NULL for the first row.  ``bounds`` is
    ``(min order, max order, about how many rows)``; it is computed when not
    given, and only sizes the buckets.
    """
    if bounds is None:
        bounds = tuple(rows.agg(F.min(order), F.max(order), F.count(F.lit(1))).first())
    lo, hi, n = bounds
    if n == 0:
        return rows.withColumn("max_before", F.lit(None).cast(rows.schema[value].dataType))
    # Enough buckets to keep every core busy, few enough to bound the broadcast.
    parallel = 4 * rows.sparkSession.sparkContext.defaultParallelism
    wanted = max(math.ceil(n / rows_per_bucket), min(parallel, math.ceil(n / 1000)))
    buckets = max(1, wanted)
    width = max(1, math.ceil((hi - lo + 1) / buckets))
    bucketed = rows.withColumn(
        "_bucket", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("bigint")
    )
    earlier = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = bucketed.withColumn("_within", F.max(value).over(earlier))
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(value).alias("_bucket_max"))
    before = per_bucket.select(
        "_bucket",
        F.max("_bucket_max")
        .over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before"),
    )
    joined = within.join(F.broadcast(before), "_bucket")
    return joined.withColumn("max_before", F.greatest("_within", "_before")).drop(
        "_bucket", "_within", "_before"
    )


def late_rows(
    deliveries: DataFrame,
    lo: datetime | str,
    hi: datetime | str,
    delay: timedelta,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """``(id, inserted_at, max_before, lag_us)`` for records more than ``delay`` late.

    Considers distinct ids with ``lo <= inserted_at < hi`` (copies of an id are
    identical, so each counts once).  The copies collapse in a partial
    aggregation before any shuffle, so even an id stored a billion times
    reaches the bucket windows once.
    """
    ts = F.col("inserted_at")
    in_range = deliveries.select("id", "inserted_at").where((ts >= t.ts_lit(lo)) & (ts < t.ts_lit(hi)))
    bounds = tuple(in_range.agg(F.min("id"), F.max("id"), F.count(F.lit(1))).first())
    considered = in_range.groupBy("id").agg(F.max("inserted_at").alias("inserted_at"))
    scanned = prefix_max_before(considered, "id", "inserted_at", rows_per_bucket, bounds)
    late = scanned.where(ts < F.col("max_before") - F.lit(delay))
    return late.select(
        "id",
        "inserted_at",
        "max_before",
        F.timestamp_diff("MICROSECOND", ts, F.col("max_before")).alias("lag_us"),
    )
