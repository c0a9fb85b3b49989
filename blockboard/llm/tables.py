"""Intermediate tables and joins to small tables of statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from blockboard.session import run_folder

#: A table of statistics is broadcast up to this many rows.
BROADCAST_ROWS = 20_000
#: Beyond it, the rows of each key are dealt over this many parts.
PARTS = 64
#: Spark's setting to remove shuffle files when a query ends, not when memory is next tidied.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, name: str) -> str:
    """Write ``df`` to a new shared folder and drop the shuffle files that this took."""
    conf, path = df.sparkSession.conf, run_folder(df.sparkSession, name)
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEANUP, before)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks it ran, not the
    steps before.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_written(df, name))


class Scratch:
    """The intermediate tables of one job, each removed as soon as nothing reads it.

    A loop that stores its state under one name holds two generations at most.
    """

    def __init__(self) -> None:
        self._tables: dict[str, tuple[SparkSession, str]] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Like ``stored``; then remove the table that had this name before."""
        session, path = df.sparkSession, _written(df, name)
        self.remove(name)
        self._tables[name] = session, path
        return session.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Remove the tables of these names, so far as this object wrote them."""
        for session, path in [self._tables.pop(name) for name in names if name in self._tables]:
            folder = session._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(session._jsc.hadoopConfiguration()).delete(folder, True)


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, out of the way of new names."""
    return F.struct(*[F.col(f"`{name}`") for name in df.columns])


def attach(rows: DataFrame, stats: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add the column ``value`` of the stored table ``stats`` by equal ``keys``.

    NULL equals NULL, and rows without a partner get NULL.  ``stats`` has one
    row per key.  It is broadcast if its counted rows are few; otherwise every
    key is repeated ``PARTS`` times and the rows of a hot key are dealt over
    these parts.
    """
    right = stats.select(F.struct(*keys).alias("stats_key"), F.col(value))
    rows = rows.withColumn("rows_key", F.struct(*keys))
    if stats.count() <= BROADCAST_ROWS:
        joined = rows.join(F.broadcast(right), F.col("rows_key").eqNullSafe(F.col("stats_key")), "left")
        return joined.drop("rows_key", "stats_key")
    rows = rows.withColumn("rows_part", F.floor(F.rand(7) * PARTS).cast("int"))
    right = right.withColumn("stats_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    same = F.col("rows_key").eqNullSafe(F.col("stats_key")) & (F.col("rows_part") == F.col("stats_part"))
    return rows.join(right, same, "left").drop("rows_key", "stats_key", "rows_part", "stats_part")
