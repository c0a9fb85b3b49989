"""Run one job from the command line, for example under ``spark-submit``.

    python -m blockboard daily_stats_run --source /data/relay --run-date 2026-06-30
    python -m blockboard builder_leaderboard_series --source /data/relay \\
        --start 2026-06-01 --end 2026-06-30 --write /shared/series

Every job of :mod:`blockboard.plans` taking ``(spark, source, ...)`` is
available; its keyword parameters become options (``as_of`` is
``--as-of``).  The result is shown, or written as Parquet with ``--write``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from blockboard.plans import (
    approximate,
    breakdowns,
    chain,
    monitoring,
    payments,
    registry,
    repairs,
    reports,
    storage,
    streams,
    trends,
)

MODULES = (reports, repairs, breakdowns, registry, chain, monitoring, trends, approximate, payments, storage, streams)


def jobs() -> dict:
    """Every job function, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "source"]:
                found[name] = fn
    return found


def _convert(text: str, default):
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, tuple):
        return tuple(int(part) for part in text.split(","))
    return text


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m blockboard", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet per relay table")
    parser.add_argument("--write", help="write the result as Parquet to this path instead of showing it")
    parser.add_argument("--show", type=int, default=50, help="rows to show (default 50)")
    known, rest = parser.parse_known_args(argv)
    fn = available[known.job]
    signature = inspect.signature(fn)
    kwargs = {}
    for flag, value in zip(rest[0::2], rest[1::2]):
        name = flag.lstrip("-").replace("-", "_")
        if name not in signature.parameters:
            parser.error(f"{known.job} has no parameter {flag}")
        kwargs[name] = _convert(value, signature.parameters[name].default)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"blockboard-{known.job}").getOrCreate()
    result = fn(spark, known.source, **kwargs)
    if known.write:
        result.write.mode("overwrite").parquet(known.write)
    else:
        result.show(known.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
