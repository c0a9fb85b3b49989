"""SQL statements of what the jobs return, one ``sql/<job>.sql`` file per job.

Each statement is plain DuckDB SQL over views named after the relay tables
(``payload_deliveries``, ``block_builders``, ``builder_aliases``,
``block_profitability``) and computes the job's default result from scratch,
defaults included, so the Spark job can be checked against an independent
engine.  Jobs whose result depends on the moment they run (the clock, an
approximation) have no statement.
"""

from __future__ import annotations

from importlib import resources


def _folder():
    return resources.files("blockboard.plans") / "sql"


def sql(name: str) -> str:
    """The statement for job ``name``."""
    return (_folder() / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    """Every statement, by job name."""
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(_folder().iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
