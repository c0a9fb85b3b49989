"""Ready-to-post text digests of report rows.

One message per report and tick: the title, an opening fence, a ruled table
with a header line and one line per row in ``pos`` order, and a closing fence::

    Title
    ```
    +-----+--------+
    | org | blocks |
    +-----+--------+
    | a   |   12   |   (cells centred, the odd space on the right)
    +-----+--------+
    ```

Column widths are the longest of the column name and its cell texts; NULL is an
empty cell and numbers print in decimal.  A tick without rows gets a
header-only message, so every day has one.  Each message folds at most the
report's row limit plus one rows, so the per-group ``collect_list`` is bounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEADERBOARD_TITLE = "Builders submitting to the relay, past 24 hours"
ORG_SHARE_TITLE = "Builder orgs submitting to the relay, past 24h"


def _center(text: Column, width: Column) -> Column:
    pad = width - F.length(text)
    left = F.floor(pad / 2).cast("int")
    return F.concat(F.repeat(F.lit(" "), left), text, F.repeat(F.lit(" "), pad - left))


def _line(cells: Sequence[Column], widths: Sequence[Column]) -> Column:
    parts = [F.lit("|")]
    for cell, width in zip(cells, widths):
        parts += [F.lit(" "), _center(cell, width), F.lit(" |")]
    return F.concat(*parts)


def _rule(widths: Sequence[Column]) -> Column:
    parts = [F.lit("+")]
    for width in widths:
        parts += [F.repeat(F.lit("-"), width + 2), F.lit("+")]
    return F.concat(*parts)


def _field_length(name: str):
    return lambda row: F.length(row[name])


def render(
    rows: DataFrame,
    groups: DataFrame,
    report: str,
    title: str,
    columns: Sequence[str],
    by: Sequence[str] = ("as_of",),
) -> DataFrame:
    """``(report, *by, message)``: one message per row of ``groups``.

    ``rows`` holds ``(*by, pos, *columns)``; groups without rows get a
    header-only table.  Each group's rows are gathered once, sorted by
    ``pos``, and the widths and lines are computed on that array, so the
    whole rendering is one aggregation and one join.
    """
    by = list(by)
    names = [f"c{i}" for i in range(len(columns))]
    cell = F.struct(
        F.col("pos"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in zip(columns, names)],
    )
    gathered = rows.groupBy(*by).agg(F.array_sort(F.collect_list(cell)).alias("_rows"))
    empty = F.array().cast(gathered.schema["_rows"].dataType)
    table = groups.select(*by).join(gathered, by, "left").withColumn(
        "_rows", F.coalesce(F.col("_rows"), empty)
    )
    for c, n in zip(columns, names):
        longest = F.array_max(F.transform("_rows", _field_length(n)))
        table = table.withColumn(f"_w{n}", F.greatest(F.lit(len(c)), F.coalesce(longest, F.lit(0))))
    widths = [F.col(f"_w{n}") for n in names]
    rule = _rule(widths)
    head = F.array(F.lit(title), F.lit("```"), rule, _line([F.lit(c) for c in columns], widths), rule)
    body = F.transform("_rows", lambda r: _line([r[n] for n in names], widths))
    tail = F.array(rule, F.lit("```"))
    return table.select(
        F.lit(report).alias("report"),
        *by,
        F.array_join(F.concat(head, body, tail), "\n").alias("message"),
    )
