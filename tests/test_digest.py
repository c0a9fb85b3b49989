"""The text layout of digest messages."""

from __future__ import annotations

from datetime import datetime

from blockboard.operators import digest


def test_layout_centres_cells_with_the_odd_space_right(spark):
    rows = spark.createDataFrame(
        [(datetime(2024, 1, 2, 8), 2, "b", 7, None), (datetime(2024, 1, 2, 8), 1, "abcd", 12, "x")],
        "as_of timestamp_ntz, pos int, name string, blocks bigint, note string",
    )
    ticks = spark.createDataFrame([(datetime(2024, 1, 2, 8),), (datetime(2024, 1, 3, 8),)], "as_of timestamp_ntz")
    out = digest.render(rows, ticks, "r", "Title", ["name", "blocks", "note"])
    messages = {r.as_of: r.message for r in out.collect()}
    assert messages[datetime(2024, 1, 2, 8)].split("\n") == [
        "Title",
        "```",
        "+------+--------+------+",
        "| name | blocks | note |",
        "+------+--------+------+",
        "| abcd |   12   |  x   |",
        "|  b   |   7    |      |",
        "+------+--------+------+",
        "```",
    ]
    assert messages[datetime(2024, 1, 3, 8)].split("\n") == [
        "Title",
        "```",
        "+------+--------+------+",
        "| name | blocks | note |",
        "+------+--------+------+",
        "+------+--------+------+",
        "```",
    ]
