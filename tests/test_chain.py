"""Streaks, rival blocks, registry rules and suggested organisations on small chains made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from blockboard.plans import chain, registry
from blockboard.sources import schemas
from cases import A, ALIASES, B, C, D, E

BIG = 10**37


@pytest.fixture
def relay(spark, scratch):
    """Writes tables whose rows name only the columns that matter, and returns their folder."""

    def write(deliveries, builders=(), measurements=()):
        aliases = [dict(zip("kv", pair)) for pair in ALIASES]
        tables = {
            "payload_deliveries": deliveries, "block_builders": builders,
            "block_profitability": measurements, "builder_aliases": aliases,
        }
        for name, rows in tables.items():
            spark.createDataFrame(list(rows), schemas.SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
        return scratch

    return write


def block(id, name, parent=None, slot=None, key=A, value=None, **more):
    return {"id": id, "block_hash": name, "parent_hash": parent, "slot": id if slot is None else slot, "builder_pubkey": key, "value": None if value is None else Decimal(value), **more}


def found(df):
    return sorted(tuple(row) for row in df.collect())


def test_streaks_of_any_length_fork_and_end(spark, relay):
    long = [block(k, f"a{k}", f"a{k - 1}", value=BIG // 100 if k % 2 else None) for k in range(100)]
    fork = [block(200, "fork", "a49", value=1)]
    copies = [long[7], block(300, "a8", "elsewhere", key=B)]
    unlinked = [
        block(400, "b1", "a99", key=B), block(401, "b2", "b1", slot=400, key=B),  # another builder, then the same slot
        block(402, "n1", "x", key=None), block(403, "n2", "n1", key=None),
        block(404, "self", "self"), block(405, "lost", None),
    ]
    unvalued = [block(500, "c1", "y", key=C), block(501, "c2", "c1", key=C)]
    got = found(chain.builder_block_streaks(spark, relay(long + fork + copies + unlinked + unvalued)))
    assert got == [
        ("a99", "a0", A, 100, 0, 99, 50 * (BIG // 100)),
        ("c2", "c1", C, 2, 500, 501, None),
        ("fork", "a0", A, 51, 0, 200, 25 * (BIG // 100) + 1),
    ]


def test_rival_blocks_of_a_slot(spark, relay):
    def sent(name, slot, proposer, key=A):
        return block(1, name, slot=slot, key=key, proposer_pubkey=proposer)

    rows = [
        sent("x", 1, "p"), sent("y", 1, "p", B), sent("z", 1, "q", None), sent("z", 1, "q", None),
        sent("same", 2, "p"), sent("same", 2, "q", B),
        sent("u", 3, "p", None), sent("v", 3, "q", None),
    ]
    measured = [{"block_hash": name, "slot": 9} for name in ("x", "x", "z", "same", "other")]
    assert found(chain.slot_conflicts(spark, relay(rows, measurements=measured))) == [(1, 3, 2, 2, 1, 2), (3, 2, 0, 2, 0, 0)]


def test_blacklists_and_collateral(spark, relay):
    def rule(key, collateral, listed=False):
        return {"builder_pubkey": key, "collateral_wei": None if collateral is None else Decimal(collateral), "is_blacklisted": listed}

    rules = [rule(A, 5), rule(A, BIG), rule(B, None), rule(B, None), rule(C, 3, True), rule(C, None), rule(D, 7)]
    over = block(1, "a", value=BIG + 4)
    rows = [
        over, over, block(2, "b", value=BIG), block(3, "c", key=B, value=2), block(4, "d", key=B, value=0),
        block(5, "e", key=C), block(6, "f", key=D, value=7), block(7, "g", key=E, value=BIG), block(8, "h", key=None, value=9),
    ]
    assert found(registry.registry_rules_audit(spark, relay(rows, rules))) == [
        (A, False, BIG, 2, 1, 4), (B, False, None, 2, 1, 2), (C, True, 3, 1, 0, 0)
    ]


def test_organisations_by_shared_graffiti(spark, relay):
    marks = [
        (A, "fast"), (B, "fast"), (C, "fast"), (C, "fast"), (C, "Fast"),  # alpha and gamma tie on "fast"
        (D, "fast"), (D, "Fast"), (D, "Fast"), (D, ""), (D, None),
        (E, "FAST"), (E, ""), (A.upper(), "fast"), (None, "fast"),
    ]
    rows = [block(k, f"h{k}", key=key, extra_data=mark) for k, (key, mark) in enumerate(marks)]
    known = [{"builder_pubkey": key, "description": text} for key, text in ((A, "alpha-1"), (B, "alpha-2"), (C, "gamma"))]
    got = found(registry.unregistered_org_suggestions(spark, relay([*rows, rows[5], rows[5]], known)))
    assert got == [(A.upper(), 1, "alpha", 1), (D, 5, "gamma", 2), (E, 2, None, 0)]


def test_empty_tables(spark, relay):
    folder = relay([])
    jobs = (chain.builder_block_streaks, chain.slot_conflicts, registry.registry_rules_audit, registry.unregistered_org_suggestions)
    assert all(job(spark, folder).isEmpty() for job in jobs)
