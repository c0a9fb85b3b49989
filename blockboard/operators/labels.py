"""Organisation labels for registry rows.

A registry row's label is the alias mapped from its exact description, else its
description unless that is empty, else its shortened key.  Labels are computed
on the registry side, so a delivering key with no registry row gets no label
and falls under the NULL organisation.

Both tables are dimensions (hundreds of rows); their joins are left to the
planner, which broadcasts them after checking their size against
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join
if they ever outgrow it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockboard.functions.text import org_label

KEY = "builder_pubkey"


def alias_lookup(registry: DataFrame, aliases: DataFrame, key: str = KEY, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, key, description, v)`` for every stored registry row, repeats kept.

    ``v`` is the organisation whose alias text equals the description exactly
    (case, spaces and code points count), else NULL.
    """
    a = aliases.select(F.col("k").alias("_k"), F.col("v"))
    return registry.join(a, F.col("description") == F.col("_k"), "left").select(
        *by, key, "description", "v"
    )


def resolve_labels(registry: DataFrame, aliases: DataFrame, key: str = KEY, by: Sequence[str] = ()) -> DataFrame:
    """``(*by, key, description, org)``, one row per distinct (key, description).

    Exact repeats of a registry row collapse; a key stored with two different
    descriptions keeps both rows, even when both map to one organisation, so
    it counts twice in a roll-up.  (The alias table maps each text once, so
    distinct ``(key, alias, description)`` equals distinct ``(key,
    description)``.)  ``org`` is never NULL.  ``by`` names columns that tell
    several registries apart, such as dated snapshots.
    """
    looked = alias_lookup(registry, aliases, key, by).distinct()
    return looked.select(
        *by, key, "description", org_label(F.col("v"), F.col("description"), F.col(key)).alias("org")
    )


def org_keys(labels: DataFrame, key: str = KEY) -> DataFrame:
    """``(org, n_keys, builder_pubkeys)``: the distinct keys carrying each label.

    Keys are sorted by code point (UTF-8 byte order).  One group per label of
    the registry, which is a dimension table, so the collected lists are
    bounded by its size.
    """
    keys = labels.groupBy("org").agg(F.array_sort(F.collect_set(key)).alias("builder_pubkeys"))
    return keys.select("org", F.size("builder_pubkeys").cast("bigint").alias("n_keys"), "builder_pubkeys")
