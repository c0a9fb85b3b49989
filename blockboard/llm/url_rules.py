"""URL filtering by listed rules and by association rules mined from them.

Listed rules name hosts and paths to allow or block.  For the pages that none of
them covers, FP-growth finds the combinations of URL tokens that go with bad
labelled pages, and those with enough support and confidence block a page.  Everything is DataFrame functions and Spark's
own FP-growth.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

from blockboard.llm.tables import BROADCAST_ROWS, stored

#: Host, path prefix and verdict of each listed rule.
LISTED = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: Least number of bad examples with a combination, however many examples there are,
#: and least part of all examples with it that is bad.
LEAST_PAGES, CONFIDENCE = 20, 0.9
BAD = "label=bad"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of ``url``; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def listed_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``rule`` and ``verdict`` of the longest listed rule that fits, else NULL."""
    fitting = None
    for name, start, verdict in sorted(rules, key=lambda rule: -len(rule[0] + rule[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        answer = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, answer) if fitting is None else fitting.when(fits, answer)
    return fitting


def tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: every part of the host but the site's own name, and path folders.

    Numbers and file names differ from page to page, so only folders count.
    """
    parts = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host="), x))
    folders = F.slice(F.split(path, "/"), 2, F.greatest(F.size(F.split(path, "/")) - 2, F.lit(0)))
    folders = F.filter(folders, lambda x: ~x.rlike(r"^\d*$"))
    return F.array_distinct(F.concat(parts, F.transform(folders, lambda x: F.concat(F.lit("path="), x))))


def _merged(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The examples' ``items`` with tokens that always occur together made one, and these tokens.

    The second table has ``leader``, the token that stands for the others, and the array
    ``tokens`` of them all.  FP-growth lists every subset of a frequent set, so a site
    with deep paths would take time exponential in their depth.  Tokens that too few
    examples have for any rule are left out.
    """
    found = tokens(*host_and_path(F.col("url")))
    rows = stored(examples.select(F.monotonically_increasing_id().alias("row"), "bad", found.alias("tokens")), "url-examples")
    each = rows.select("row", "bad", F.explode("tokens").alias("token"))
    place = F.xxhash64("row")
    where = each.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(place).alias("x"), F.sum(place.cast("decimal(38,0)")).alias("s"))
    groups = where.where(F.col("n") >= LEAST_PAGES).groupBy("n", "x", "s").agg(F.array_sort(F.collect_list("token")).alias("tokens"))
    groups = stored(groups.select(F.col("tokens")[0].alias("leader"), "tokens"), "url-tokens")
    led = each.join(groups.select("leader"), F.col("token") == F.col("leader"))
    marked = F.when(F.first("bad"), F.array_append(F.collect_list("token"), F.lit(BAD))).otherwise(F.collect_list("token"))
    return stored(led.groupBy("row").agg(marked.alias("items")).select("items"), "url-items"), groups


def mined_rules(examples: DataFrame) -> DataFrame:
    """``combination`` and ``confidence`` of the token combinations that mean a bad page.

    ``examples`` has ``url`` and the boolean ``bad``.  A combination is an array of token
    sets, and a page has it with one token of each; the tokens of a set occurred only
    together.  Combinations are pruned by support and confidence, and those that contain
    a shorter one with no less confidence are left to it.
    """
    items, groups = _merged(examples)
    # the product with the count is rounded up, so half a page less still asks for all of them
    support = min(1.0, (LEAST_PAGES - 0.5) / max(items.count(), 1))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=CONFIDENCE).fit(items)
    rules = model.associationRules.where(F.col("consequent")[0] == BAD)
    rules = stored(rules.select(F.sort_array("antecedent").alias("combination"), "confidence"), "url-rules")
    shorter = rules.select(F.col("combination").alias("part"), F.col("confidence").alias("sure"), F.explode("combination").alias("token"))
    longer = rules.select("combination", "confidence", F.explode("combination").alias("token"))
    contained = (F.size("part") < F.size("combination")) & (F.size(F.array_except("part", "combination")) == 0)
    covered = longer.join(shorter, "token").where(contained & (F.col("sure") >= F.col("confidence")))
    shortest = rules.join(covered.select("combination").distinct(), "combination", "left_anti")
    sets = shortest.withColumn("leader", F.explode("combination")).join(groups, "leader")
    return sets.groupBy("combination", "confidence").agg(F.collect_list("tokens").alias("sets")).select(
        F.col("sets").alias("combination"), "confidence"
    )


def judge_urls(pages: DataFrame, examples: DataFrame, listed: list[tuple[str, str, str]] = LISTED) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict and ``mined``.

    ``pages`` has page_id and url, ``examples`` url and the boolean ``bad``.  ``rule`` is the longest listed rule that fits, as
    host and path, or NULL; then mined rules decide, and ``mined`` is true if one
    blocks the page.  Pages that nothing speaks against are allowed, NULL and
    malformed URLs too.  Repeated rows are judged alike and all returned.
    """
    host, path = host_and_path(F.col("url"))
    distinct = pages.groupBy("page_id", "url").agg(F.count(F.lit(1)).alias("copies"))
    parts = distinct.select("page_id", "url", "copies", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"), listed))
    parts = stored(parts.withColumn("tokens", tokens(F.col("host"), F.col("path"))), "url-parts")

    rules = None if examples.isEmpty() else stored(mined_rules(examples), "url-rules")
    open_pages = parts.where("listed is null")
    decided = parts.where("listed is not null").withColumn("mined", F.lit(False))
    if rules is None:
        judged = decided.unionByName(open_pages.withColumn("mined", F.lit(False)))
    else:
        # inverted index: each token lists the combinations that it is part of
        index = rules.select("combination", F.posexplode("combination").alias("place", "tokens"))
        index = index.select("combination", "place", F.explode("tokens").alias("token"))
        index = F.broadcast(index) if index.count() <= BROADCAST_ROWS else index
        entries = open_pages.withColumn("token", F.explode_outer("tokens")).join(index, "token", "left")
        same = [name for name in parts.columns if name not in ("listed", "tokens")]
        met = entries.groupBy(*same, "combination").agg(F.size(F.collect_set("place")).alias("n"))
        whole = F.coalesce(F.col("n") == F.size("combination"), F.lit(False))
        found = met.groupBy(*same).agg(F.bool_or(whole).alias("mined"))
        judged = decided.select(*same, "listed", "mined").unionByName(found, allowMissingColumns=True)
    verdict = F.coalesce("listed.verdict", F.when(F.col("mined"), "block").otherwise("allow"))
    copies = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return judged.withColumn("copy", copies).select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"), "mined"
    )
