"""Mix sources to target weights under a token budget.

The budget flows down a tree (by default domain, language, source) in
proportion to the weights. A node that has too little text passes its shortage
to its siblings; only what a whole subtree can't hold reaches its parent's
siblings. Each leaf then takes whole epochs of its documents and a prefix of
one more, each epoch in a seeded random order of its own.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.prefix_cut import order_hash, order_range
from shoplens.llm.workspace import Workspace

LEVELS = ("domain", "lang", "source")

# The prefix of a leaf's order is first located to one of 2**12 ranges.
RANGE_BITS = 12


def count_words(text: F.Column) -> F.Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def leaf_budgets(supply: DataFrame, weights: Mapping[str, Mapping[str, float]], budget: float, *,
                 levels: Sequence[str] = LEVELS, max_epochs: int = 1) -> DataFrame:
    """Split `budget` tokens over the leaves of `supply` (levels..., tokens).

    `weights[level][value]` is a node's weight among its siblings, 1 where
    none is given; a weight of 0 takes nothing. A leaf holds at most
    `max_epochs` times its tokens. Adds the column `budget`.
    """
    nodes = supply.withColumn("capacity", F.col("tokens") * F.lit(float(max_epochs)))
    for level in levels:
        given = [F.lit(x) for pair in weights.get(level, {}).items() for x in (pair[0], float(pair[1]))]
        weight = F.coalesce(F.create_map(*given)[F.col(level)], F.lit(1.0)) if given else F.lit(1.0)
        nodes = nodes.withColumn(f"_w_{level}", weight)
        nodes = nodes.withColumn("capacity", F.when(F.col(f"_w_{level}") > 0, F.col("capacity")).otherwise(0.0))

    shares = None
    for depth, level in enumerate(levels, 1):
        path = list(levels[:depth])
        children = nodes.groupBy(*path).agg(F.sum("capacity").alias("_cap"), F.first(f"_w_{level}").alias("_w"))
        if depth == 1:
            children = children.withColumn("budget", F.lit(float(budget)))
        else:
            children = _null_safe_join(children, shares, path[:-1])
        shares = _fill(children, path[:-1]).select(*path, "budget")
    return _null_safe_join(supply, shares, list(levels))


def _fill(children: DataFrame, parent: list[str]) -> DataFrame:
    """Share each parent's `budget` among its children by `_w`, none above `_cap`.

    Taken in order of capacity per weight, children fill up one after another
    until the rest can all take their share: `level`, budget per weight, is the
    largest over the prefixes.
    """
    siblings = Window.partitionBy(*(F.col(c) for c in parent)) if parent else Window.partitionBy(F.lit(0))
    ranked = children.withColumn("_ratio", F.when(F.col("_w") > 0, F.col("_cap") / F.col("_w")).otherwise(0.0))
    order = siblings.orderBy("_ratio", *[c for c in children.columns if not c.startswith("_") and c != "budget"])
    full_before = F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_w").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(F.col("_weight_left") > 0, (F.col("budget") - F.col("_full")) / F.col("_weight_left"))
    return (ranked.withColumn("_full", full_before).withColumn("_weight_left", weight_left)
            .withColumn("_level", F.max(level).over(siblings))
            .withColumn("budget", F.greatest(F.lit(0.0), F.least(
                F.col("_cap"), F.coalesce(F.col("_level") * F.col("_w"), F.lit(0.0))))))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on keys that may be null; the right side's keys are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    on = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, on).drop(*[f"_r_{k}" for k in keys])


def mix(docs: DataFrame, weights: Mapping[str, Mapping[str, float]], *, budget_share: float = 1.0,
        max_epochs: int = 1, seed: int = 0, levels: Sequence[str] = LEVELS,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Select documents so that tokens follow the target weights.

    The budget is `budget_share` of the tokens in `docs`. Returns the columns
    of `docs` plus `epoch`, from 0: one row for each time a document is taken.
    In its last epoch a leaf takes documents in seeded order up to the first
    that would exceed its budget, and that one too if the leaf then comes closer
    to its budget; documents with equal ids stand or fall together. Null level values form nodes of their own; documents without
    words go with any prefix that reaches them. An empty table stays empty. A column of `docs` named
    epoch is replaced.
    """
    levels = list(levels)
    work = Workspace(docs.sparkSession, "mixing")
    sized = work.land(docs.select(*levels, F.col(id_col).alias("_id"),
                                  count_words(F.col(text_col)).alias("tokens")), "sizes")
    supply = work.land(sized.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "supply")
    total = supply.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(supply, weights, float(total) * budget_share, levels=levels, max_epochs=max_epochs)
    # A budget within a token of a whole epoch is that epoch: shares are floating-point.
    full = F.when(F.col("tokens") > 0, F.floor((F.col("budget") + 0.5) / F.col("tokens"))).otherwise(0)
    leaves = budgets.withColumn("full_epochs", full.cast("int")).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("full_epochs") * F.col("tokens")))
    leaves = work.land(leaves.select(*levels, "full_epochs", "rest"), "leaves")

    # Each leaf's partial epoch has its own order: find where its prefix ends.
    position = order_hash(seed, F.col("full_epochs"), F.col("_id"))
    placed = _null_safe_join(sized, leaves, levels).withColumn("_at", position)
    placed = placed.withColumn("_range", order_range(F.col("_at"), RANGE_BITS))
    up_to = Window.partitionBy(*levels).orderBy("_range")
    ranges = (placed.groupBy(*levels, "_range", "rest").agg(F.sum("tokens").alias("_sum"))
              .withColumn("_end", F.sum("_sum").over(up_to)))
    edge = (ranges.where("_end > rest").groupBy(*levels)
            .agg(F.min(F.struct("_range", (F.col("_end") - F.col("_sum")).alias("_start"))).alias("_edge"))
            .select(*levels, F.col("_edge._range").alias("_edge_range"), F.col("_edge._start").alias("_start")))
    in_edge = _null_safe_join(placed, edge, levels).where("_range = _edge_range")
    one_place = in_edge.groupBy(*levels, "_at", "rest", "_start").agg(F.sum("tokens").alias("_sum"))
    running = F.col("_start") + F.sum("_sum").over(Window.partitionBy(*levels).orderBy("_at"))
    # Whether the place that crosses the budget exceeds it by less than what is missing without it.
    closer = F.col("_end") - F.col("rest") < F.col("rest") - (F.col("_end") - F.col("_sum"))
    cut = (one_place.withColumn("_end", running).where("_end > rest")
           .groupBy(*levels).agg(F.min(F.struct("_at", closer.alias("_closer"))).alias("_first"))
           .select(*levels, F.col("_first._at").alias("_cut"), F.col("_first._closer").alias("_closer")))
    cut = work.land(cut, "cuts")

    ends = leaves.join(cut.select(*[F.col(k).alias(f"_c_{k}") for k in levels], "_cut", "_closer"),
                       [F.col(k).eqNullSafe(F.col(f"_c_{k}")) for k in levels], "left")
    ends = work.land(ends.select(*levels, "full_epochs", "_cut", "_closer"), "ends")
    at = order_hash(seed, F.col("full_epochs"), F.col(id_col))
    taken = F.col("full_epochs") + F.when((at < F.col("_cut")) | (F.col("_closer") & (at == F.col("_cut"))), 1).otherwise(0)
    return (_null_safe_join(docs.drop("epoch"), ends, levels)
            .withColumn("_times", taken).where("_times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
            .drop("full_epochs", "_cut", "_closer", "_times"))
