"""Mix sources to target weights by budgets that run down a tree of sources.

A token budget is shared out over the top level by weight, then over each
node's children, down to the leaves. A node never gets more than its leaves
can give in the allowed number of epochs, so what a source lacks goes to its
siblings first, and to the siblings of its parents only when those are full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.common import materialize

#: Up to so many leaves are sent to every executor; more are joined by shuffling.
LEAVES_TO_BROADCAST = 200_000
#: About so many documents share a slice of a leaf's order; the slice in which a budget ends is sorted in one task.
SLICE_ROWS = 10_000


def estimated_tokens(text: str | Column = "text") -> Column:
    """A quarter of the text's UTF-8 bytes, rounded up; 0 for null and empty texts."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def length_class(text: str | Column = "text") -> Column:
    """A coarse domain by length: notes (under 1,000 characters), articles, or long reads (from 8,000)."""
    n = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(n < 1000, "notes").when(n < 8000, "articles").otherwise("long reads")


def _weight(node: Column, weights: dict[str, float]) -> Column:
    known = F.create_map(*[F.lit(x) for item in weights.items() for x in item]) if weights else None
    return F.lit(1.0) if known is None else F.coalesce(F.try_element_at(known, node.cast("string")), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: int, weights: list[dict[str, float]], total: float | None, epochs: int) -> DataFrame:
    """Add `budget` to rows (path, tokens, ...), one for each leaf; path is an array of node names from the top.

    `weights` has a table of node name to weight for each level; others weigh 1,
    and a weight of 0 leaves a node out. Without a total, the tokens that are
    there are shared out.
    """
    open_ = F.lit(True)
    for k in range(levels):
        open_ = open_ & (_weight(F.get("path", F.lit(k)), weights[k]) > 0)
    leaves = leaves.withColumn("room", F.when(open_, F.col("tokens") * epochs).otherwise(0).cast("double"))
    everything = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaves.select(F.slice("path", 1, 0).alias("parent")).distinct().withColumn("budget", F.lit(float(everything if total is None else total)))
    for k in range(1, levels + 1):
        nodes = (leaves.groupBy(F.slice("path", 1, k).alias("node")).agg(F.sum("room").alias("room")).where("room > 0")
                 .select("node", "room", F.slice("node", 1, k - 1).alias("parent"), _weight(F.get("node", F.lit(k - 1)), weights[k - 1]).alias("weight"))
                 .join(budgets, "parent"))
        # Nodes fill up in the order of room to weight. The level at which the others stand is the highest of these quotients.
        order = Window.partitionBy("parent").orderBy(F.col("room") / F.col("weight"), "node")
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        still = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("level", (F.col("budget") - before) / still)
        nodes = nodes.withColumn("level", F.max("level").over(Window.partitionBy("parent")))
        budgets = nodes.select(F.col("node").alias("parent"), F.least(F.col("room"), F.col("weight") * F.greatest("level", F.lit(0.0))).alias("budget"))
    return leaves.drop("room").join(budgets.withColumnRenamed("parent", "path"), "path", "left").fillna({"budget": 0.0})


def mixed(documents: DataFrame, levels: list[Column], weights: list[dict[str, float]], total: float | None = None,
          epochs: int = 2, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """Choose documents so that every leaf of the tree fills its token budget.

    `levels` are columns that name a document's node at each level from the
    top, such as domain, language and source; null is a node of its own. A
    leaf's documents are read in epochs, each in an order of its own that
    follows from the seed: whole epochs as far as the budget goes, then the
    start of one more, up to and with the document that reaches the budget.

    Returns the documents' columns and `epoch` (1, 2, ...), a row for each time
    a document is taken. Rows equal in id and text are taken or left together;
    documents without tokens come with every epoch of their leaf that is whole.
    A column that is called epoch already gives way to the new one.
    """
    path = F.array(*[F.coalesce(level.cast("string"), F.lit("")) for level in levels])
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns if c.lower() != "epoch"]).alias("row"), F.xxhash64(path).alias("leaf"), path.alias("path"),
                            (estimated_tokens() if tokens is None else tokens).alias("tokens"), F.xxhash64("doc_id", "text").alias("key"))
    order = lambda epoch: F.xxhash64("key", F.lit(seed), epoch)
    leaves = materialize(rows.groupBy("leaf", "path").agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")), "leaves")
    plan = leaf_budgets(leaves, len(levels), weights, total, epochs).withColumn("whole", F.when(F.col("tokens") > 0, F.floor((F.col("budget") + 0.5) / F.col("tokens"))).otherwise(0))
    plan = plan.withColumn("rest", F.when(F.col("tokens") > 0, F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0))).otherwise(0.0))
    plan = materialize(plan.select("leaf", "whole", "rest", F.ceil(F.col("n") / SLICE_ROWS).alias("slices")), "budgets")
    few = leaves.count() <= LEAVES_TO_BROADCAST
    sent = (lambda leaves: F.broadcast(leaves)) if few else (lambda leaves: leaves)
    # Where the last, partial epoch ends: first the slice of the order, then the place in it.
    last = (rows.select("leaf", "tokens", "key").join(sent(plan.where("rest > 0")), "leaf").withColumn("place", order(F.col("whole") + 1))
            .withColumn("slice", F.floor((F.col("place") / 2.0**64 + 0.5) * F.col("slices"))))
    upto = Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (last.groupBy("leaf", "slice").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
              .withColumn("before", F.coalesce(F.sum("sum").over(upto), F.lit(0))).where("before < rest and before + sum >= rest"))
    inside = Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ends = (last.select("leaf", "slice", "place", "tokens").join(sent(slices.select("leaf", "slice", "before", "rest")), ["leaf", "slice"])
            .withColumn("reached", F.col("before") + F.sum("tokens").over(inside)).where("reached >= rest").groupBy("leaf").agg(F.min("place").alias("end")))
    plan = materialize(plan.join(ends, "leaf", "left").select("leaf", "whole", "end"), "budgets")
    times = F.col("whole") + F.when(order(F.col("whole") + 1) <= F.col("end"), 1).otherwise(0)
    chosen = rows.select("row", "leaf", "key").join(sent(plan), "leaf").withColumn("times", times).where("times > 0")
    return chosen.select("row.*", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("epoch"))
