"""Classes of linked ids: connected components as repeated grouping and joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import Keep

#: Tables of ids with up to so many rows (tens of megabytes) are sent to every executor.
IDS_TO_BROADCAST = 4_000_000


def ids_to_join(ids: DataFrame, keep: Keep) -> DataFrame:
    """Write out a table of ids, and mark it for broadcasting if it is small enough to spare the other side a shuffle."""
    ids = keep(ids, "ids")
    return F.broadcast(ids) if ids.count() <= IDS_TO_BROADCAST else ids


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or the smaller) neighbours of every id onto its smallest neighbour.

    The smallest neighbour is found with an aggregate and joined back, so an id
    with very many neighbours is spread over tasks.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    hung = both.join(least, "a")
    if larger:
        return hung.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
    return (hung.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(hung.select("a", F.col("least").alias("b"))).where("a <> b").distinct())


def connected(links: DataFrame, keep: Keep) -> DataFrame:
    """Map every linked id to the smallest id it is connected to.

    `links` has integer columns a and b; direction, repeats and links of an id
    to itself do not matter, and links with a null are left out. Returns
    (id, class_id), one row for each id that is not the smallest of its class;
    an empty table for no links. Each step writes its edges with `keep`, so lost executors only repeat the step they were in.
    """
    edges = keep(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Done when every id hangs on one smaller id that hangs on nothing itself.
        ends = (edges.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
                .union(edges.select("b", F.lit(0), F.lit(1))).groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")))
        if not ends.where("up > 1 or up > 0 and down > 0").count():
            return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
        edges = keep(_stars(_stars(edges, True), False), "links")
