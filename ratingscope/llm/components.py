"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ratingscope.session import cut_lineage


def _attach_to_least(arcs: DataFrame, onward: str) -> DataFrame:
    """Links the neighbours v of each node u that satisfy `onward` to u's least neighbour (or u itself)."""
    least = arcs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return arcs.join(least, "u").where(onward).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """Each linked node with the smallest node of its component: columns node and component.

    `links` has two id columns of one type; their order and repeats don't matter,
    and links with a null end are left out. Every step only keeps minima and
    pairs, so a node with very many links is never gathered in one place. With
    `rounds`, it stops after so many steps: a component may then still be in
    parts, but nodes with the same `component` are always connected.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = (links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    edges, before, done = cut_lineage(edges), None, 0
    while done != rounds:
        done += 1
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _attach_to_least(both, "v > u")
        down = large.where("u > v")
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        small = (down.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = cut_lineage(small)
    both = edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")))
    return both.groupBy("node").agg(F.min("component").alias("component"))
