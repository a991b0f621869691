"""A prefix tree over whole conversations: which beginnings are shared, by how many, and what sharing saves.

Equal conversations collapse into one sequence with a weight and a list of those that
end there. A sequence that begins another one isn't a leaf. Only one conversation of
each sequence then adds its weight to the nodes on its path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ratingscope.session import cut_lineage

NODE = ["depth", "a", "b"]
SLICE_BITS = 12  # list pieces cover 4096 consecutive ids


def _paths(turns: DataFrame) -> DataFrame:
    """For each turn, its depth, the words it adds, and two hashes that name the conversation up to it.

    The name is the exclusive or of the hashes of all turns so far, each of which
    covers its place. Texts are only shuffled by conversation, to order equal turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = said.withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "depth", F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"),
        *[F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for name, seed in (("a", 1), ("b", 2))])
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    return placed.select("conv_id", "depth", "words", *[F.bit_xor(c).over(so_far).alias(c) for c in "ab"],
                         F.lead("depth").over(Window.partitionBy("conv_id").orderBy("depth")).isNull().alias("ends"))


def build_trie(turns: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and which conversations end at them.

    A node is a beginning that at least one conversation has; the root, at depth 0,
    is the empty one. Nodes have:

    - conv_id, depth: the smallest conversation with this beginning, and its turns
    - parent_conv_id: conv_id of the beginning without the last turn (root: null)
    - n_convs, n_children, n_leaves: conversations with this beginning, beginnings
      that add one turn, and nodes without children among this one and all below
    - saved_tokens: over this node and all below, the words of the last turn times
      the conversations that needn't store them again
    - ended_by: the smallest conversation that ends here, or null

    The second table has a row (ended_by, conv_id) for each conversation.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns
    stand in the order of `turn`, null first, then role and text. A null role or
    text is empty, and repeated rows are repeated turns. Rows without a conv_id are
    left out. `ids` (conv_id) adds conversations that may have no turns; these end
    at the root. Without conversations there is no node.
    """
    paths = cut_lineage(_paths(turns))
    whole = paths.where("ends").select("conv_id", *NODE)
    if ids is not None:
        silent = (ids.select("conv_id").where("conv_id is not null").distinct()
                  .join(whole.select("conv_id"), "conv_id", "left_anti"))
        nothing = F.lit(0).cast("long")
        whole = whole.unionByName(silent.select("conv_id", F.lit(0).alias("depth"), nothing.alias("a"), nothing.alias("b")))
    sequences = cut_lineage(whole.groupBy(*NODE).agg(F.count("*").alias("weight"), F.min("conv_id").alias("ended_by")))
    ends = whole.join(sequences, NODE).select("ended_by", "conv_id")
    everything = sequences.agg(F.sum("weight").alias("n"), F.min("ended_by").alias("first")).first()

    own = paths.join(sequences.select(F.col("ended_by").alias("conv_id"), "weight"), "conv_id")
    continued = own.where("not ends").select(*NODE).distinct()
    leaves = sequences.where("depth > 0").join(continued, NODE, "left_anti").select(F.col("ended_by").alias("conv_id"))
    own = own.join(leaves.withColumn("leaf", F.lit(1)), "conv_id", "left")

    # Each node belongs to the sequence of its smallest conversation, so what holds once for a node
    # is added up along that sequence alone.
    nodes = cut_lineage(own.groupBy(*NODE).agg(F.sum("weight").alias("n_convs"), F.min("conv_id").alias("first")))
    path, below = Window.partitionBy("conv_id").orderBy("depth"), Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    mine = F.col("first") == F.col("conv_id")
    placed = own.join(nodes, NODE).select(
        "conv_id", *NODE, "ends", "leaf", "n_convs", "first", mine.alias("mine"), F.lag("first").over(path).alias("parent"),
        F.lead(mine.cast("long")).over(path).alias("child"),
        F.sum(F.when(mine, (F.col("n_convs") - 1) * F.col("words")).otherwise(0)).over(below).alias("saved"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(name)
            for c, name in (("child", "n_children"), ("leaf", "n_leaves"), ("saved", "saved_tokens"))]
    inner = placed.groupBy(*NODE).agg(
        F.min("first").alias("conv_id"), F.coalesce(F.min("parent"), F.lit(everything["first"])).alias("parent_conv_id"),
        F.first("n_convs").alias("n_convs"), *sums, F.min(F.when(F.col("ends"), F.col("conv_id"))).alias("ended_by"))
    top = placed.where("depth = 1").withColumn("child", F.col("mine").cast("long")).agg(*sums)
    silent_end = sequences.where("depth = 0").agg(F.min("ended_by")).first()[0]
    root = top.select(
        F.lit(everything["first"]).alias("conv_id"), F.lit(0).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(everything["n"]).cast("long").alias("n_convs"), "n_children", F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        "saved_tokens", F.lit(silent_end).cast("long").alias("ended_by"))
    return root.where("conv_id is not null").unionByName(inner.select(*root.columns)), ends


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest for each run of rows with one `ended_by`; only one piece is in memory at a time."""
    current, state = None, None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("ended_by").to_pylist(), batch.column("piece").to_pylist()):
            if key != current:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = key, hashlib.sha256(piece.encode())
            else:
                state.update(b"," + piece.encode())
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                                         ["ended_by", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([state.hexdigest()])],
                                         ["ended_by", "ends_sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """For each `ended_by`, the SHA-256 of its conversations' ids, ascending and joined by commas.

    A long list is put together from pieces of at most 4096 ids, in their order.
    """
    ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    pieces = (ends.groupBy("ended_by", F.shiftright("conv_id", SLICE_BITS).alias("slice"))
              .agg(F.concat_ws(",", ids).alias("piece")))
    return (pieces.repartition("ended_by").sortWithinPartitions("ended_by", "slice").select("ended_by", "piece")
            .mapInArrow(_digests, "ended_by long, ends_sha256 string"))


def describe_nodes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The nodes of `build_trie`, each with a digest of the conversations that end there instead of `ended_by`."""
    nodes, ends = build_trie(turns, ids)
    nothing = hashlib.sha256(b"").hexdigest()
    return nodes.join(end_digests(ends), "ended_by", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
