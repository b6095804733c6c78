"""Graph algorithms whose iteration count is logarithmic in the path length."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import LookupTable
from larder.settings import HOT_KEY_ROWS
from larder.workspace import written_table

# Number of edges a task processes at once, as a multiple of ``spark.larder.hotKeyRows``.
_CHUNK_FACTOR = 40

# One task finishes the contraction once the edge count is at most this multiple of that setting.
_LAST_PASS_FACTOR = 4


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return every pair reachable via directed ``(source, target)`` edges, with hops ``n_links``.

    Cycles are allowed; self-pairs are excluded. Each iteration doubles the path length covered.
    """
    paths = edges.select("source", "target", F.lit(1).alias("n_links"))
    max_hops = 1
    while True:
        non_loops = paths.filter(F.col("source") != F.col("target"))
        shortest = non_loops.groupBy("source", "target").agg(
            F.min("n_links").alias("n_links")
        )
        is_longest = F.col("n_links") == max_hops
        distances = LookupTable(shortest, ["source"], n_longest=F.count_if(is_longest))
        if not distances.measures["n_longest"]:
            return distances.table
        frontier = distances.table.filter(is_longest).select(
            "source", F.col("target").alias("via")
        )
        extended = distances.join_to(frontier, on=["via"]).select(
            "source", "target", (F.col("n_links") + max_hops).alias("n_links")
        )
        paths = distances.table.unionByName(extended)
        max_hops *= 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for undirected ``(a, b)`` edges between bigint nodes.

    A component's id is the id of one of its nodes. Nodes with only self-loops are excluded.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): every node merges into the
    nearby node with the lowest hash, and the next iteration runs on the contracted graph. Each
    iteration costs several shuffles regardless of size, so the last few edges are merged at once.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while edges.count() > _LAST_PASS_FACTOR * max(
        0, HOT_KEY_ROWS.of(edges.sparkSession)
    ):
        mapping = LookupTable(
            _find_merge_targets(edges, seed=len(mappings)), ["node"], "degree"
        )
        mappings.append(mapping.table)
        for endpoint in ("a", "b"):
            joined = mapping.join_to(edges, on=[endpoint])
            edges = joined.withColumn(endpoint, F.col("component")).select("a", "b")
        edges = _normalize_edges(edges)

    # Propagate labels back through the iterations: each node inherits its merge target's label.
    labels = _compute_final_merges(edges, seed=len(mappings))
    for mapping in reversed(mappings):
        targets = mapping.select("node", F.col("component").alias("via"))
        resolved = LookupTable(labels, ["node"]).join_to(targets, "left", on=["via"])
        labels = resolved.select(
            "node", F.coalesce("component", "via").alias("component")
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Put the lower endpoint first, drop self-loops and deduplicate the edges."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return written_table(ordered.filter(F.col("a") != F.col("b")).distinct(), "edges")


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node's ``degree`` and the ``component`` it merges into in this iteration."""
    spark = edges.sparkSession
    batch_rows = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    batches_per_chunk = max(
        1, _CHUNK_FACTOR * HOT_KEY_ROWS.of(spark) // max(1, batch_rows)
    )

    def propose_merges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            yield _compute_local_merges(pa.Table.from_batches(chunk))

    bidirectional = edges.union(edges.select("b", "a"))
    # Range partitioning co-locates a node's edges but still splits a hub too large for one task.
    hashed = _with_hashes(bidirectional.repartitionByRange("a", "b"), seed)
    candidates = hashed.mapInArrow(
        propose_merges, "node bigint, component bigint, degree bigint"
    )
    return candidates.groupBy("node").agg(
        F.min_by("component", F.xxhash64("component", F.lit(seed))).alias("component"),
        F.sum("degree").alias("degree"),
    )


def _compute_final_merges(edges: DataFrame, seed: int) -> DataFrame:
    """Compute ``(node, component)`` in a single task, for a graph much smaller than one chunk."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if chunk := list(batches):
            yield _compute_local_merges(pa.Table.from_batches(chunk)).drop_columns(
                "degree"
            )

    hashed = _with_hashes(edges, seed).coalesce(1)
    return written_table(
        hashed.mapInArrow(merge_partition, "node bigint, component bigint"), "merges"
    )


def _with_hashes(edges: DataFrame, seed: int) -> DataFrame:
    return edges.withColumns(
        {
            f"hash_{endpoint}": F.xxhash64(endpoint, F.lit(seed))
            for endpoint in ("a", "b")
        }
    )


def _compute_local_merges(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-hash node in its connected component within ``edges``."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    hashes = np.concatenate([edges["hash_a"].to_numpy(), edges["hash_b"].to_numpy()])
    # xxhash64 is bijective on 64-bit integers, so this indexes the nodes in hash order.
    _, first_seen, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_seen]
    a, b = np.split(node_indices, 2)
    degree = np.bincount(a, minlength=len(nodes))

    # Vectorised union-find: link each higher root to a lower one, then compress the paths.
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, compressed := root[root]):
            root = compressed
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return pa.record_batch({"node": nodes, "component": nodes[root], "degree": degree})
