"""Exact Jaccard similarity self-join on word shingles, used to cluster near duplicates.

Only sets that share a signature from ``compute_prefix_signatures`` can be similar. Enumerating
those candidate pairs is quadratic in the size of a near-duplicate group, so they are verified in
*tiles*: bounded batches of sets, each of which returns only a spanning forest of its similar pairs.

1. Assign each set to the group of the most representative set it shares a signature with. Verify
   each group in one tile, or in several overlapping tiles if it is large, so that near duplicates
   are connected in linear time.
2. Skip pairs within a large component, which is already connected. Verify the rest tile by tile:
   groups that share a signature, and the unconnected remainder of each large group.

No link that would change a component is missed, and candidates are never capped.

Counting links per document adds a third step that also compares all cells (hash buckets) within a
group. This is quadratic in the size of the group, but each tile returns only one count per set.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.llm import tables
from larder.llm.columns import (
    WORD_PATTERN,
    fingerprint,
    null_to_empty,
    restore_input_columns,
    stash_input_columns,
)
from larder.llm.prefix_signatures import SimilarityConfig, build_signature_sets
from larder.llm.words import find_run_starts
from larder.operators.graphs import connected_components
from larder.operators.joins import LookupTable
from larder.operators.rows import get_first_per_key
from larder.operators.summaries import value_counts
from larder.settings import BROADCAST_BYTES, IntSetting, session_settings
from larder.workspace import written_table

# A tile holds two cells. Each cell holds about this many shingles, in at most 512 sets.
CELL_SHINGLES = IntSetting("spark.larder.llm.cellShingles", 512 * 1024)
_MIN_SET_WEIGHT = 1024
# A tile's cost is quadratic in its set count, so large groups start with small tiles.
_INITIAL_TILES_PER_CELL = 16
_MATRIX_CELLS = 4 * 1024 * 1024

_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()})
_COUNT_SCHEMA = pa.schema({"node": pa.int64(), "n_similar": pa.int64()})

_SPARK_CONF = {
    # Each step is materialized as a table, after which its shuffle files can be deleted.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Disable automatic broadcast joins: the index and the components grow with the corpus.
    BROADCAST_BYTES.key: -1,
}


@dataclass(frozen=True)
class NearDuplicates:
    """The result of ``jaccard_join``.

    ``texts`` has one row per distinct text with at least one word: its ``fingerprint``,
    ``n_shingles``, ``component_id``, and whether it ``is_first`` in its component. ``links`` has
    enough verified pairs (``doc_a``, ``doc_b``, ``similarity``) to connect each component. If
    links were counted, ``texts`` also has ``n_links``: the number of other rows similar to a row
    with that text, including exact duplicates.
    """

    texts: DataFrame
    links: DataFrame

    def label(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in the component.

        Also adds ``n_links`` if links were counted. A document without words has no shingles or
        links and forms a singleton component.
        """
        rows = stash_input_columns(
            docs, "doc_id", fingerprint("text").alias("fingerprint")
        )
        component_id = F.when(F.isnull("n_shingles"), F.col("doc_id")).otherwise(
            F.col("component_id")
        )
        count_columns = [
            F.zeroifnull(name).alias(name)
            for name in {"n_links"} & {*self.texts.columns}
        ]
        return restore_input_columns(
            rows.join(self.texts.hint("merge"), "fingerprint", "left"),
            F.zeroifnull("n_shingles").alias("n_shingles"),
            component_id.alias("component_id"),
            *count_columns,
        )

    def one_per_component(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to the lowest ``doc_id`` per component, keeping all rows without words."""
        has_word = null_to_empty("text").rlike(WORD_PATTERN)
        rows = stash_input_columns(
            docs.filter(has_word), "doc_id", fingerprint("text").alias("fingerprint")
        )
        deduplicated = get_first_per_key(
            rows, ["fingerprint"], [F.asc_nulls_last("doc_id")]
        )
        representatives = deduplicated.join(
            self.texts.filter("is_first").hint("merge"), "fingerprint", "semi"
        )
        return restore_input_columns(representatives).union(docs.filter(~has_word))


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> NearDuplicates:
    """Link documents with similar ``text`` and compute their connected components.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. Texts that are null or have no
    words are never linked. Rows are keyed by text, so ``doc_id`` may be duplicated or null; a
    component's ID is null only if all of its ``doc_id`` values are. Shingles are compared by 64-bit
    hash, and long texts are not truncated. Other columns are ignored regardless of name, and empty
    input yields no components. Set ``count_links`` to also count all links of each document.
    """
    with session_settings(docs.sparkSession, _SPARK_CONF):
        sets = written_table(build_signature_sets(docs, similarity), "shingle-sets")
        postings = written_table(
            _build_candidate_postings(sets, similarity), "postings"
        )
        leaders = postings.groupBy("node", "size").agg(
            F.min("leader")["node"].alias("group")
        )
        members = _with_cell_count(leaders)
        links = _verify_links(sets, _assign_overlapping_tiles(members), similarity)
        regrouped = _with_cell_count(_regroup_by_component(members, links))
        group_pairs = _find_candidate_group_pairs(regrouped, postings, similarity)
        links = links.union(
            _verify_links(
                sets, _assign_cell_pair_tiles(regrouped, group_pairs), similarity
            )
        )
        texts = _with_components(sets, links)
        if count_links:
            assignments = _assign_cell_pair_tiles(
                regrouped.withColumn("is_open", F.lit(True)), group_pairs
            )
            link_counts = _count_links(docs, sets, assignments, similarity)
            texts = texts.join(link_counts.hint("merge"), "fingerprint")
        return NearDuplicates(texts, _to_document_links(links, sets))


def _can_meet_threshold(
    max_overlap: Column, size: Column, other_size: Column, similarity: SimilarityConfig
) -> Column:
    """Check whether sets of these sizes meet the threshold with ``max_overlap`` shared tokens."""
    return 100 * max_overlap.cast("long") >= similarity.percent * (
        size + other_size - max_overlap
    )


def _build_candidate_postings(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the inverted index, pruning postings that cannot produce a link.

    A signature's ``leader`` is its set with the lowest fraction of unique tokens.
    """
    signatures = F.inline(F.arrays_zip("signatures", "reaches")).alias(
        "signature", "reach"
    )
    postings = sets.select("node", "size", "n_unique", signatures)
    rank = F.struct((F.col("n_unique") / F.col("size")).alias("unique_share"), "node")
    signature_stats = postings.groupBy("signature").agg(
        F.count("*").alias("n_sets"),
        F.min("size").alias("least_size"),
        F.min(rank).alias("leader"),
    )
    shared_signatures = LookupTable(
        signature_stats.filter(F.col("n_sets") > 1), ["signature"], "n_sets"
    )
    return (
        shared_signatures.join_to(postings)
        .filter(
            _can_meet_threshold(
                F.col("reach"), F.col("size"), F.col("least_size"), similarity
            )
        )
        .select("signature", "node", "size", "reach", "leader")
    )


def _with_cell_count(members: DataFrame) -> DataFrame:
    """Add ``n_cells``, the number of cells needed to hold the sets of each ``group``."""
    members = written_table(members, "members")
    total_weight = F.sum(F.greatest("size", F.lit(_MIN_SET_WEIGHT)))
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("n_sets"),
        F.ceil(total_weight / CELL_SHINGLES.of(members.sparkSession)).alias("n_cells"),
    )
    return LookupTable(group_stats, ["group"], "n_sets").join_to(members).drop("n_sets")


def _hash_bucket(n_buckets_col: str, seed: int) -> Column:
    """Return a deterministic hash bucket for each set."""
    return F.pmod(F.xxhash64("node", F.lit(seed)), n_buckets_col)


def _all_buckets(n_buckets_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_buckets_col) - 1)


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign each set to up to two of its group's tiles, and the group leader to all of them."""
    n_tiles = F.when(
        F.col("n_cells") > 1, F.col("n_cells") * _INITIAL_TILES_PER_CELL
    ).otherwise(1)
    buckets = F.when(
        F.col("node") == F.col("group"), _all_buckets("n_tiles")
    ).otherwise(
        F.array_distinct(
            F.array(_hash_bucket("n_tiles", seed=1), _hash_bucket("n_tiles", seed=2))
        )
    )
    assignments = members.withColumn("n_tiles", n_tiles).withColumn(
        "place", F.explode(buckets)
    )
    return assignments.select(F.xxhash64("group", "place").alias("tile"), "node")


def _regroup_by_component(members: DataFrame, links: DataFrame) -> DataFrame:
    """Move each component larger than one cell into its own ``group``.

    The remainder of a multi-tile group is flagged ``is_open``, as it may have undiscovered links.
    """
    large_group_nodes = members.filter(F.col("n_cells") > 1).select(
        F.col("node").alias("a")
    )
    components = connected_components(links.join(large_group_nodes, "a", "semi"))
    # Node IDs are non-negative, so their complements cannot collide with leader-based group IDs.
    component_groups = components.select(
        "node", F.bitwise_not("component").alias("group")
    )
    large_components = _with_cell_count(
        component_groups.join(members.select("node", "size"), "node")
    ).filter("n_cells > 1")
    return members.join(
        large_components.select("node", F.col("group").alias("own")), "node", "left"
    ).select(
        "node",
        "size",
        F.coalesce("own", "group").alias("group"),
        (F.isnull("own") & (F.col("n_cells") > 1)).alias("is_open"),
    )


def _find_candidate_group_pairs(
    members: DataFrame, postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return group pairs (``a``, ``b``), one row per shared signature that could link them."""
    group = F.struct("group", "n_cells")
    group_postings = written_table(
        postings.join(members.select("node", group.alias("group")), "node")
        .groupBy("signature", "group")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach")),
        "group-postings",
    )
    max_overlap = F.least("a.reach", "b.reach")
    return (
        group_postings.alias("a")
        .join(group_postings.alias("b"), "signature")
        .filter(F.col("a.group.group") < F.col("b.group.group"))
        .filter(
            _can_meet_threshold(
                max_overlap, F.col("a.size"), F.col("b.size"), similarity
            )
        )
        .select(F.col("a.group").alias("a"), F.col("b.group").alias("b"))
    )


def _assign_cell_pair_tiles(members: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Assign sets to one tile per cell pair, across ``group_pairs`` and within open groups."""
    group = F.struct("group", "n_cells")
    tiles = (
        group_pairs.union(members.filter("is_open").select(group, group))
        .distinct()
        .withColumn("cell_a", F.explode(_all_buckets("a.n_cells")))
        .withColumn("cell_b", F.explode(_all_buckets("b.n_cells")))
        .filter(
            (F.col("a.group") != F.col("b.group"))
            | (F.col("cell_a") <= F.col("cell_b"))
        )
    )
    cell_keys = [
        F.struct(f"{side}.group", F.col(f"cell_{side}").alias("cell")) for side in "ab"
    ]
    tile_cells = tiles.select(
        F.xxhash64(*cell_keys).alias("tile"),
        (cell_keys[0] == cell_keys[1]).alias("is_one_cell"),
        F.inline(F.array_distinct(F.array(*cell_keys))),
    )
    cell_members = members.withColumn("cell", _hash_bucket("n_cells", seed=0))
    return tile_cells.join(cell_members, ["group", "cell"]).select(
        *tile_cells.columns, "node"
    )


def _verify_links(
    sets: DataFrame, assignments: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join sets to their tile ``assignments`` and verify exact similarity within each ``tile``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_build_spanning_forest(tile, similarity.percent)), _LINK_SCHEMA
        )

    shingles = sets.select("node", "shingles").filter(F.isnotnull("shingles"))
    tiles = assignments.select("tile", "node").join(shingles, "node").groupBy("tile")
    return written_table(
        tiles.applyInArrow(verify_tile, from_arrow_schema(_LINK_SCHEMA)), "links"
    )


def _build_spanning_forest(tile: pa.Table, percent: int) -> Iterator[dict]:
    """Yield the edges of a breadth-first spanning forest of the tile's similarity graph."""
    tile = tile.sort_by("node")
    nodes = tile["node"].to_pylist()
    overlaps, unions = _compute_overlaps_and_unions(tile)
    is_similar = 100 * overlaps >= percent * unions
    is_unvisited = np.ones(len(nodes), bool)
    for root in range(len(nodes)):
        queue = [root] if is_unvisited[root] else []
        is_unvisited[root] = False
        for a in queue:
            for b in np.flatnonzero(is_similar[a] & is_unvisited):
                is_unvisited[b] = False
                queue.append(b)
                yield {
                    "a": nodes[a],
                    "b": nodes[b],
                    "similarity": overlaps[a, b] / unions[a, b],
                }


def _count_links(
    docs: DataFrame,
    sets: DataFrame,
    assignments: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Compute ``n_links`` per ``fingerprint``. ``assignments`` must not repeat a cell pair."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        return _count_similar_rows(tile, similarity.percent)

    fingerprints = docs.select(fingerprint("text").alias("fingerprint"))
    copy_counts = value_counts(fingerprints, ["fingerprint"], "n_copies")
    copy_counts = written_table(
        sets.select("node", "fingerprint").join(copy_counts, "fingerprint"), "copies"
    )
    shingles = sets.select("node", "shingles").filter(F.isnotnull("shingles"))
    tiles = (
        assignments.join(copy_counts.drop("fingerprint"), "node")
        .join(shingles, "node")
        .groupBy("tile")
    )
    partial_counts = tiles.applyInArrow(
        count_tile_links, from_arrow_schema(_COUNT_SCHEMA)
    )
    totals = partial_counts.groupBy("node").agg(F.sum("n_similar").alias("n_similar"))
    n_links = (F.col("n_copies") - 1 + F.zeroifnull("n_similar")).alias("n_links")
    return written_table(
        copy_counts.join(totals, "node", "left").select("fingerprint", n_links),
        "counts",
    )


def _count_similar_rows(tile: pa.Table, percent: int) -> pa.Table:
    """For each set, count the rows in the paired cell whose text is similar but not identical."""
    overlaps, unions = _compute_overlaps_and_unions(tile)
    is_candidate = np.zeros(overlaps.shape, bool)
    for name in ["node"] if tile["is_one_cell"][0].as_py() else ["group", "cell"]:
        keys = tile[name].to_numpy()
        is_candidate |= keys[:, None] != keys
    n_similar = (is_candidate & (100 * overlaps >= percent * unions)) @ tile[
        "n_copies"
    ].to_numpy()
    return pa.table([tile["node"], n_similar], schema=_COUNT_SCHEMA).filter(
        n_similar > 0
    )


def _compute_overlaps_and_unions(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sets = [np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()]
    sizes = np.array([len(tokens) for tokens in sets])
    overlaps = _compute_overlaps(np.concatenate(sets), sizes)
    return overlaps, sizes[:, None] + sizes - overlaps


def _compute_overlaps(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets concatenated in ``tokens``."""
    order = np.argsort(tokens)
    token_counts = np.diff(find_run_starts(tokens[order]), append=len(tokens))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(token_counts > 1, token_counts)
    ]
    token_counts = token_counts[token_counts > 1]
    columns = np.repeat(np.arange(len(token_counts)), token_counts)

    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_size = max(1, min(len(token_counts), _MATRIX_CELLS // len(sizes)))
    for start in range(0, len(token_counts), chunk_size):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros((len(sizes), chunk_size), np.float32)
        incidence[rows[entries], columns[entries] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    components = written_table(connected_components(links), "components").hint("merge")
    texts = sets.select("node", "fingerprint", "doc_id", "size").join(
        components, "node", "left"
    )
    texts = written_table(texts, "linked-texts")
    singletons, linked = (
        texts.filter(predicate("component")) for predicate in (F.isnull, F.isnotnull)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "fingerprint")
    representatives = linked.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("n_texts")
    )
    linked = (
        LookupTable(representatives, ["component"], "n_texts")
        .join_to(linked)
        .drop("n_texts")
    )
    return linked.unionByName(singletons.withColumn("first", sort_key)).select(
        "fingerprint",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.fingerprint") == F.col("fingerprint")).alias("is_first"),
    )


def _to_document_links(links: DataFrame, sets: DataFrame) -> DataFrame:
    for side in "ab":
        links = links.join(
            sets.select("node", "doc_id").toDF(side, f"doc_{side}"), side
        )
    return links.select("doc_a", "doc_b", "similarity")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at 85% similarity of 4-word shingles."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    near_duplicates = jaccard_join(
        docs, SimilarityConfig(width=4, percent=85), count_links=True
    )
    return near_duplicates.label(docs).drop("text")
