"""Approximate nearest-neighbour search for a lower-scoring point in the same group.

The points of each group are sorted along a Hilbert curve and packed bottom-up into an R-tree with
``BOX_SIZE`` items per bounding box. Each item stores its bounds and its lowest-scoring point.
Every point is also a query point (``seeker``), and all queries traverse the tree together, one
join per level. There are two passes: a greedy pass follows only the nearest box to get an initial
candidate, then a branch-and-bound pass visits every box that could improve on that candidate by
more than the tolerance.

The search uses three distances per query: ``gap`` is the distance to an item's bounding box,
``reach`` is the distance to that item's lowest-scoring point, and ``bound`` is the smallest
``reach`` seen so far.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.curves import hilbert_key
from larder.operators.joins import LookupTable
from larder.operators.slices import SLICE_COLUMN, SlicedWindow, sum_preceding
from larder.settings import shuffle_partitions
from larder.workspace import checkpoint, checkpoint_with_metrics

BOX_SIZE = 32

_AXES = ("x", "y", "z")
_QUERY_COLUMNS = (
    "group",
    "seeker",
    "seeker_score",
    *(f"seeker_{axis}" for axis in _AXES),
    "n_points",
)

# Resolution of the Hilbert curve. Points closer than this are only packed less efficiently.
_HILBERT_CELL_SIZE = 1 / 32

# Weight given to the distance to a box's lowest-scoring point when selecting the nearest box.
_REACH_WEIGHT = 0.01


def nearest_with_lower_score(
    points: DataFrame,
    id_column: str,
    group_column: str,
    axes: Sequence[str],
    score_column: str,
    *,
    relative_slack: float = 0.0,
    absolute_slack: float = 0.0,
) -> DataFrame:
    """Match each point to a nearby lower-scoring ``neighbour`` in its group; drop unmatched points.

    ``distance`` is the Euclidean distance to the neighbour over the three ``axes``, and is at most
    ``nearest * (1 + relative_slack) + absolute_slack``. ``points`` is read twice and must have no
    nulls in ``axes`` or ``score_column``.
    """
    # Deduplicate by location, keeping the lowest-scoring point. It is the neighbour of any
    # higher-scoring points at that location, and points tied with it share its search result.
    location_keys = [group_column, *axes]
    lowest = F.min(F.struct(score_column, id_column))
    locations = points.groupBy(*location_keys).agg(
        lowest[score_column], lowest[id_column], F.count("*")
    )
    search_results = _search_nearest(
        locations.toDF("group", *_AXES, "score", "id", "n_points"),
        relative_slack,
        absolute_slack,
    )
    neighbours = search_results.select(
        F.col("group").alias(group_column),
        *(F.col(f"seeker_{axis}").alias(name) for axis, name in zip(_AXES, axes)),
        F.col("n_points").alias("_points"),
        F.col("seeker_score").alias("_lowest"),
        F.struct(F.lit(0.0).alias("reach"), F.col("seeker").alias("found")).alias(
            "_here"
        ),
        F.col("best").alias("_away"),
    )
    neighbour = F.when(
        F.col(score_column) > F.col("_lowest"), F.col("_here")
    ).otherwise(F.col("_away"))
    return (
        LookupTable(neighbours, location_keys, "_points")
        .join_to(points)
        .filter(neighbour.isNotNull())
        .select(
            *points.columns,
            neighbour.found.alias("neighbour"),
            neighbour.reach.alias("distance"),
        )
    )


def _search_nearest(
    locations: DataFrame, relative_slack: float, absolute_slack: float
) -> DataFrame:
    """Return one query row per location with its ``best`` match, null if no point scores lower."""
    ranked, max_group_size = _rank_by_hilbert_key(locations)
    levels = _build_tree_levels(ranked, max_group_size)
    queries = ranked.select("group", "id", "score", *_AXES, "n_points").toDF(
        *_QUERY_COLUMNS
    )
    initial_matches = checkpoint(_traverse_tree(queries, levels, _select_nearest_item))
    to_refine = initial_matches.filter(F.col("bound") > absolute_slack)
    refined = _traverse_tree(
        to_refine, levels, _make_candidate_filter(relative_slack, absolute_slack)
    )
    matches = initial_matches.unionByName(refined).select(
        *_QUERY_COLUMNS, F.struct("reach", "found").alias("find")
    )
    all_queries = matches.unionByName(queries, allowMissingColumns=True)
    return all_queries.groupBy(*_QUERY_COLUMNS).agg(F.min("find").alias("best"))


def _rank_by_hilbert_key(locations: DataFrame) -> tuple[DataFrame, int]:
    """Return the locations with a per-group Hilbert rank (``number``), and the max group size."""
    window = SlicedWindow(["group"], ["curve", "id"])
    sliced = window.cut(
        locations.withColumn("curve", hilbert_key(*_AXES, _HILBERT_CELL_SIZE))
    )
    ranked = window.with_columns(sliced, number=sum_preceding(F.lit(1))).drop(
        "curve", SLICE_COLUMN
    )
    ranked, metrics = checkpoint_with_metrics(
        ranked, last=F.zeroifnull(F.max("number"))
    )
    return ranked, metrics["last"] + 1


def _build_tree_levels(ranked: DataFrame, max_group_size: int) -> list[LookupTable]:
    """Build one lookup table of boxes per level, from the root (each group's box 0) to the leaves."""
    items = ranked.select(
        "group",
        "number",
        F.struct("score", "id", *_AXES).alias("lowest"),
        *(
            F.col(axis).alias(f"{side}_{axis}")
            for side in ("min", "max")
            for axis in _AXES
        ),
    )
    item = F.struct("lowest.*", *items.drop("group", "lowest").columns)
    levels: list[LookupTable] = []
    while not levels or BOX_SIZE ** len(levels) < max_group_size:
        boxes = items.groupBy(
            "group", F.floor(F.col("number") / BOX_SIZE).alias("box")
        ).agg(
            F.collect_list(item).alias("items"),
            F.min("lowest").alias("lowest"),
            *(F.min(f"min_{axis}").alias(f"min_{axis}") for axis in _AXES),
            *(F.max(f"max_{axis}").alias(f"max_{axis}") for axis in _AXES),
        )
        levels.insert(0, LookupTable(boxes, ["group", "box"]))
        items = levels[0].table.drop("items").withColumnRenamed("box", "number")
    return levels


def _traverse_tree(
    queries: DataFrame,
    levels: Sequence[LookupTable],
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Traverse the tree level by level, calling ``prune`` to select the items to descend into.

    ``prune`` receives the items that contain a lower score than their query's, each with the
    distance to its bounds (``gap``), its lowest-scoring point (``found``) and the distance to that
    point (``reach``).
    """
    # Partition by query so that its items stay in one task as long as the levels can be broadcast.
    frontier = queries.repartition(shuffle_partitions(queries.sparkSession), "seeker")
    frontier = frontier.withColumn("box", F.lit(0).cast("bigint"))
    coords = {axis: F.col(f"seeker_{axis}") for axis in _AXES}
    gaps = [
        F.greatest(
            F.col(f"min_{a}") - coords[a], coords[a] - F.col(f"max_{a}"), F.lit(0)
        )
        for a in coords
    ]
    for level in levels:
        passthrough_columns = frontier.drop("box", "found", "reach").columns
        # A non-broadcast join reads the frontier twice, the first time to detect hot keys.
        boxes = level.join_to(frontier if level.is_small else checkpoint(frontier))
        items = boxes.select(*passthrough_columns, F.inline("items"))
        candidates = items.filter(F.col("score") < F.col("seeker_score")).select(
            *passthrough_columns,
            F.col("number").alias("box"),
            F.col("id").alias("found"),
            _length([F.col(axis) - coords[axis] for axis in coords]).alias("reach"),
            _length(gaps).alias("gap"),
        )
        frontier = prune(candidates)
    return frontier


def _select_nearest_item(items: DataFrame) -> DataFrame:
    """Select the nearest item per query, using ``reach`` to break ties between overlapping boxes."""
    return items.groupBy(*_QUERY_COLUMNS).agg(
        F.min_by("box", F.col("gap") + _REACH_WEIGHT * F.col("reach")).alias("box"),
        F.min_by("found", "reach").alias("found"),
        F.min("reach").alias("reach"),
        F.min("reach").alias("bound"),
    )


def _make_candidate_filter(
    relative_slack: float, absolute_slack: float
) -> Callable[[DataFrame], DataFrame]:
    """Build the pruning function for the branch-and-bound pass.

    It keeps each query's nearest match and any item that could improve its ``bound`` by more than
    the tolerance.
    """
    may_improve = F.col("gap") * (1 + relative_slack) + absolute_slack < F.col("bound")
    nearest_first = Window.partitionBy("seeker").orderBy("reach", "found")
    running_window = nearest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def filter_candidates(items: DataFrame) -> DataFrame:
        candidates = items.filter(
            may_improve | (F.col("reach") <= F.col("bound"))
        ).withColumns(
            {
                "bound": F.least("bound", F.min("reach").over(running_window)),
                "is_nearest": F.row_number().over(nearest_first) == 1,
            }
        )
        return candidates.filter(may_improve | F.col("is_nearest")).drop(
            "gap", "is_nearest"
        )

    return filter_candidates


def _length(components: Sequence[Column]) -> Column:
    return F.sqrt(sum(component * component for component in components))
