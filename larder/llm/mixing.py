"""Mix sources to target weights with Pareto order sampling, using only built-in Spark functions.

A source whose target is 1.4 times its size contributes one guaranteed copy of every document, plus
a second copy of a sample. To draw that sample, documents are ranked by their random odds divided by
their inclusion odds, and the lowest ranks are selected (Rosén, 1997). The sample size is measured
in words, because document lengths vary by three orders of magnitude.

Text is never shuffled and no source is fully sorted: word counts are aggregated into rank bins, and
only the bin that contains the sample cutoff is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm import tables
from larder.llm.columns import (
    WORD_PATTERN,
    count_matches,
    restore_input_columns,
    stash_input_columns,
    deterministic_uniform,
)
from larder.operators.columns import with_columns_computed_once
from larder.operators.joins import LookupTable, join_null_safe
from larder.operators.slices import SlicedWindow, sum_preceding
from larder.operators.summaries import total
from larder.workspace import checkpoint, written_table

WEIGHT_CYCLE = (3, 1, 2)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign each ``source`` a ``weight``, repeating ``cycle`` in code point order, nulls last."""
    sources = checkpoint(
        docs.select(F.isnull("source").alias("is_null"), "source").distinct()
    )
    window = SlicedWindow([], ["is_null", "source"])
    indexed = window.with_columns(window.cut(sources), place=sum_preceding(F.lit(1)))
    weight = F.get(
        F.lit([float(w) for w in cycle]), (F.col("place") % len(cycle)).cast("int")
    )
    return indexed.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float = 1.5,
    max_epochs: int = 2,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count in a mix of ``epochs`` times the corpus word count.

    The word budget is split across sources by their ``weight`` in ``weights``; unlisted sources get
    nothing. Each source is capped at ``max_epochs`` times its size, and the excess is
    redistributed. Within a source, a document's sampling odds are proportional to ``priority``,
    which defaults to the log of its size. Documents with a null or non-positive priority rank last.

    Adds ``size`` in words, ``source_size``, the source's ``target``, ``n_copies`` and the ``taken``
    word count. A source's total ``taken`` is within half a document of its target.

    A null source is treated as its own group. Null texts and texts without words get no copies.
    The random draw depends only on ``seed``, ``doc_id`` and ``text``, so it is deterministic, and
    rows that match on all of these are sampled together as one document. Texts are never truncated.
    Input columns named like the added columns are overwritten. Empty input gives empty output.
    """
    df = stash_input_columns(
        docs,
        "source",
        "text",
        deterministic_uniform(F.lit(seed), "doc_id", "text").alias("draw"),
        F.lit(priority).cast("double").alias("priority"),
    )
    df = with_columns_computed_once(df, {"size": count_matches("text", WORD_PATTERN)})
    raw_priority = (
        F.log(F.col("size") + 1)
        if priority is None
        else F.nanvl("priority", F.lit(0.0))
    )
    df = df.withColumn(
        "priority", F.least(F.greatest(raw_priority, F.lit(1e-100)), F.lit(1e100))
    )
    sizes = written_table(df.select("source", "size", "priority", "draw"), "sizes")

    sources = sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"),
        F.sum("size").alias("source_size"),
        F.max("priority").alias("top_priority"),
    )
    targets = LookupTable(
        _split_targets(_allocate_word_targets(sources, weights, epochs, max_epochs)),
        ["source"],
        "n_docs",
    )
    cutoff_ranks = _find_cutoff_ranks(targets.join_to(sizes))
    sampling_plan = join_null_safe(
        targets.table, cutoff_ranks, ["source"], ["source"], "left"
    )

    is_sampled = F.coalesce(_log_pareto_rank() <= F.col("last_rank"), F.lit(False))
    n_copies = F.when(
        F.col("size") > 0, F.col("n_certain") + is_sampled.cast("long")
    ).otherwise(0)
    return restore_input_columns(
        LookupTable(sampling_plan, ["source"], "n_docs").join_to(df.drop("text")),
        "size",
        "source_size",
        "target",
        (n_copies * F.col("size")).alias("taken"),
        n_copies.alias("n_copies"),
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, numbered from 1 in ``copy``."""
    df = stash_input_columns(mixed_docs.filter(F.col("n_copies") > 0), "n_copies")
    return restore_input_columns(
        df.withColumn("copy", F.explode(F.sequence(F.lit(1), "n_copies"))), "copy"
    )


def _allocate_word_targets(
    sources: DataFrame, weights: DataFrame, epochs: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling: raise words per unit weight until no new source is capped."""
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = join_null_safe(sources, source_weights, ["source"], ["source"], "left")
    sources = checkpoint(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (F.col("weight") * level >= cap)
        n_words, capped_words, uncapped_weight = sources.agg(
            total("source_size"), total(cap, is_capped), total("weight", ~is_capped)
        ).first()
        next_level = (
            (epochs * n_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(F.col("weight") * level, cap))
        level = next_level


def _split_targets(sources: DataFrame) -> DataFrame:
    """Split each target into ``n_certain`` full copies and a remainder of ``sample_size`` words."""
    n_full_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    sample_size = F.col("target") - n_full_copies * F.col("source_size")
    return sources.withColumns({"n_certain": n_full_copies, "sample_size": sample_size})


def _log_pareto_rank() -> Column:
    """Return the log of a document's Pareto rank, or null if its source needs no sample."""
    source_odds = F.try_divide(
        "sample_size", F.col("source_size") - F.col("sample_size")
    )
    inclusion_odds = source_odds * (F.col("priority") / F.col("top_priority"))
    random_odds = F.col("draw") / (1 - F.col("draw"))
    return F.log(F.try_divide(random_odds, inclusion_odds))


def _find_cutoff_ranks(sizes: DataFrame) -> DataFrame:
    """Find each source's ``last_rank``, the cutoff that comes closest to ``sample_size`` words."""
    ranked = (
        sizes.filter(F.col("size") > 0)
        .withColumn("rank", _log_pareto_rank())
        .dropna(subset="rank")
    )
    # The density of the random log-odds is at most 1/4, so the expected bin size is at most
    # the square root of the source's document count.
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * F.sqrt("n_docs") / 4))
    bins = ranked.groupBy("source", "sample_size", "bin").agg(
        F.sum("size").alias("size"),
        F.max("rank").alias("rank"),
        F.count("*").alias("n_rows"),
    )
    cutoff_bins = _find_cutoff_rows(bins).select(
        "source",
        "bin",
        "n_rows",
        F.col("left").alias("sample_size"),
        F.col("below").alias("floor"),
    )
    candidates = LookupTable(cutoff_bins, ["source", "bin"], "n_rows").join_to(
        ranked.drop("sample_size")
    )
    rank_sizes = candidates.groupBy("source", "sample_size", "floor", "rank").agg(
        F.sum("size").alias("size")
    )
    include_cutoff_row = F.col("left") >= F.col("size") / 2
    cutoff_rank = F.when(include_cutoff_row, F.col("rank")).otherwise(
        F.coalesce("below", "floor")
    )
    return _find_cutoff_rows(rank_sizes).select(
        "source", cutoff_rank.alias("last_rank")
    )


def _find_cutoff_rows(df: DataFrame) -> DataFrame:
    """Find the row per source where cumulative ``size``, in ``rank`` order, reaches ``sample_size``.

    Adds ``left``, the word budget remaining before that row, and ``below``, the preceding rank.
    """
    by_rank = Window.partitionBy("source").orderBy("rank")
    preceding = by_rank.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = F.col("sample_size") - F.zeroifnull(F.sum("size").over(preceding))
    df = df.withColumns(
        {"left": remaining_words, "below": F.max("rank").over(preceding)}
    )
    return df.filter((F.col("left") > 0) & (F.col("left") <= F.col("size")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to a 1.5-epoch mix."""
    docs = tables.documents(spark, data_dir).select("doc_id", "source", "text")
    return mix_sources(docs, assign_cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "n_copies", "source"
    )
