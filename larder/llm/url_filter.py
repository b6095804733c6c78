"""URL filtering by hand-written site rules and by association rules mined from labelled URLs.

FP-growth finds the frequent itemsets of URL tokens for each label. Itemsets that meet the support
and confidence thresholds become rules, and each URL is classified by its best matching rule, as
in Liu, Hsu and Ma's associative classifier (KDD 1998). Only built-in Spark operations are used.

The conditional pattern bases are stored as a table and extended by one token per iteration. Unlike
Spark's ``FPGrowth``, which enumerates every subset of a frequent long URL, this can stop extending
an itemset once no superset can produce a rule.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import ColumnOrName
from larder.llm import tables
from larder.llm.columns import (
    ascii_lower,
    null_to_empty,
    restore_input_columns,
    stash_input_columns,
    deterministic_uniform,
)
from larder.operators.joins import LookupTable
from larder.operators.summaries import value_counts
from larder.settings import IntSetting
from larder.workspace import checkpoint_with_metrics, written_table

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "tokens array<string>, verdict string, support double, confidence double"

# Maximum number of rule tokens to inline as literals in the query plan.
MAX_INLINE_TOKENS = IntSetting("spark.larder.llm.listedRuleTokens", 20_000)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class SiteRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule(ALLOW, "com"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and sample size for association rule mining."""

    # Minimum fraction and count of examples that match both a rule's tokens and its verdict.
    min_support: float = 0.002
    min_examples: int = 8
    min_confidence: float = 0.8
    # Larger inputs are deterministically downsampled to about this many labelled URLs.
    max_examples: int = 2_000_000


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def url_tokens(url: ColumnOrName) -> Column:
    """Extract a URL's distinct lowercase tokens, excluding the scheme and bare numbers."""
    without_scheme = F.regexp_replace(
        F.lower(null_to_empty(url)), r"^[a-z][a-z0-9+.-]*://", ""
    )
    return F.array_distinct(
        F.regexp_extract_all(without_scheme, F.lit(r"\p{L}[\p{L}\p{N}]*"), 0)
    )


def mine_url_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine association rules (``RULE_SCHEMA``) from rows of ``url`` and ``verdict``.

    All tokens of an example are used, and rule length is unbounded. A rule is pruned if one with
    one token fewer has at least the same confidence. Rows with a null are ignored, duplicate rows
    each count, and empty input produces no rules.
    """
    sample, n_examples = _sample_examples(labelled_urls, config)
    min_count = max(1, config.min_examples, math.ceil(config.min_support * n_examples))
    rules = labelled_urls.sparkSession.range(0).select(
        F.inline(F.array().cast(f"array<struct<{RULE_SCHEMA}>>"))
    )
    if n_examples < min_count:
        return rules

    confidence = F.col("confidence")
    is_rule = (confidence >= config.min_confidence) & (confidence > F.col("to_beat"))
    rule_columns = [
        F.array_sort("tokens"),
        "verdict",
        F.col("n_agreeing") / n_examples,
        confidence,
    ]
    paths = _merge_paths(_build_frequent_paths(sample, min_count))
    parents = None
    while not paths.isEmpty():
        paths = _extend_paths(paths)
        itemsets = written_table(
            _prune_redundant_itemsets(
                _find_frequent_itemsets(paths, min_count), parents
            ),
            "combinations",
        )
        rules = rules.union(itemsets.filter(is_rule).select(*rule_columns))
        # An itemset with confidence 1 cannot be improved by adding tokens.
        extendable = itemsets.filter(confidence < 1)
        parents = LookupTable(
            extendable.select(
                "tokens", F.struct("verdict", "n_uses", confidence).alias("general")
            ),
            ["tokens"],
        )
        paths = _merge_paths(parents.join_to(paths, "semi"))
    return rules


def _sample_examples(
    labelled_urls: DataFrame, config: MiningConfig
) -> tuple[DataFrame, int]:
    """Return the sampled ``(url, verdict, count)`` rows and their total count."""
    examples, metrics = checkpoint_with_metrics(
        labelled_urls.select("url", "verdict").dropna(), n_rows=F.count("*")
    )
    fraction = config.max_examples / max(1, metrics["n_rows"])
    # Downsample a URL's duplicates at the common rate instead of keeping or dropping them all.
    n_sampled = F.floor(
        F.col("count") * min(1.0, fraction) + deterministic_uniform("url", "verdict")
    )
    sample = value_counts(examples, ["url", "verdict"]).withColumn("count", n_sampled)
    sample, metrics = checkpoint_with_metrics(
        sample.filter("count > 0"), n_rows=F.sum("count")
    )
    return sample, metrics["n_rows"] or 0


def _build_frequent_paths(sample: DataFrame, min_count: int) -> DataFrame:
    """Build a path per example: empty ``tokens``, frequent tokens in ``rest``, rarest first."""
    postings = sample.withColumn("token", F.explode(url_tokens("url")))
    token_counts = postings.groupBy("token").agg(F.sum("count").alias("n_uses"))
    frequent = LookupTable(
        token_counts.filter(F.col("n_uses") >= min_count), ["token"], "n_uses"
    )
    suffix = F.sort_array(F.collect_list(F.struct("n_uses", "token")))["token"]
    paths = (
        frequent.join_to(postings)
        .groupBy("url", "verdict", "count")
        .agg(suffix.alias("rest"))
    )
    return paths.withColumn("tokens", F.array().cast("array<string>"))


def _merge_paths(paths: DataFrame) -> DataFrame:
    """Drop paths with an empty ``rest`` and merge identical paths, summing their counts."""
    grouped = paths.filter(F.size("rest") > 0).groupBy("tokens", "rest", "verdict")
    return written_table(grouped.agg(F.sum("count").alias("count")), "paths")


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each path once per token in ``rest``, leaving the later tokens as the new ``rest``."""
    return paths.select("*", F.posexplode("rest").alias("place", "token")).select(
        F.array_append("tokens", F.col("token")).alias("tokens"),
        F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
        "verdict",
        "count",
    )


def _find_frequent_itemsets(paths: DataFrame, min_count: int) -> DataFrame:
    """Return the itemsets whose most common ``verdict`` has at least ``min_count`` examples."""
    by_verdict = paths.groupBy("tokens", "verdict").agg(
        F.sum("count").alias("n_agreeing")
    )
    itemsets = by_verdict.groupBy("tokens").agg(
        F.sum("n_agreeing").alias("n_uses"),
        F.max(F.struct("n_agreeing", "verdict")).alias("top"),
    )
    return (
        itemsets.select("tokens", "n_uses", "top.*")
        .filter(F.col("n_agreeing") >= min_count)
        .withColumn("confidence", F.col("n_agreeing") / F.col("n_uses"))
    )


def _prune_redundant_itemsets(
    itemsets: DataFrame, parents: LookupTable | None
) -> DataFrame:
    """Keep itemsets where removing any token gives one of ``parents`` that matches more examples.

    A token that excludes no example here excludes none in a superset either, so the superset would
    be pruned too. ``to_beat`` is the highest confidence among parents with the same verdict.
    """
    if parents is None:
        return itemsets.withColumn("to_beat", F.lit(0.0))
    parent_tokens = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )
    parent_confidence = F.when(
        F.col("general.verdict") == F.col("verdict"), F.col("general.confidence")
    )
    return (
        parents.join_to(itemsets.withColumn("shorter", parent_tokens), on=["shorter"])
        .filter(F.col("n_uses") < F.col("general.n_uses"))
        .groupBy(*itemsets.columns)
        .agg(
            F.count("*").alias("n_narrowing"),
            F.zeroifnull(F.max(parent_confidence)).alias("to_beat"),
        )
        .filter(F.col("n_narrowing") == F.size("tokens"))
        .drop("n_narrowing")
    )


def filter_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    default: str = ALLOW,
) -> DataFrame:
    """Classify each ``url`` using the site rules and mined rules.

    Adds ``host`` and ``path``; ``rule``, the longest matching site rule; ``mined_rule``,
    ``mined_verdict`` and ``confidence`` of the best mined rule whose tokens all occur in the URL;
    and ``verdict``, taken from the site rule, then the mined rule, then ``default``.

    Mined rules rank by confidence, then support, then block before allow, then name. Site rules of
    equal length rank in list order. A URL that is null or has no ``://`` has an empty host and
    path. All tokens are matched regardless of URL length. Duplicate rows are preserved, input
    columns with the added names are overwritten, and empty input produces empty output.
    """
    df = stash_input_columns(
        pages, "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    site_rule = _longest_site_rule(site_rules)
    return restore_input_columns(
        _with_best_mined_rule(df, mined_rules),
        "host",
        "path",
        site_rule["name"].alias("rule"),
        F.coalesce(site_rule["verdict"], "best.verdict", F.lit(default)).alias(
            "verdict"
        ),
        F.col("best.name").alias("mined_rule"),
        F.col("best.verdict").alias("mined_verdict"),
        F.col("best.confidence").alias("confidence"),
    )


def _longest_site_rule(site_rules: Sequence[SiteRule]) -> Column:
    host, path = F.col("host"), F.col("path")
    matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))


def _with_best_mined_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching rule, probing an inverted index once per distinct token set."""
    rule = F.struct(
        F.array_join("tokens", " ").alias("name"),
        F.size("tokens").alias("n_tokens"),
        "verdict",
        "support",
        "confidence",
    )
    postings = rules.distinct().select(
        F.explode("tokens").alias("token"), rule.alias("rule")
    )
    index = LookupTable(postings, ["token"])
    indexed_tokens = _filter_indexed_tokens(url_tokens("url"), index.table)
    df = df.withColumn("token_set", F.array_join(F.array_sort(indexed_tokens), " "))

    token_sets = value_counts(df, ["token_set"], "n_urls")
    probes = token_sets.withColumn("token", F.explode(F.split("token_set", " ")))
    hits = value_counts(
        index.join_to(probes, "left"), ["token_set", "n_urls", "rule"], "n_hits"
    )
    rank = F.struct(
        -F.col("rule.confidence"),
        -F.col("rule.support"),
        F.col("rule.verdict") != BLOCK,
        "rule.name",
    )
    best_rule = F.min_by(
        "rule", F.when(F.col("n_hits") == F.col("rule.n_tokens"), rank)
    )
    best_matches = hits.groupBy("token_set", "n_urls").agg(best_rule.alias("best"))
    return LookupTable(best_matches, ["token_set"], "n_urls").join_to(df, "left")


def _filter_indexed_tokens(tokens: Column, postings: DataFrame) -> Column:
    """Drop unindexed tokens if the indexed ones can be inlined. The index ignores them anyway."""
    limit = MAX_INLINE_TOKENS.of(postings.sparkSession)
    indexed = [row.token for row in postings.select("token").distinct().take(limit + 1)]
    return (
        F.filter(tokens, lambda token: token.isin(indexed))
        if len(indexed) <= limit
        else tokens
    )


def label_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``url`` and ``verdict`` for each page whose path ends in a labelled document's id.

    Toxic or low-quality documents are blocked. If a null label leaves the outcome undetermined,
    the verdict is null.
    """
    doc_id = F.regexp_extract(url_path("url"), r"/(\d+)(?:/|\.\w+)?$", 1).try_cast(
        "long"
    )
    should_block = (F.col("quality") == 0) | (F.col("toxic") == 1)
    verdict = F.when(should_block, BLOCK).when(~should_block, ALLOW)
    # Neither side is aggregated before the join, so Spark can split a skewed doc_id.
    urls = pages.select("url", doc_id.alias("doc_id"))
    return urls.join(labels.select("doc_id", verdict.alias("verdict")), "doc_id").drop(
        "doc_id"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page by ``SITE_RULES``, falling back to rules mined from the labels."""
    pages = tables.pages(spark, data_dir).select("page_id", "url")
    mined_rules = mine_url_rules(label_urls(pages, tables.labels(spark, data_dir)))
    return filter_urls(pages, mined_rules, SITE_RULES).drop("url")
