"""Skew-aware lookup joins using broadcasting, salting and Bloom filters."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from larder.operators.rows import all_of
from larder.operators.summaries import total, value_counts
from larder.settings import BROADCAST_BYTES, HOT_KEY_ROWS, shuffle_partitions
from larder.workspace import checkpoint, checkpoint_with_metrics

# Maximum number of hot keys tracked exactly. Any other key has under a thousandth of the rows.
MAX_HOT_KEYS = 1000

# Number of hash buckets used to track any further hot keys approximately.
N_HOT_SLOTS = 1 << 16

# Streaming rows cannot be counted in advance, so every key gets this many salts.
STREAM_SALTS = 32

# The Bloom filter is a table of 64-bit words. Each key sets this many bits, all in one word.
_BITS_PER_KEY = 3

# Broadcast size of a Bloom filter word, and the target number of lookup table bytes per word.
_WORD_BYTES, _TABLE_BYTES_PER_WORD = 32, 128

_SALT, _HUB_SALT = "_salt", "_hub_salt"
_IS_MATCHED = "_is_matched"
_MAY_MATCH = "_may_match"


class LookupTable:
    """A checkpointed lookup table that picks its join strategy from its estimated size.

    It is broadcast if its size is at most ``spark.larder.broadcastBytes``. Otherwise both sides
    are shuffled, and hot keys are salted across all tasks. Joins are null-safe.

    ``rows_per_key`` names a column of ``table`` holding the number of probe-side rows per key.
    Without it, a table too large to broadcast needs an extra scan of those rows to count them.
    ``metrics`` are additional named aggregates of the table, computed during the checkpoint.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        rows_per_key: str | None = None,
        **metrics: Column,
    ):
        self.table, self.measures = checkpoint_with_metrics(
            table, n_bytes=total(estimate_row_bytes(table)), **metrics
        )
        self.is_small: bool = self.measures["n_bytes"] <= BROADCAST_BYTES.of(
            table.sparkSession
        )
        self._keys = list(keys)
        self._rows_per_key = rows_per_key

    def join_to(
        self, df: DataFrame, how: str = "inner", on: Sequence[str] | None = None
    ) -> DataFrame:
        """Join the lookup table onto ``df``. Pass ``on`` if its join keys are named differently.

        ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
        """
        on = list(on or self._keys)
        if self.is_small:
            return join_null_safe(df, F.broadcast(self.table), on, self._keys, how)
        return _salted_join(
            df, self.table, on, self._keys, self._salt_counts(df, on), how
        )

    def expand(self, df: DataFrame) -> DataFrame:
        """Inner join like ``join_to``, also salting keys that are hot in the lookup table (hubs).

        A hub's distinct rows are split across tasks, and matching ``df`` rows replicated to each.
        """
        if self.is_small:
            return self.join_to(df)
        hot_keys = HotKeys.of(
            value_counts(self.table, self._keys, "_rows"), self._keys, "_rows"
        )
        n_salts = hot_keys.n_salts(self._keys, shuffle_partitions(df.sparkSession))
        salted = self.table.withColumn(
            _HUB_SALT, F.pmod(F.xxhash64("*"), n_salts).cast("int")
        )
        replicated = df.withColumn(_HUB_SALT, _explode_salts(n_salts))
        keys = [*self._keys, _HUB_SALT]
        salt_counts = self._salt_counts(df, self._keys)
        return _salted_join(replicated, salted, keys, keys, salt_counts, "inner")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter ``df`` with a broadcast semi join, or return it as is if the table is large.

        Use it before a shuffle of ``df`` whose result depends only on the matching rows.
        """
        return self.join_to(df, "semi") if self.is_small else df

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        flagged = self._with_may_match(df, self.table)
        may_match = F.col(_MAY_MATCH)
        return flagged.filter(may_match).drop(_MAY_MATCH), flagged.filter(
            ~may_match
        ).drop(_MAY_MATCH)

    def join_sparingly(
        self,
        df: DataFrame,
        how: str = "inner",
        weight: str | None = None,
        **shuffled_overrides: Column,
    ) -> DataFrame:
        """Run an ``inner`` or ``left`` ``join_to``, scanning ``df`` twice to shuffle fewer rows.

        For a large table, the keys with the highest ``weight`` (by default ``rows_per_key``) are
        still broadcast, along with a Bloom filter of the rest. Only rows that pass that filter
        are shuffled. ``shuffled_overrides`` replaces column values in those rows.
        """
        keys = self._keys
        if self.is_small:
            return self.join_to(df, how)
        is_heavy = self._heaviest(weight or self._rows_per_key)
        broadcast_table = F.broadcast(
            self.table.filter(is_heavy).withColumn(_IS_MATCHED, F.lit(True))
        )
        shuffle_table = self.table.filter(~is_heavy)
        flagged = self._with_may_match(
            join_null_safe(df, broadcast_table, keys, keys, "left"), shuffle_table
        )
        needs_shuffle = F.isnull(_IS_MATCHED) & F.col(_MAY_MATCH)
        resolved = flagged.filter(
            {"inner": F.col(_IS_MATCHED), "left": ~needs_shuffle}[how]
        )
        value_columns = [name for name in self.table.columns if name not in keys]
        unresolved = flagged.filter(needs_shuffle).drop(
            *value_columns, _IS_MATCHED, _MAY_MATCH
        )
        joined = _salted_join(
            unresolved,
            shuffle_table,
            keys,
            keys,
            self._salt_counts(unresolved, keys),
            how,
        )
        return resolved.drop(_IS_MATCHED, _MAY_MATCH).union(
            joined.withColumns(shuffled_overrides)
        )

    def _heaviest(self, weight: str | None) -> Column:
        """Return a predicate for the highest-weight rows that fit in half the broadcast limit."""
        if weight is None:
            return F.lit(False)
        weight_bucket = F.floor(F.log2(F.greatest(weight, F.lit(1))))
        bucket_sizes = (
            self.table.groupBy(weight_bucket)
            .agg(total(estimate_row_bytes(self.table)))
            .collect()
        )
        remaining_bytes = BROADCAST_BYTES.of(self.table.sparkSession) // 2
        for bucket, n_bytes in sorted(bucket_sizes, reverse=True):
            remaining_bytes -= n_bytes
            if remaining_bytes < 0:
                return weight_bucket > bucket
        return F.lit(True)

    def _with_may_match(self, df: DataFrame, subset: DataFrame) -> DataFrame:
        """Add ``_MAY_MATCH`` by probing a Bloom filter of the keys in a ``subset`` of the table.

        The filter is capped at the broadcast limit, so excess keys only add false positives.
        """
        n_words = min(
            BROADCAST_BYTES.of(df.sparkSession) // _WORD_BYTES,
            self.measures["n_bytes"] // _TABLE_BYTES_PER_WORD + 1,
        )
        if n_words < 1:
            return df.withColumn(_MAY_MATCH, F.lit(True))
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(subset.schema[key].dataType) for key in self._keys)
        )
        mask = F.lit(0)
        for i in range(_BITS_PER_KEY):
            bit_index = F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            mask = mask.bitwiseOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            )
        slot = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
        bloom_filter = checkpoint(
            subset.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_word"))
        )
        return (
            df.join(F.broadcast(bloom_filter), slot == F.col("_slot"), "left")
            .withColumn(_MAY_MATCH, F.col("_word").bitwiseAND(mask).eqNullSafe(mask))
            .drop("_slot", "_word")
        )

    def _salt_counts(self, df: DataFrame, on: list[str]) -> tuple[Column, Column]:
        """Return the per-key salt count expressions for ``df`` and for the lookup table."""
        if df.isStreaming:
            return F.lit(STREAM_SALTS), F.lit(STREAM_SALTS)
        if self._rows_per_key:
            hot_keys = HotKeys.of(self.table, self._keys, self._rows_per_key)
        else:
            hot_keys = HotKeys.of(value_counts(df, on, "_rows"), on, "_rows")
        n_partitions = shuffle_partitions(df.sparkSession)
        return hot_keys.n_salts(on, n_partitions), hot_keys.n_salts(
            self._keys, n_partitions
        )


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    keys: Sequence[str],
    salt_counts: tuple[Column, Column],
    how: str,
) -> DataFrame:
    df_salts, table_salts = salt_counts
    # Salt by source partition id: a content-based salt would keep exact duplicates together,
    # and a random salt would change on task retry.
    df = df.withColumn(_SALT, F.spark_partition_id() % df_salts)
    table = table.withColumn(_SALT, _explode_salts(table_salts))
    return join_null_safe(
        df, table.hint("merge"), [*on, _SALT], [*keys, _SALT], how
    ).drop(_SALT)


def _explode_salts(n_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), n_salts - 1))


@dataclass(frozen=True)
class HotKeys:
    """A bounded-size summary of all keys with more than ``spark.larder.hotKeyRows`` rows.

    A cold key that hashes into one of the ``slots`` is also salted, which is cheap and harmless.
    """

    heaviest: list[int]
    slots: list[int]

    @classmethod
    def of(cls, counts: DataFrame, keys: Sequence[str], count_column: str) -> "HotKeys":
        hot_keys = counts.filter(
            F.col(count_column) > HOT_KEY_ROWS.of(counts.sparkSession)
        )
        top_hashes = (
            hot_keys.orderBy(F.desc(count_column))
            .select(F.xxhash64(*keys))
            .take(MAX_HOT_KEYS)
        )
        slots = []
        if len(top_hashes) == MAX_HOT_KEYS:
            slots = (
                hot_keys.select(F.xxhash64(*keys).bitwiseAND(N_HOT_SLOTS - 1))
                .distinct()
                .collect()
            )
        return cls(
            [key_hash for (key_hash,) in top_hashes], [slot for (slot,) in slots]
        )

    def includes(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true for every hot key, with possible false positives."""
        return has_key_hash(keys, self.heaviest) | has_key_hash(
            keys, self.slots, N_HOT_SLOTS - 1
        )

    def n_salts(self, keys: Sequence[str], n_partitions: int) -> Column:
        """Return a key's salt count, chosen so that it fills only a small part of any partition."""
        slot_salts = min(n_partitions, 8 * math.ceil(n_partitions / MAX_HOT_KEYS))
        return (
            F.when(has_key_hash(keys, self.heaviest), n_partitions)
            .when(has_key_hash(keys, self.slots, N_HOT_SLOTS - 1), slot_salts)
            .otherwise(1)
        )


def has_key_hash(keys: Sequence[str], hashes: Iterable[int], mask: int = -1) -> Column:
    """Test whether the ``xxhash64`` of the key columns, masked by ``mask``, is in ``hashes``."""
    literals = ", ".join(f"{key_hash}L" for key_hash in hashes)
    columns = ", ".join(f"`{name}`" for name in keys)
    return (
        F.expr(f"(xxhash64({columns}) & {mask}L) IN ({literals})")
        if literals
        else F.lit(False)
    )


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    how: str,
) -> DataFrame:
    """Perform a null-safe equi-join and drop the right side's join keys."""
    renamed = {name: f"_right_{name}" for name in right_keys}
    condition = all_of(
        F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left_keys, renamed.values())
    )
    return left.join(right.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the uncompressed size of each row in bytes."""
    return sum(
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    ) + F.lit(8)


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(data_type, StructType):
        return (
            sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
            + 8
        )
    if isinstance(data_type, ArrayType):
        size = F.aggregate(
            value,
            F.lit(8),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
        return F.coalesce(size, F.lit(8))
    return 8
