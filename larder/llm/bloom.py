"""A fixed-size Bloom filter, built by Spark and probed inside Python tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 16 MiB regardless of input size. The false positive rate is 2% at ten million entries.
N_BITS = 1 << 27
_PROBE_SHIFTS = (0, 32)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes. Membership tests may return false positives."""

    words: Broadcast

    @classmethod
    def of(cls, df: DataFrame, hash_col: str) -> "BloomFilter":
        probes = [
            F.shiftrightunsigned(hash_col, n).bitwiseAND(N_BITS - 1)
            for n in _PROBE_SHIFTS
        ]
        nonzero_words = (
            df.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("place"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("word"))
            .toArrow()
        )
        words = np.zeros(N_BITS // 64, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(df.sparkSession.sparkContext.broadcast(words))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership. False positives are possible; false negatives are not."""
        found = np.ones(len(hashes), bool)
        for shift in _PROBE_SHIFTS:
            bits = ((hashes[found] >> shift) & (N_BITS - 1)).view(np.int64)
            found[found] = (self.words.value[bits >> 6] >> (bits & 63)) & 1
        return found
