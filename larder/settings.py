"""Session settings that tune how work is distributed without affecting results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_MIB = 1024 * 1024


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size at which a lookup table is broadcast.
BROADCAST_BYTES = IntSetting("spark.larder.broadcastBytes", 32 * _MIB)

# Keys with more rows than this are treated as skewed and split across tasks.
HOT_KEY_ROWS = IntSetting("spark.larder.hotKeyRows", 50_000)

# Number of state buckets for streams that rewrite only the buckets that changed.
STATE_BUCKETS = IntSetting("spark.larder.stateBuckets", 32)

# Maximum input size per micro-batch. Files are never split across batches.
STREAM_BATCH_BYTES = IntSetting("spark.larder.streamBatchBytes", 256 * 1024 * _MIB)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> Iterator[None]:
    """Like ``session_settings``, but skip keys that are already set on the session."""
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with session_settings(spark, missing_settings):
        yield
