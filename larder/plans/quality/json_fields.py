"""Profile all fields in a JSON column, including those that a fixed schema would ignore.

Spark's JSON functions need one pass per nesting level, so the objects are traversed in Python,
one batch at a time. Only per-batch statistics are returned to Spark for final aggregation.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from larder.sources import tables

_TYPE_NAMES = {
    float: "number",
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}
_FIELD_STATS_SCHEMA = pa.schema(
    {
        "field_path": pa.string(),
        "json_type": pa.string(),
        "n_rows": pa.int64(),
        "min_number": pa.float64(),
        "max_number": pa.float64(),
    }
)


def profile_json_fields(df: DataFrame, column: str) -> DataFrame:
    """Return the row count and finite numeric range per ``field_path`` and ``json_type``.

    Paths are JSON Pointers, such as ``/serving/grams``. Nested objects are traversed, but arrays
    are not. Duplicate keys use the last value. Rows that are not one valid JSON object are skipped.
    """
    json_df = df.select(column).filter(F.col(column).contains("{"))
    batch_stats_df = json_df.mapInArrow(
        lambda batches: map(_compute_field_stats, batches),
        from_arrow_schema(_FIELD_STATS_SCHEMA),
    )
    return batch_stats_df.groupBy("field_path", "json_type").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("min_number").alias("min_number"),
        F.max("max_number").alias("max_number"),
    )


def _compute_field_stats(batch: pa.RecordBatch) -> pa.RecordBatch:
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_json_constant)
    values_by_field = defaultdict(list)
    for text in batch.column(0).to_pylist():
        try:
            parsed = decoder.decode(text)
        except (ValueError, RecursionError):
            continue
        for path, value in _walk_fields(parsed):
            values_by_field[path, type(value)].append(
                value if isinstance(value, float) else math.nan
            )

    field_stats = []
    for (path, value_type), values in values_by_field.items():
        finite_values = list(filter(math.isfinite, values)) or [None]
        # A JSON escape can decode to a lone surrogate, which cannot be encoded as UTF-8.
        safe_path = path.encode(errors="replace").decode()
        row = (
            safe_path,
            _TYPE_NAMES[value_type],
            len(values),
            min(finite_values),
            max(finite_values),
        )
        field_stats.append(dict(zip(_FIELD_STATS_SCHEMA.names, row)))
    return pa.RecordBatch.from_pylist(field_stats, _FIELD_STATS_SCHEMA)


def _walk_fields(parsed: object) -> Iterator[tuple[str, object]]:
    stack = [("", parsed)] if isinstance(parsed, dict) else []
    while stack:
        parent_path, fields = stack.pop()
        for name, value in fields.items():
            path = f"{parent_path}/{name.replace('~', '~0').replace('/', '~1')}"
            yield path, value
            if isinstance(value, dict):
                stack.append((path, value))


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def nutriments_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the nutrient JSON with its types, frequency and range."""
    return profile_json_fields(tables.product_dump(spark, data_dir), "nutriments")
