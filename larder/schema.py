"""Column names and schemas for the catalog."""

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# A row's position in the dump. Deduplication always keeps the row with the lowest ID.
ROW_ID = "row_id"

NUTRIENTS = ("sodium", "sugars", "fat", "proteins")
NUTRIENT_COLUMNS = ("sodium_100g", "sugars_100g", "fat_100g", "proteins_100g")
ENERGY_COLUMNS = ("sugars_100g", "fat_100g", "proteins_100g")

# Nutrition grades, best first.
GRADES = ("a", "b", "c", "d", "e")

# The string columns of a product record, in dump order.
PRODUCT_COLUMNS = (
    "code",
    "product_name",
    "categories",
    "categories_tags",
    "brands",
    "packaging",
    "countries",
    "states",
    "nutriscore_score",
    "nutriscore_grade",
    *NUTRIENT_COLUMNS,
    "nutriments",
    "created_datetime",
)

# All product columns except the barcode.
DETAIL_COLUMNS = tuple(name for name in PRODUCT_COLUMNS if name != "code")

# Natural key for a product when its barcode is unreliable.
NAME_KEY = ("product_name", "categories")

# Columns required for a record to be complete and publishable.
LISTING_COLUMNS = ("product_name", "categories", "brands")

# Sort key for edits to the same barcode; the greatest takes precedence.
EDIT_ORDER = ("edited_at", "edit_id")

PRODUCT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in PRODUCT_COLUMNS]
)

EDIT_SCHEMA = StructType(
    [
        StructField("edit_id", LongType()),
        StructField("edited_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        StructField("is_delete", BooleanType()),
        *PRODUCT_SCHEMA,
    ]
)

LINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_id", LongType()),
        StructField("line_text", StringType()),
    ]
)


def edit_fields(*names: str) -> StructType:
    """Return the change feed schema restricted to the given columns."""
    return StructType([EDIT_SCHEMA[name] for name in names])
