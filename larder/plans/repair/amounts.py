"""Recover or impute nutrient amounts that are null after strict numeric parsing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.amounts import is_trace_amount, upper_limit_grams, written_grams
from larder.functions.cells import to_number
from larder.functions.nutrition import fits_in_100g
from larder.functions.text import is_filled
from larder.operators.columns import with_json_numbers
from larder.operators.joins import LookupTable
from larder.operators.ranks import medians
from larder.operators.rows import all_of
from larder.operators.summaries import value_counts
from larder.plans.products import cleaned_products, nutrient_amounts, unpivot_nutrients
from larder.schema import NUTRIENT_COLUMNS, NUTRIENTS, ROW_ID
from larder.sources import tables
from larder.workspace import checkpoint


def get_fallback_amounts(cell_value: Column, json_value: Column) -> dict[str, Column]:
    """Return fallbacks for a non-numeric cell, most reliable first; each is null if it fails.

    - ``notation``: parse a value with a decimal comma or a unit
    - ``json``: use the amount from the record's nutrient JSON
    - ``limit``: use half of the upper limit given in the cell
    - ``traces``: treat a trace amount as 0
    """
    return {
        "notation": written_grams(cell_value),
        "json": json_value,
        "limit": upper_limit_grams(cell_value) / 2,
        "traces": F.when(is_trace_amount(cell_value), 0.0),
    }


def recover_cells(raw_df: DataFrame) -> DataFrame:
    """Recover non-numeric nutrient cells using the first match from ``get_fallback_amounts``.

    Unrecoverable text has ``method`` set to ``unreadable``. Empty cells are included only if the
    JSON has a value. ``is_possible`` indicates whether the recovered amount fits in 100 g.
    """
    is_complete = all_of(to_number(column).isNotNull() for column in NUTRIENT_COLUMNS)
    incomplete_df = with_json_numbers(
        raw_df.filter(~is_complete), "nutriments", NUTRIENTS
    )
    unparsed_df = unpivot_nutrients(incomplete_df).filter(
        to_number("cell_value").isNull()
    )
    fallbacks = get_fallback_amounts(F.col("cell_value"), F.col("json_value"))
    methods = [F.when(F.isnotnull(name), name) for name in fallbacks]
    return (
        unparsed_df.filter(F.isnotnull("json_value") | is_filled("cell_value"))
        .withColumns(fallbacks)
        .select(
            ROW_ID,
            "nutrient",
            F.col("cell_value").alias("cell_text"),
            F.coalesce(*methods, F.lit("unreadable")).alias("method"),
            F.coalesce(*fallbacks).alias("amount"),
        )
        .withColumn("is_possible", fits_in_100g("amount"))
    )


def with_recovered_amounts(df: DataFrame) -> DataFrame:
    """Parse the nutrient columns as numbers, counting fallback values in ``n_recovered``."""
    cell_values = F.array(*NUTRIENT_COLUMNS)
    json_values = F.array(*NUTRIENTS)

    def apply_fallbacks(strict_value: Column, index: Column) -> Column:
        return F.coalesce(
            strict_value,
            *get_fallback_amounts(cell_values[index], json_values[index]).values(),
        )

    n_strict, n_resolved = (
        F.size(F.array_compact(name)) for name in ("_strict", "_best")
    )
    parsed_df = df.withColumn("_strict", F.transform(cell_values, to_number))
    # Parse the JSON only for rows that still have missing amounts.
    parsed_df = parsed_df.withColumn(
        "_json", F.when(n_strict < len(NUTRIENTS), F.col("nutriments"))
    )
    amounts = {
        column: F.col("_best")[index] for index, column in enumerate(NUTRIENT_COLUMNS)
    }
    return (
        with_json_numbers(parsed_df, "_json", NUTRIENTS)
        .withColumn("_best", F.transform("_strict", apply_fallbacks))
        .withColumns(amounts | {"n_recovered": n_resolved - n_strict})
        .drop("_strict", "_json", "_best", *NUTRIENTS)
    )


def fill_with_medians(products_df: DataFrame) -> DataFrame:
    """Impute missing amounts with the exact category median, falling back to the global median."""
    nutrients_df = checkpoint(
        products_df.select(ROW_ID, "categories", *NUTRIENT_COLUMNS)
    )
    median_lookup = LookupTable(_compute_medians(nutrients_df), ["categories"])
    global_medians = (
        median_lookup.table.filter(F.isnull("categories")).select("typical").scalar()
    )

    imputed_columns = {
        name: F.coalesce(name, f"typical.{name}", global_medians[name])
        for name in NUTRIENT_COLUMNS
    }
    n_imputed = sum(
        (F.isnull(name) & value.isNotNull()).cast("int")
        for name, value in imputed_columns.items()
    )
    imputed_df = median_lookup.join_to(nutrients_df, "left").withColumns(
        imputed_columns | {"n_imputed": n_imputed}
    )
    return imputed_df.drop("typical")


def _compute_medians(products_df: DataFrame) -> DataFrame:
    """Compute the four nutrient medians per category, with global medians under a null category."""
    group_columns = ["categories", "nutrient"]
    counts_df = value_counts(
        nutrient_amounts(products_df, ["categories"]),
        [*group_columns, "amount"],
        "n_rows",
    )
    rollup_df = counts_df.withColumn(
        "categories", F.explode(F.array("categories", F.lit(None)))
    )
    median_columns = [
        F.max(F.when(F.col("nutrient") == name, F.col("median"))).alias(column)
        for name, column in zip(NUTRIENTS, NUTRIENT_COLUMNS)
    ]
    medians_df = medians(rollup_df, group_columns, "amount", weight="n_rows")
    return medians_df.groupBy("categories").agg(
        F.struct(*median_columns).alias("typical")
    )


def recover_nutrient_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover amounts from values such as ``12,5`` or ``3 g``, or from the nutrient JSON."""
    return recover_cells(tables.product_dump(spark, data_dir))


def impute_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing nutrient amounts in the cleaned products."""
    return fill_with_medians(cleaned_products(spark, data_dir))
