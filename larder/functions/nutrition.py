"""Nutrition formulas over typed product columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions import ColumnOrName, as_column
from larder.schema import GRADES

# Kilocalories per gram of sugar or protein, and per gram of fat.
KCAL_PER_LEAN_GRAM = 4
KCAL_PER_FAT_GRAM = 9

MILLIGRAMS_PER_GRAM = 1000

# Sodium-to-salt conversion factor used on nutrition labels.
SALT_PER_SODIUM = 2.5

# Inclusive upper score bound for each Nutri-Score grade except the last (solid foods).
GRADE_THRESHOLDS = (-1, 2, 10, 18)


def calories(
    sugars: ColumnOrName = "sugars_100g",
    fat: ColumnOrName = "fat_100g",
    proteins: ColumnOrName = "proteins_100g",
) -> Column:
    """Compute kilocalories per 100 g; null if any input is null."""
    lean_grams = as_column(sugars) + as_column(proteins)
    return KCAL_PER_LEAN_GRAM * lean_grams + KCAL_PER_FAT_GRAM * as_column(fat)


def milligrams_to_grams(amount: ColumnOrName) -> Column:
    """Convert milligrams to grams."""
    return as_column(amount) / MILLIGRAMS_PER_GRAM


def fits_in_100g(amount: ColumnOrName) -> Column:
    """Check whether a nutrient amount is in the valid range of 0 to 100 g per 100 g."""
    return as_column(amount).between(0, 100)


def to_grade(cell: ColumnOrName = "nutriscore_grade") -> Column:
    """Normalize a grade to lowercase; null unless the cell is exactly one grade letter."""
    letters = "".join(GRADES)
    lowered = F.translate(cell, letters.upper(), letters)
    return F.when(lowered.isin(*GRADES), lowered)


def score_to_grade(score: ColumnOrName = "nutriscore_score") -> Column:
    """Map a nutrition score to its grade; null if the score is null."""
    n_exceeded = sum(
        (as_column(score) > threshold).cast("int") for threshold in GRADE_THRESHOLDS
    )
    return F.get(F.lit(list(GRADES)), n_exceeded)
