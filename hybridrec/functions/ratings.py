"""Rating scale checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The valid ratings: 0.5 to 5.0 in half steps.
RATING_SCALE = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def is_half_step(col: Column) -> Column:
    """True for 0.5, 1.0, ..., 5.0; false for null, NaN and anything else."""
    return F.coalesce(col.isin(RATING_SCALE), F.lit(False))


def cohort(count: Column, threshold: int) -> Column:
    """'heavy' when a user's row count is strictly above the threshold, else 'light'."""
    return F.when(count > F.lit(threshold), F.lit("heavy")).otherwise(F.lit("light"))
