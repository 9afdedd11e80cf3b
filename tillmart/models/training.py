"""Training data helpers that keep model fitting well defined for any input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to [`low`, `high`] so that an outlier cannot break training. Null maps to `low`."""
    return least(greatest(value, lit(low)), lit(high)).cast("double")


def with_prior(examples: DataFrame, labels: Sequence[float]) -> DataFrame:
    """Add one pseudo-example with all features at 0 for each label, as in Laplace smoothing.

    The prior is negligible next to real data, and keeps the fit defined when the training set is empty.
    """
    prior = examples.sparkSession.tvf.explode(lit(list(labels))).toDF("label")
    overrides = {"label": col("label"), "weight": lit(1)}
    return examples.union(
        prior.select(
            *(
                overrides.get(name, lit(0)).cast(dtype)
                for name, dtype in examples.dtypes
            )
        )
    )
