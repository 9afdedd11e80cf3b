"""Month-over-month comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, lit, when


def with_previous_month(
    monthly: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add `previous_<measure>` with the previous calendar month's value of each numeric measure.

    `monthly` must have one row per key and `month` (the first day of the month). The result equals
    a full outer self-join but scans the input once. `present` and `previous_present` indicate which
    of the two months had a row. Values are never carried across missing months.
    """
    value_cols = [*measures, "present"]
    exploded = monthly.withColumn("present", lit(True)).withColumn(
        "_shift", explode(lit([0, 1]))
    )
    paired = exploded.groupBy(*keys, add_months("month", "_shift").alias("month")).agg(
        *(
            F.max(when(col("_shift") == 0, col(name))).alias(name)
            for name in value_cols
        ),
        *(
            F.max(when(col("_shift") == 1, col(name))).alias(f"previous_{name}")
            for name in value_cols
        ),
    )
    return paired.fillna(False, ["present", "previous_present"])
