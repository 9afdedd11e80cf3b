"""Split a stored feed into batches to replay its incremental arrival."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_date, when


def split_into_batches(
    df: DataFrame, date_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split `df` into `num_batches` contiguous date ranges, oldest first. Null dates go in the first batch."""
    if num_batches < 1:
        raise ValueError(f"there must be at least one batch, not {num_batches}")
    epoch_day = unix_date(date_col)
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    distinct_days = df.select(epoch_day.alias("day")).distinct()
    upper_bounds = (
        distinct_days.agg(percentile_approx("day", quantiles)).first()[0] or []
    )
    batch_index = sum(
        (when(epoch_day > bound, 1).otherwise(0) for bound in upper_bounds[:-1]), lit(0)
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]
