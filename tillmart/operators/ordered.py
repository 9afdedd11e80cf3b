"""Row numbers, running sums and lag/lead values for groups of any size.

A Spark window sorts each group in a single task. Here, large groups are range-partitioned into
consecutive slices. The window runs within each slice, and a summary table with one row per slice
propagates counts, sums and boundary values between slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tillmart.operators.skew import hot_key_filter
from tillmart.storage.scratch import materialize


@dataclass(frozen=True)
class OrderedScan:
    """Window calculations partitioned by `group` and sorted by `order` ascending, nulls first.

    `position` names a 1-based row number column. The mappings go from output column to source
    column: `running` is the cumulative sum of a non-null column through the current row, while
    `previous` and `following` are lag and lead, which require an ordering without ties.
    """

    group: Sequence[str]
    order: Sequence[str]
    position: str | None = None
    running: Mapping[str, str] = field(default_factory=dict)
    previous: Mapping[str, str] = field(default_factory=dict)
    following: Mapping[str, str] = field(default_factory=dict)

    def over_many_groups(self, df: DataFrame) -> DataFrame:
        """Apply the scan to mostly small groups, range-partitioning only the hot keys."""
        is_hot = hot_key_filter(df, self.group)
        if is_hot is None:
            return self._within(df, self.group)
        non_skewed = self._within(df.filter(~is_hot), self.group)
        return non_skewed.unionByName(self.over_large_groups(df.filter(is_hot)))

    def over_large_groups(self, df: DataFrame) -> DataFrame:
        """Apply the scan to a few large groups, or globally when `group` is empty."""
        # Use the input partition id as the last range key so that equal rows can be split across slices.
        # Every job resamples the range bounds, so materialize the slices before using them.
        sliced = materialize(
            df.withColumn("_slice", spark_partition_id())
            .repartitionByRange(*self.group, *self.order, "_slice")
            .withColumn("_slice", spark_partition_id())
        ).withColumn("_slice", struct("_slice", *self.group))
        slice_results = self._within(
            sliced.join(self._carried(sliced), "_slice"), ["_slice"]
        )

        window = Window.partitionBy("_slice").orderBy(*self.order)
        is_first = lag(lit(True)).over(window).isNull()
        is_last = lead(lit(True)).over(window).isNull()
        columns = {name: col(name) + col(f"_carried.{name}") for name in self._summed()}
        for names, is_boundary in (
            (self.previous, is_first),
            (self.following, is_last),
        ):
            for name in names:
                columns[name] = when(is_boundary, col(f"_carried.{name}")).otherwise(
                    col(name)
                )
        return slice_results.withColumns(columns).drop("_slice", "_carried")

    def _summed(self) -> dict[str, Column]:
        row_counter = {self.position: lit(1)} if self.position else {}
        return row_counter | {
            name: col(source) for name, source in self.running.items()
        }

    def _within(self, df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumns(
            {
                name: F.sum(source).over(running_window)
                for name, source in self._summed().items()
            }
            | {name: lag(source).over(window) for name, source in self.previous.items()}
            | {
                name: lead(source).over(window)
                for name, source in self.following.items()
            }
        )

    def _carried(self, sliced: DataFrame) -> DataFrame:
        """Compute each slice's running-sum offsets and boundary lag/lead values from its group's other slices."""
        sort_key = struct(*self.order)
        summaries = sliced.groupBy("_slice").agg(
            *(F.sum(source).alias(name) for name, source in self._summed().items()),
            *(
                max_by(source, sort_key).alias(name)
                for name, source in self.previous.items()
            ),
            *(
                min_by(source, sort_key).alias(name)
                for name, source in self.following.items()
            ),
        )
        group_key = col("_slice").withField("_slice", lit(0))
        slice_window = Window.partitionBy(group_key).orderBy("_slice._slice")
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        carryover = struct(
            *(
                coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
                for name in self._summed()
            ),
            *(lag(name).over(slice_window).alias(name) for name in self.previous),
            *(lead(name).over(slice_window).alias(name) for name in self.following),
        )
        return summaries.select("_slice", carryover.alias("_carried"))
