"""Model evaluation metrics, each returned as a DataFrame with `metric`, `model` and `baseline` columns."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillmart.operators.ordered import OrderedScan
from tillmart.operators.skew import materialize_for_stats
from tillmart.storage.files import join_path
from tillmart.storage.generations import Generations

log = logging.getLogger(__name__)


def compare_to_baseline(df: DataFrame, **metrics: tuple[Column, Column]) -> DataFrame:
    """Return one row per metric, computed from its (model, baseline) pair of aggregate expressions."""
    entries = [
        struct(
            lit(name).alias("metric"), model.alias("model"), baseline.alias("baseline")
        )
        for name, (model, baseline) in metrics.items()
    ]
    return df.agg(array(*entries).alias("entries")).select(inline("entries"))


def area_under_roc(
    df: DataFrame, label: Column, model_score: Column, baseline_score: Column
) -> DataFrame:
    """Compute exact ROC AUC for the model and baseline, counting ties as 0.5; null if only one class is present."""
    score_counts = materialize_for_stats(
        df.select(
            label.alias("outcome"),
            model_score.alias("model"),
            baseline_score.cast("double").alias("baseline"),
        )
        .unpivot("outcome", ["model", "baseline"], "scorer", "score")
        .groupBy("scorer", "score")
        .agg(
            count_if("outcome").cast("double").alias("hits"),
            count_if(~col("outcome")).alias("misses"),
        )
    )
    ranked = OrderedScan(
        ["scorer"], ["score"], running={"misses_so_far": "misses"}
    ).over_many_groups(score_counts)

    def compute_auc(scorer: str) -> Column:
        def sum_for_scorer(value: Column) -> Column:
            return F.sum(when(col("scorer") == scorer, value))

        concordant_pairs = sum_for_scorer(
            col("hits") * (col("misses_so_far") - col("misses") / 2)
        )
        return try_divide(
            concordant_pairs,
            sum_for_scorer(col("hits")) * sum_for_scorer(col("misses")),
        )

    return compare_to_baseline(
        ranked, area_under_roc=(compute_auc("model"), compute_auc("baseline"))
    )


def report_metrics(metrics: DataFrame, location: str) -> None:
    """Write a model's metrics to `<location>/quality` and log them."""
    saved_metrics = Generations(
        metrics.sparkSession, join_path(location, "quality")
    ).write(metrics)
    for row in saved_metrics.collect():
        log.info(
            "held-out %s: model %s, baseline %s", row.metric, row.model, row.baseline
        )
