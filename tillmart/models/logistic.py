"""Logistic regression that scans the training data once and scores with a native column expression.

An iterative fit would cache every example and scan them dozens of times. Instead, examples are first
counted per combination of rounded features, and MLlib fits on those weighted rows. The model is saved
as a small table of coefficients. Scoring uses the unrounded features.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, from_json, lit, pmod, rint

from tillmart.models.training import with_prior
from tillmart.storage.generations import Generations
from tillmart.storage.scratch import materialize

_STEPS_PER_UNIT = 8
# Number of hash buckets per categorical feature, which bounds the model size.
_NUM_LEVELS = 1 << 14
_MODEL_SCHEMA = "feature string, level int, coefficient double"


def _hash_feature(feature: str) -> Column:
    return pmod(F.hash(feature), _NUM_LEVELS)


def train(
    examples: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    location: str,
) -> None:
    """Fit and save a model that predicts the boolean `label` column. Numeric features must be non-null."""
    spark = examples.sparkSession
    rounded = [
        (rint(col(name) * _STEPS_PER_UNIT) / _STEPS_PER_UNIT).alias(name)
        for name in numeric_cols
    ]
    hashed = [_hash_feature(name).alias(name) for name in categorical_cols]
    label = col("label").cast("double").alias("label")
    weighted_examples = materialize(
        examples.groupBy(*rounded, *hashed, label).agg(count("*").alias("weight"))
    )

    indexed_cols, encoded_cols = (
        [f"{name}_{step}" for name in categorical_cols]
        for step in ("indexed", "encoded")
    )
    encoders = [
        StringIndexer(inputCols=list(categorical_cols), outputCols=indexed_cols),
        OneHotEncoder(
            inputCols=indexed_cols, outputCols=encoded_cols, handleInvalid="keep"
        ),
    ]
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, *encoded_cols], outputCol="features"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, standardization=False, maxIter=30, tol=1e-5
    )
    stages = [*(encoders if categorical_cols else []), assembler, estimator]
    *transformers, lr_model = (
        Pipeline(stages=stages)
        .fit(with_prior(weighted_examples, labels=(0.0, 1.0)))
        .stages
    )

    terms = [(None, None), *((name, None) for name in numeric_cols)]
    terms += [
        (name, int(level))
        for i, name in enumerate(categorical_cols)
        for level in transformers[0].labelsArray[i]
    ]
    coefficients = [lr_model.intercept, *lr_model.coefficients.toArray()]
    model_table = pa.table(
        [*map(list, zip(*terms)), coefficients], ["feature", "level", "coefficient"]
    )
    Generations(spark, location).write(
        spark.createDataFrame(model_table, _MODEL_SCHEMA).coalesce(1)
    )


def predict_probability(spark: SparkSession, location: str) -> Column:
    """Return the latest saved model's positive-class probability as an expression over its feature columns."""
    log_odds = lit(0.0)
    level_coefficients = defaultdict(lambda: [0.0] * _NUM_LEVELS)
    for feature, level, coefficient in (
        Generations(spark, location, _MODEL_SCHEMA).latest().collect()
    ):
        if level is None:
            log_odds += coefficient if feature is None else coefficient * col(feature)
        else:
            level_coefficients[feature][level] = coefficient
    for feature, coefficients in level_coefficients.items():
        log_odds += from_json(lit(json.dumps(coefficients)), "array<double>")[
            _hash_feature(feature)
        ]
    return 1 / (1 + exp(-log_odds))
