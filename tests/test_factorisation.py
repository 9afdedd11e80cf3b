"""ALS using per-product aggregation matches MLlib without shuffling user factors on every iteration."""

import numpy as np
from pyspark.ml.recommendation import ALS

from tests.support import create_df, collect_sorted_rows, collect_stage_metrics
from tillmart.models.factorisation import factorise


def create_user_items_df(spark, num_users, num_items):
    choice = np.random.default_rng(0).choice
    rows = [
        (user, sorted(choice(num_items, 1 + user % 9, replace=False).tolist()))
        for user in range(num_users)
    ]
    return create_df(spark, rows, "user int, items array<int>").coalesce(3)


def build_als(max_iter):
    return ALS(
        implicitPrefs=True,
        rank=8,
        alpha=4.0,
        maxIter=max_iter,
        seed=0,
        numUserBlocks=3,
        numItemBlocks=3,
    )


def test_aggregated_factors_match_mllib_and_exclude_unsold_products(spark):
    user_items_df = create_user_items_df(spark, 300, 100)
    for aggregated_df, mllib_df in zip(
        factorise(user_items_df, 200, build_als(3)),
        factorise(user_items_df, 200, build_als(3), most_summed=0),
    ):
        (ids, factors), (expected_ids, expected_factors) = (
            zip(*collect_sorted_rows(df.drop("items")))
            for df in (aggregated_df, mllib_df)
        )
        assert ids == expected_ids
        np.testing.assert_allclose(factors, expected_factors, rtol=0, atol=1e-6)


def test_extra_iteration_shuffles_less_than_one_vector_per_user(spark):
    user_items_df = create_user_items_df(spark, 5000, 12)

    def measure_shuffle_bytes(max_iter):
        stages = collect_stage_metrics(
            spark,
            lambda: factorise(user_items_df, 12, build_als(max_iter))[0].collect(),
        )
        return sum(stage.shuffleWriteBytes() for stage in stages)

    assert measure_shuffle_bytes(2) - measure_shuffle_bytes(1) < 5000 * 8 * 4
