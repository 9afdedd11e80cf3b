"""Test that models beat their baselines on holdout data, avoid data leakage, and handle edge cases."""

import math
from datetime import date
from itertools import groupby
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, floor, when

from tests.support import (
    connect_duckdb,
    create_df,
    order,
    product,
    collect_sorted_rows,
    write_shop,
)
from tillmart import schemas
from tillmart.models import jobs, logistic
from tillmart.models.evaluation import area_under_roc
from tillmart.models.recommendations import TOP_K, Recommender
from tillmart.models.segments import assign_segments
from tillmart.reports.jobs import customer_rfm
from tillmart.sources.tables import ShopTables
from tillmart.storage.generations import Generations

CUTOFF = date(2025, 4, 1)
PURCHASES_FROM_CLAUSE = "FROM raw_orders WHERE status = 'completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL"


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(labels, scores):
    ranks = pd.Series(scores).rank()
    num_positives = labels.sum()
    return (ranks[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def read_model_metrics(spark, output_dir, job_name):
    metrics = (
        Generations(spark, str(Path(output_dir) / job_name / "quality"))
        .latest()
        .collect()
    )
    return {row.metric: (row.model, row.baseline) for row in metrics}


def test_cancellation_risk_beats_order_value_baseline(spark, sample_dir, tmp_path):
    scored_pdf = to_pandas(jobs.cancellation_risk(spark, sample_dir, str(tmp_path)))
    [(holdout_count, base_rate)] = connect_duckdb(sample_dir).sql("""
        SELECT count(*) FILTER (order_date >= '2025-01-01'),
               avg((status = 'cancelled')::INT)
                   FILTER (order_date < '2025-01-01' AND status IN ('cancelled', 'completed'))
        FROM raw_orders
    """).fetchall()
    assert (
        len(scored_pdf) == holdout_count
        and scored_pdf.cancel_probability.between(0, 1).all()
    )

    labelled_pdf = scored_pdf[scored_pdf.status.isin(["cancelled", "completed"])]
    is_cancelled = labelled_pdf.status == "cancelled"
    probability = labelled_pdf.cancel_probability
    model_auc = roc_auc(is_cancelled, probability)
    baseline_auc = roc_auc(
        is_cancelled, (labelled_pdf.quantity * labelled_pdf.unit_price).fillna(0)
    )
    assert model_auc > baseline_auc - 0.005
    assert ((is_cancelled - probability) ** 2).mean() < (
        (is_cancelled - base_rate) ** 2
    ).mean()
    assert read_model_metrics(spark, tmp_path, "cancellation_risk")[
        "area_under_roc"
    ] == pytest.approx((model_auc, baseline_auc))


def test_cancellation_risk_learns_from_rarest_of_many_categories(spark, tmp_path):
    products = [product(f"p{i}", category=f"category {i}") for i in range(20)]
    low_risk_orders = [
        order(product=f"p{n % 19}", status="completed" if n % 10 else "cancelled")
        for n in range(950)
    ]
    high_risk_orders = [order(product="p19", status="cancelled")] * 40
    holdout_orders = [
        order(product=product_id, day=date(2025, 2, 1), status="pending")
        for product_id in ("p0", "p19")
    ]
    input_dir = write_shop(
        tmp_path,
        raw_orders=[*low_risk_orders, *high_risk_orders, *holdout_orders],
        raw_products=products,
    )
    risk_by_product = dict(
        collect_sorted_rows(
            jobs.cancellation_risk(spark, input_dir).select(
                "product_id", "cancel_probability"
            )
        )
    )
    assert risk_by_product["p0"] < 0.2 and risk_by_product["p19"] > 0.8


def test_churn_risk_beats_recency_baseline(spark, sample_dir, tmp_path):
    scored_pdf = to_pandas(jobs.customer_churn_risk(spark, sample_dir, str(tmp_path)))
    expected = connect_duckdb(sample_dir).sql(f"""
        SELECT customer_id, DATE '{CUTOFF}' - max(order_date) FILTER (order_date < '{CUTOFF}') AS recency_days,
               count(*) FILTER (order_date - DATE '{CUTOFF}' BETWEEN 0 AND 89) = 0
        {PURCHASES_FROM_CLAUSE} GROUP BY customer_id HAVING recency_days IS NOT NULL
    """).fetchall()
    assert sorted(
        zip(scored_pdf.customer_id, scored_pdf.recency_days, scored_pdf.churned)
    ) == sorted(expected)
    assert roc_auc(scored_pdf.churned, scored_pdf.churn_probability) > roc_auc(
        scored_pdf.churned, scored_pdf.recency_days
    )
    assert (
        (scored_pdf.churned - scored_pdf.churn_probability) ** 2
    ).mean() < scored_pdf.churned.var(ddof=0)


@pytest.mark.parametrize("one_off_day", [None, date(2024, 11, 29), date(2025, 2, 14)])
def test_value_forecast_beats_naive_90_day_baseline(
    spark, sample_dir, tmp_path, one_off_day
):
    input_dir = sample_dir
    if one_off_day:
        conn = connect_duckdb(sample_dir)
        [(top_customer_id,)] = conn.sql(
            "SELECT mode(customer_id) FROM raw_orders"
        ).fetchall()
        outlier_order = order(
            customer=top_customer_id, quantity=100_000, price=500.0, day=one_off_day
        )
        input_dir = write_shop(
            tmp_path,
            raw_orders=[*conn.sql("FROM raw_orders").fetchall(), outlier_order],
        )
    forecast_pdf = to_pandas(jobs.customer_value_forecast(spark, input_dir))
    errors = [
        (forecast_pdf[column] - forecast_pdf.actual_revenue).abs().mean()
        for column in ("predicted_revenue", "past_revenue")
    ]
    assert errors[0] < errors[1]
    assert forecast_pdf.predicted_revenue.sum() == pytest.approx(
        forecast_pdf.actual_revenue.sum(), rel=0.3
    )


def test_revenue_forecast_beats_weekly_seasonal_naive_baseline(
    spark, sample_dir, tmp_path
):
    forecast_pdf = to_pandas(jobs.revenue_forecast(spark, sample_dir, str(tmp_path)))
    assert set(
        forecast_pdf.groupby("region", dropna=False).forecast_date.nunique()
    ) == {28}
    [(actual_revenue,)] = connect_duckdb(sample_dir).sql("""
        SELECT sum(quantity * unit_price) FROM raw_orders JOIN raw_customers USING (customer_id)
        WHERE status = 'completed' AND order_date BETWEEN '2025-05-01' AND '2025-05-28'
    """).fetchall()
    assert forecast_pdf.actual_revenue.sum() == pytest.approx(actual_revenue, abs=1)
    model_error, baseline_error = read_model_metrics(
        spark, tmp_path, "revenue_forecast"
    )["summed_absolute_error"]
    assert model_error == pytest.approx(
        (forecast_pdf.forecast_revenue - forecast_pdf.actual_revenue).abs().sum()
    )
    assert model_error < baseline_error


def test_segments_have_lower_inertia_than_revenue_quintiles_and_model_is_reusable(
    spark, sample_dir, tmp_path
):
    segments_df = jobs.customer_segments(spark, sample_dir, str(tmp_path))
    customers_pdf = to_pandas(segments_df).merge(
        to_pandas(customer_rfm(spark, sample_dir))[["customer_id", "m_score"]]
    )
    features = np.log1p(
        customers_pdf[["recency_days", "order_rows", "revenue"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers_pdf.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == customers_pdf.segment).mean() >= 0.97
    assert compute_inertia(customers_pdf.segment) <= 0.8 * compute_inertia(
        customers_pdf.m_score
    )

    subset_df = segments_df.where(col("order_rows") == 3)
    assert collect_sorted_rows(
        assign_segments(
            subset_df.drop("segment"), str(tmp_path / "customer_segments" / "model")
        )
    ) == collect_sorted_rows(subset_df)


@pytest.mark.parametrize(
    "prices", [[5.0], [5.0, 5.0, 900.0]], ids=["one buyer", "two different points"]
)
def test_each_distinct_point_gets_own_segment_when_fewer_than_k(
    spark, tmp_path, prices
):
    orders = [order(customer=f"c{i}", price=price) for i, price in enumerate(prices)]
    segments_df = jobs.customer_segments(spark, write_shop(tmp_path, raw_orders=orders))
    assert collect_sorted_rows(segments_df.select("revenue", "segment")) == [
        (price, int(price > 5)) for price in prices
    ]


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, sample_dir, tmp_path
):
    recommendations_pdf = to_pandas(
        jobs.product_recommendations(spark, sample_dir, str(tmp_path))
    ).sort_values("place")
    purchases_pdf = connect_duckdb(sample_dir).sql(f"""
        SELECT customer_id, product_id, min(order_date) < '{CUTOFF}' AS is_owned {PURCHASES_FROM_CLAUSE}
        AND product_id IN (SELECT product_id FROM raw_products) GROUP BY ALL
    """).to_arrow_table().to_pandas()
    train_pdf = purchases_pdf[purchases_pdf.is_owned]
    train_items, holdout_items = (
        pdf.groupby("customer_id").product_id.agg(set)
        for pdf in (train_pdf, purchases_pdf[~purchases_pdf.is_owned])
    )
    recommended_items = recommendations_pdf.groupby("customer_id").product_id.agg(set)
    assert set(recommended_items.index) == set(train_items.index)
    assert all(
        len(recommended_items[customer_id] - products) == TOP_K
        for customer_id, products in train_items.items()
    )
    assert recommendations_pdf.groupby(
        "customer_id"
    ).score.is_monotonic_decreasing.all()

    popular_items = list(
        train_pdf.product_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    eval_customers = train_items.index.intersection(holdout_items.index)
    hit_rate = np.mean(
        [
            bool(recommended_items[customer_id] & holdout_items[customer_id])
            for customer_id in eval_customers
        ]
    )
    best_sellers = {
        customer_id: [
            item for item in popular_items if item not in train_items[customer_id]
        ][:TOP_K]
        for customer_id in eval_customers
    }
    baseline_hit_rate = np.mean(
        [
            bool(holdout_items[customer_id].intersection(best_sellers[customer_id]))
            for customer_id in eval_customers
        ]
    )
    assert hit_rate > baseline_hit_rate
    metrics = read_model_metrics(spark, tmp_path, "product_recommendations")
    assert metrics["hit_rate"] == pytest.approx((hit_rate, baseline_hit_rate))


def test_recommendation_ranking_is_independent_of_tile_size(spark, awkward_dir):
    tables = ShopTables(spark, awkward_dir)
    unsold_df = create_df(
        spark, [product(f"unsold {i}") for i in range(12)], schemas.PRODUCTS_SCHEMA
    )
    recommender = Recommender(tables.orders, tables.products.union(unsold_df), CUTOFF)
    recommendations = collect_sorted_rows(recommender.recommend())
    assert recommendations == collect_sorted_rows(recommender.recommend(tile_size=7))
    ties_per_customer = [
        [row[2] for row in customer_rows if "unsold" in row[2]]
        for _, customer_rows in groupby(recommendations, key=lambda row: row[0])
    ]
    sorted_ids = [
        product_id
        for (product_id,) in collect_sorted_rows(unsold_df.select("product_id"))
    ]
    assert any(ties_per_customer) and all(
        tied_ids == sorted_ids[: len(tied_ids)] for tied_ids in ties_per_customer
    )


def test_small_catalogue_recommends_all_unpurchased_products_with_co_purchases_first(
    spark, tmp_path
):
    purchases = {
        "new": ["p1", "unlisted", None],
        "alike": ["p1", "p3"],
        "other": ["p2"],
        "reseller": ["p1", "p2", "p3"],
    }
    orders = [
        order(customer=customer_id, product=item)
        for customer_id, items in purchases.items()
        for item in items * 2
    ]
    input_dir = write_shop(
        tmp_path,
        raw_orders=orders,
        raw_products=list(map(product, ["p1", "p2", "p2", "p3", None])),
    )
    recommendations = collect_sorted_rows(
        jobs.product_recommendations(spark, input_dir).drop("score")
    )
    assert recommendations == [
        ("alike", 1, "p2"),
        ("new", 1, "p3"),
        ("new", 2, "p2"),
        ("other", 1, "p1"),
        ("other", 2, "p3"),
    ]


PREDICTIONS = {
    jobs.revenue_forecast: (["region", "forecast_date"], "forecast_revenue"),
    jobs.cancellation_risk: (schemas.ORDERS_SCHEMA.names[:-1], "cancel_probability"),
    jobs.customer_churn_risk: (["customer_id"], "churn_probability"),
    jobs.customer_value_forecast: (["customer_id"], "predicted_revenue"),
    jobs.product_recommendations: (["customer_id", "place"], "score"),
}


@pytest.fixture(scope="module")
def other_future_dir(awkward_dir, tmp_path_factory):
    """Copy the edge-case dataset, swapping completed and cancelled orders from May 2025 onward."""
    conn = connect_duckdb(awkward_dir)
    orders = conn.sql("""
        SELECT * REPLACE (
            CASE WHEN order_date >= '2025-05-01' THEN if(status = 'completed', 'cancelled', 'completed') ELSE status END
            AS status
        ) FROM raw_orders
    """).fetchall()
    dimensions = {
        name: conn.sql(f"FROM {name}").fetchall()
        for name in ("raw_customers", "raw_products")
    }
    return write_shop(
        tmp_path_factory.mktemp("other-future"), raw_orders=orders, **dimensions
    )


@pytest.mark.parametrize("job", PREDICTIONS, ids=lambda job: job.__name__)
def test_predictions_are_finite_and_have_no_holdout_leakage(
    spark, awkward_dir, other_future_dir, job
):
    key_cols, prediction_col = PREDICTIONS[job]
    original, perturbed = (
        collect_sorted_rows(job(spark, input_dir).select(*key_cols, prediction_col))
        for input_dir in (awkward_dir, other_future_dir)
    )
    assert original and all(math.isfinite(row[-1]) and row[-1] >= 0 for row in original)
    assert [row[:-1] for row in original] == [row[:-1] for row in perturbed]
    assert [row[-1] for row in original] == pytest.approx(
        [row[-1] for row in perturbed], rel=1e-4
    )


@pytest.mark.parametrize(
    "job", [*PREDICTIONS, jobs.customer_segments], ids=lambda job: job.__name__
)
def test_models_handle_empty_training_data(spark, tmp_path, job):
    input_dir = write_shop(tmp_path, raw_orders=[order(day=date(2025, 8, 1))])
    assert job(spark, input_dir).count() == (1 if job is jobs.cancellation_risk else 0)


def test_logistic_regression_recovers_known_probabilities(spark, tmp_path):
    train_df = spark.range(8000).select(
        (col("id") % 2).alias("x"),
        when(col("id") % 4 < 2, "plain").alias("kind"),
        (floor(col("id") / 4) % 10 < 2 + 6 * (col("id") % 2)).alias("label"),
    )
    logistic.train(train_df, ["x"], ["kind"], str(tmp_path))
    probabilities = dict(
        train_df.groupBy("x")
        .agg(avg(logistic.predict_probability(spark, str(tmp_path))))
        .collect()
    )
    assert probabilities == pytest.approx({0: 0.2, 1: 0.8}, abs=0.01)


def test_area_under_roc_counts_ties_as_half(spark, as_if_huge):
    scored_pdf = pd.DataFrame(
        {"hit": np.arange(300) % 3 == 0, "model": np.arange(300) % 90 / 7, "flat": 1.0}
    )
    auc = area_under_roc(
        spark.createDataFrame(scored_pdf), col("hit"), col("model"), col("flat")
    ).first()
    assert (auc.model, auc.baseline) == pytest.approx(
        (roc_auc(scored_pdf.hit, scored_pdf.model), 0.5)
    )
