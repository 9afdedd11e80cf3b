"""Model jobs that read from a data directory. Each writes its model and `quality` table to its own directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmart.models import forecast, outlook
from tillmart.models.cancellation import CancellationModel
from tillmart.models.elasticity import price_elasticities
from tillmart.models.evaluation import report_metrics
from tillmart.models.recommendations import Recommender
from tillmart.models.segments import assign_segments, train_segments
from tillmart.reports.customers import compute_rfm_metrics
from tillmart.sources.tables import ShopTables
from tillmart.storage.files import join_path
from tillmart.storage.scratch import materialize, resolve_output_location
from tillmart.storage.tables import replace_processed_table

BUYER_CUTOFF = date(2025, 4, 1)


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of each product's weekly demand."""
    return price_elasticities(ShopTables(spark, data_dir).orders)


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2025, 5, 1),
) -> DataFrame:
    """Forecast each region's daily revenue four weeks ahead and return it alongside actuals."""
    tables = ShopTables(spark, data_dir)
    forecasts = materialize(
        forecast.backtest(tables.orders, tables.customers, first_day)
    )
    report_metrics(
        forecast.evaluate_backtest(forecasts),
        resolve_output_location(spark, output_dir, "revenue_forecast"),
    )
    return forecasts.drop("baseline_revenue")


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2025, 1, 1),
) -> DataFrame:
    """Train a cancellation model on settled orders, and score orders dated on or after the cutoff."""
    tables = ShopTables(spark, data_dir)
    location = resolve_output_location(spark, output_dir, "cancellation_risk")
    model = CancellationModel(
        tables.orders,
        tables.customers,
        tables.products,
        cutoff,
        join_path(location, "model"),
    )
    model.train()
    scored = materialize(model.score(tables.orders.filter(col("order_date") >= cutoff)))
    report_metrics(model.quality(scored), location)
    return scored


def customer_churn_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = BUYER_CUTOFF,
) -> DataFrame:
    """Predict which buyers will place no completed order in the 90 days from the cutoff."""
    location = resolve_output_location(spark, output_dir, "customer_churn_risk")
    snapshots = outlook.build_buyer_snapshots(
        ShopTables(spark, data_dir).orders, cutoff
    )
    outlook.train_churn_model(snapshots, join_path(location, "model"))
    predictions = outlook.predict_churn(snapshots.current, join_path(location, "model"))
    report_metrics(outlook.evaluate_churn(predictions), location)
    return predictions


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = BUYER_CUTOFF,
) -> DataFrame:
    """Predict revenue per buyer for the 90 days from the cutoff."""
    predictions = outlook.predict_revenue(
        outlook.build_buyer_snapshots(ShopTables(spark, data_dir).orders, cutoff)
    )
    report_metrics(
        outlook.evaluate_outlook(predictions),
        resolve_output_location(spark, output_dir, "customer_value_forecast"),
    )
    return predictions


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report_date: date = date(2025, 7, 1),
) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    location = join_path(
        resolve_output_location(spark, output_dir, "customer_segments"), "model"
    )
    buyers = materialize(
        compute_rfm_metrics(ShopTables(spark, data_dir).orders, report_date)
    )
    train_segments(buyers, location)
    return assign_segments(buyers, location)


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = BUYER_CUTOFF,
) -> DataFrame:
    """Recommend ten products that each buyer has not yet purchased, and save the results."""
    tables = ShopTables(spark, data_dir)
    location = resolve_output_location(spark, output_dir, "product_recommendations")
    recommender = Recommender(tables.orders, tables.products, cutoff)
    recommendations = replace_processed_table(
        recommender.recommend(), "recommendations", location
    )
    report_metrics(recommender.quality(recommendations), location)
    return recommendations
