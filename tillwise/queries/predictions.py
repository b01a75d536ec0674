"""Machine learning queries. Forecasts cover the latest period and are returned with actuals."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.models.anomalies import OrdinaryInvoices, compute_invoice_features
from tillwise.models.clusters import FEATURE_COLUMNS, CustomerClusters
from tillwise.models.customer_value import (
    RepeatModel,
    SpendModel,
    build_customer_snapshots,
)
from tillwise.models.demand import forecast_demand
from tillwise.models.recommendations import recommend_products
from tillwise.plans import rfm
from tillwise.queries import inputs
from tillwise.sources.folders import materialize, output_folder
from tillwise.sources.tables import write_table


def customer_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a five-cluster model, and assign each customer to a cluster."""
    scores = rfm.compute_scores(inputs.lines(spark, data_dir))
    customers = materialize(scores.select("customer_id", *FEATURE_COLUMNS, "segment"))
    model = CustomerClusters.fit(customers)
    model.save(spark, output_folder(spark, output), "customer_clusters")
    return model.assign(customers)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model, and predict each customer's 90-day repeat purchase probability."""
    snapshots = build_customer_snapshots(inputs.read_fact(spark, data_dir))
    model = RepeatModel.fit(snapshots)
    model.save(spark, output_folder(spark, output), "repeat_model")
    return model.predict(snapshots)


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a model, and predict each customer's 90-day spend."""
    snapshots = build_customer_snapshots(inputs.read_fact(spark, data_dir))
    model = SpendModel.fit(snapshots)
    model.save(spark, output_folder(spark, output), "spend_model")
    return model.predict(snapshots)


def product_recommendations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ten product recommendations per customer, excluding products already purchased."""
    recommendations = recommend_products(inputs.read_fact(spark, data_dir))
    return write_table(
        recommendations, output_folder(spark, output), "product_recommendations"
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast unit demand per product over a 28-day horizon."""
    return forecast_demand(inputs.read_fact(spark, data_dir))


def invoice_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save an anomaly detection model, and rank all invoices for review."""
    features = compute_invoice_features(inputs.read_fact(spark, data_dir))
    model = OrdinaryInvoices.fit(features)
    model.save(spark, output_folder(spark, output), "ordinary_invoices")
    return model.rank(features)
