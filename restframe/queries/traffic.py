"""Reports and models over the attempt log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from restframe.operators import learning, traffic
from restframe.sources.tables import load


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, retries, errors, bytes and latency by service, method and day, with subtotals."""
    return traffic.traffic_rollup(load(spark, data_dir, "call_attempts"))


def quota_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak request count in a 100-second sliding window per account and service."""
    return traffic.compute_quota_peaks(
        load(spark, data_dir, "call_attempts"), window_s=100
    )


def backoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find retries that violate the backoff policy, given a limit of five retries."""
    return traffic.find_backoff_violations(
        load(spark, data_dir, "call_attempts"), retries=5
    )


def retry_budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call outcomes and attempt counts per method for each retry limit from 0 to 5."""
    return traffic.compute_retry_budget_curve(
        load(spark, data_dir, "call_attempts"), max_retries=5
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outage periods for each service."""
    return traffic.detect_outages(load(spark, data_dir, "call_attempts"))


def etag_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reads and bytes that ETag caching would have saved per account."""
    return traffic.compute_etag_savings(load(spark, data_dir, "call_attempts"))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each method's median and tail latency."""
    return traffic.latency_percentiles(load(spark, data_dir, "call_attempts"))


def distinct_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct resources requested from each service per day and per trailing week."""
    return traffic.estimate_distinct_resources(load(spark, data_dir, "call_attempts"))


def hot_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 resources by request count."""
    return traffic.hot_resources(load(spark, data_dir, "call_attempts"), top=20)


def retry_success_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict retry success probability, training on data before 11 March 2025 and scoring the rest."""
    return learning.predict_retry_success(
        load(spark, data_dir, "call_attempts"), cutoff=datetime(2025, 3, 11)
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's forecast and actual hourly volume for the three days starting 12 March 2025."""
    return learning.traffic_forecast(
        load(spark, data_dir, "call_attempts"), cutoff=datetime(2025, 3, 12)
    )


def error_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring error message templates by status."""
    return learning.extract_error_templates(load(spark, data_dir, "call_attempts"))
