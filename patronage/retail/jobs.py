"""Retail jobs on invoice lines. Each job reads its tables from ``data_dir`` and returns a DataFrame."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patronage.plans.run import Run
from patronage.retail import cohorts, customers, quality, topics, trends
from patronage.retail.cleaning import DOMESTIC_CLEANING, PAID_CLEANING
from patronage.retail.periods import DateRange
from patronage.settings import get_session_settings
from patronage.sources.tables import read_table


def _read_retail_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines")


def retail_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines and revenue affected by each data quality issue, to show the impact of cleaning."""
    return quality.summarize_issues(_read_retail_lines(spark, data_dir))


def retail_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw columns: null and distinct counts for all, plus summary statistics for quantity and price."""
    return quality.profile_columns(
        _read_retail_lines(spark, data_dir), ["quantity", "price"]
    )


def retail_period_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, cancellations, revenue and customer acquisition by month and year."""
    return trends.compute_period_trends(_read_retail_lines(spark, data_dir))


def retail_country_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 countries by line count and by customer count."""
    return trends.get_top_countries(_read_retail_lines(spark, data_dir))


def purchase_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hour and weekday distributions of lines and of customers' most frequent purchase times."""
    return trends.compute_time_distribution(_read_retail_lines(spark, data_dir))


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and products per country and month using sketches, in a single scan."""
    return trends.estimate_reach(_read_retail_lines(spark, data_dir))


def approx_spend_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly spend thresholds for value segments and outliers."""
    return customers.estimate_spend_percentiles(
        PAID_CLEANING.purchases(_read_retail_lines(spark, data_dir))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for monthly cohorts of domestic customers."""
    return cohorts.compute_cohort_retention(
        DOMESTIC_CLEANING.purchases(_read_retail_lines(spark, data_dir))
    )


def purchase_reactivation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactivations of domestic customers after at least 30, 60 and 90 days of inactivity."""
    return cohorts.count_reactivations(
        DOMESTIC_CLEANING.purchases(_read_retail_lines(spark, data_dir))
    )


def customer_order_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order and cancellation metrics per customer from the raw lines of the observation period."""
    observation = DateRange.named("observation", get_session_settings(spark))
    return customers.compute_order_behaviour(
        _read_retail_lines(spark, data_dir).filter(observation.holds)
    )


def rolling_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month_ends: Sequence[datetime.date] = (),
) -> DataFrame:
    """Write a rolling 12-month RFM snapshot for every month, or backfill only ``month_ends``."""
    run = Run(spark, data_dir, output_dir)
    snapshots_df = customers.rolling_rfm(
        PAID_CLEANING.purchases(run.read("retail_lines"))
    )
    return customers.write_snapshots(
        snapshots_df, run.path("retail/rolling_rfm"), month_ends
    )


def product_topic_affinity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster products into topics by description and publish each customer's share of spend per topic."""
    return Run(spark, data_dir, output_dir).produce(
        topics.affinities, topics.topics_report
    )
