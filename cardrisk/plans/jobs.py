"""One job per report, each taking ``(spark, data_dir)``.

``data_dir`` holds the source tables as Parquet: ``card_transactions``
(raw transactions), ``export_lines`` (export files still to load), ``card_feed`` (live records) and
``us_states`` (the state dimension). Jobs that write tables put them in a
fresh folder under the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.operators import feed, graph, investigations, marts, models, quality, reports, sharing, sketches, timelines
from cardrisk.operators.staging import stage_transactions
from cardrisk.plans import incremental, loads, merchant_watch, refresh
from cardrisk.plans.reports import ORDERS, publish_reports
from cardrisk.schema import RAW_SCHEMA
from cardrisk.session import new_run_root
from cardrisk.sources.dates import read_dates, with_transaction_date, write_dates
from cardrisk.sources.tables import (
    publish_snapshot,
    raw_table,
    read_raw_transactions,
    read_states,
    is_folder,
)
from cardrisk.streaming import jobs as streams

RAW = "card_transactions"
LINES = "export_lines"
STATES = "us_states"


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_transactions(spark, _path(data_dir, RAW))


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_transactions(raw(spark, data_dir))


def states(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_states(spark, _path(data_dir, STATES))


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, LINES))


def _published(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return spark.read.parquet(publish_snapshot(df, new_run_root(spark), name))


# Staging and the six marts: each writes its table in full and returns it.

def staging_transactions(spark, data_dir):
    return _published(spark, staged(spark, data_dir), "staging_transactions")


def daily_state_metrics(spark, data_dir):
    return _published(spark, marts.daily_state_metrics(staged(spark, data_dir)), "daily_state_metrics")


def fraud_by_category(spark, data_dir):
    return _published(spark, marts.fraud_by_category(staged(spark, data_dir)), "fraud_by_category")


def fraud_by_state(spark, data_dir):
    return _published(spark, marts.fraud_by_state(staged(spark, data_dir)), "fraud_by_state")


def customer_risk_profile(spark, data_dir):
    return _published(spark, marts.customer_risk_profile(staged(spark, data_dir)), "customer_risk_profile")


def hourly_fraud_pattern(spark, data_dir):
    return _published(spark, marts.hourly_fraud_pattern(staged(spark, data_dir)), "hourly_fraud_pattern")


def merchant_analytics(spark, data_dir):
    return _published(spark, marts.merchant_analytics(staged(spark, data_dir)), "merchant_analytics")


def load_state_dimension(spark, data_dir):
    return _published(spark, states(spark, data_dir), "state_dimension")


def full_refresh(spark, data_dir):
    written = refresh.full_refresh(spark, raw(spark, data_dir), new_run_root(spark))
    return refresh.row_counts(spark, written)


def load_transaction_exports(spark, data_dir):
    report = loads.load_exports(export_lines(spark, data_dir), new_run_root(spark), base_paths=[_path(data_dir, RAW)])
    return loads.loaded_rows(spark, report)


def export_load_audit(spark, data_dir):
    return loads.load_audit(export_lines(spark, data_dir), [_path(data_dir, RAW)], new_run_root(spark))


def date_partitioned_transactions(spark, data_dir):
    root = new_run_root(spark)
    write_dates(with_transaction_date(raw(spark, data_dir)), root, "transactions_by_date")
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    return read_dates(spark, root, "transactions_by_date", columns)


def merchant_risk_changes_after_load(spark, data_dir):
    return merchant_watch.risk_changes_after_load(raw(spark, data_dir), export_lines(spark, data_dir), new_run_root(spark))


def shareable_transactions(spark, data_dir):
    return _published(spark, sharing.shareable_transactions(raw(spark, data_dir)), "shareable_transactions")


def publish_mart_reports(spark, data_dir):
    stg = staged(spark, data_dir)
    return publish_reports({name: getattr(marts, name)(stg) for name in ORDERS}, new_run_root(spark))


# Reports over staging.

def global_fraud_baseline(spark, data_dir):
    return reports.global_fraud_baseline(staged(spark, data_dir))


def monthly_fraud_trend(spark, data_dir):
    return reports.monthly_fraud_trend(staged(spark, data_dir))


def state_monthly_fraud(spark, data_dir):
    return reports.state_monthly_fraud(staged(spark, data_dir))


def fraud_by_amount_bucket(spark, data_dir):
    return reports.fraud_by_amount_bucket(staged(spark, data_dir))


def weekday_fraud_summary(spark, data_dir):
    return reports.weekday_fraud_summary(staged(spark, data_dir))


def category_hour_fraud(spark, data_dir):
    return reports.category_hour_fraud(staged(spark, data_dir))


def category_state_fraud(spark, data_dir):
    return reports.category_state_fraud(staged(spark, data_dir))


def gender_fraud_by_category(spark, data_dir):
    return reports.gender_fraud_by_category(staged(spark, data_dir))


def hour_fraud_summary(spark, data_dir):
    return reports.hour_fraud_summary(staged(spark, data_dir))


def merchant_daily_turnover(spark, data_dir):
    return reports.merchant_daily_turnover(staged(spark, data_dir))


def customer_category_mix(spark, data_dir):
    return reports.customer_category_mix(staged(spark, data_dir))


def new_customers_per_month(spark, data_dir):
    return reports.new_customers_per_month(staged(spark, data_dir))


def fraud_by_region(spark, data_dir):
    return reports.fraud_by_region(staged(spark, data_dir), states(spark, data_dir))


def unmatched_state_codes(spark, data_dir):
    return reports.unmatched_state_codes(raw(spark, data_dir), states(spark, data_dir))


def top_merchants_per_state(spark, data_dir):
    return reports.top_merchants_per_state(staged(spark, data_dir))


def top_fraud_loss_customers(spark, data_dir):
    return reports.top_fraud_loss_customers(staged(spark, data_dir))


def merchant_turnover_pareto(spark, data_dir):
    return reports.merchant_turnover_pareto(staged(spark, data_dir))


def merchant_category_sets(spark, data_dir):
    return reports.merchant_category_sets(staged(spark, data_dir))


def suspicious_merchant_transactions(spark, data_dir):
    return reports.suspicious_merchant_transactions(staged(spark, data_dir))


def high_risk_period_by_category(spark, data_dir):
    return reports.high_risk_period_by_category(staged(spark, data_dir))


def merchant_risk_tier_summary(spark, data_dir):
    return reports.merchant_risk_tier_summary(staged(spark, data_dir))


def customer_risk_tier_by_state(spark, data_dir):
    return reports.customer_risk_tier_by_state(staged(spark, data_dir))


def merchant_category_drift(spark, data_dir):
    return timelines.merchant_category_drift(card_feed(spark, data_dir))


def customer_velocity_24h(spark, data_dir):
    return timelines.customer_velocity_24h(staged(spark, data_dir))


def daily_fraud_rolling_7d(spark, data_dir):
    return timelines.daily_fraud_rolling_7d(staged(spark, data_dir))


def customer_first_fraud(spark, data_dir):
    return timelines.customer_first_fraud(staged(spark, data_dir))


# Investigations.

def customer_fraud_episodes(spark, data_dir):
    return investigations.customer_fraud_episodes(staged(spark, data_dir))


def suspicious_merchant_backtest(spark, data_dir):
    return investigations.suspicious_merchant_backtest(staged(spark, data_dir))


def resolved_customer_profiles(spark, data_dir):
    return investigations.resolved_customer_profiles(staged(spark, data_dir))


def common_purchase_points(spark, data_dir):
    return investigations.common_purchase_points(staged(spark, data_dir))


# The live feed.

def card_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, "card_feed"))


def customer_velocity_alerts(spark, data_dir):
    return feed.customer_velocity_alerts(card_feed(spark, data_dir))


def point_in_time_features(spark, data_dir):
    return feed.point_in_time_features(card_feed(spark, data_dir))


def deduplicated_feed(spark, data_dir):
    """Write the feed without copies, and return which record every record repeats."""
    records, root = card_feed(spark, data_dir), new_run_root(spark)
    copies = spark.read.parquet(publish_snapshot(feed.repeated_records(records), root, "repeated_records"))
    kept = copies.filter("record_id = kept_record_id").select("record_id")
    publish_snapshot(records.join(kept, "record_id", "left_semi"), root, "clean_feed")
    return copies


# Sketches and graph.

def approx_daily_state_percentiles(spark, data_dir):
    return sketches.approx_daily_state_percentiles(staged(spark, data_dir))


def approx_distinct_customers_by_state_day(spark, data_dir):
    return sketches.approx_distinct_customers_by_state_day(staged(spark, data_dir))


def approx_merchant_median_check(spark, data_dir):
    return sketches.approx_merchant_median_check(staged(spark, data_dir))


def heavy_hitter_merchants(spark, data_dir):
    return sketches.heavy_hitter_merchants(raw(spark, data_dir))


def fraud_ring_components(spark, data_dir):
    return graph.fraud_ring_components(staged(spark, data_dir))


# Data quality.

def duplicate_transaction_ids(spark, data_dir):
    return quality.duplicate_transaction_ids(staged(spark, data_dir))


def unknown_gender_values(spark, data_dir):
    return quality.unknown_gender_values(raw(spark, data_dir))


def raw_null_counts(spark, data_dir):
    return quality.raw_null_counts(raw(spark, data_dir))


def repeated_raw_rows(spark, data_dir):
    return quality.repeated_raw_rows(raw(spark, data_dir))


def unparseable_transaction_times(spark, data_dir):
    return quality.unparseable_transaction_times(raw(spark, data_dir))


def namesake_customers(spark, data_dir):
    return quality.namesake_customers(staged(spark, data_dir))


def prefixed_merchant_pairs(spark, data_dir):
    return quality.prefixed_merchant_pairs(staged(spark, data_dir))


def staging_range_violations(spark, data_dir):
    return quality.staging_range_violations(staged(spark, data_dir))


def negative_amount_rows(spark, data_dir):
    return quality.negative_amount_rows(staged(spark, data_dir))


def invalid_hour_rows(spark, data_dir):
    return quality.invalid_hour_rows(staged(spark, data_dir))


def category_fraud_rate_bounds(spark, data_dir):
    return quality.category_fraud_rate_bounds(marts.fraud_by_category(staged(spark, data_dir)))


def state_fraud_count_consistency(spark, data_dir):
    return quality.state_fraud_count_consistency(marts.fraud_by_state(staged(spark, data_dir)))


def customer_risk_level_consistency(spark, data_dir):
    return quality.customer_risk_level_consistency(marts.customer_risk_profile(staged(spark, data_dir)))


def raw_source_checks(spark, data_dir):
    return quality.raw_source_checks(raw(spark, data_dir))


def staging_checks(spark, data_dir):
    return quality.staging_checks(staged(spark, data_dir))


def staging_check_violations(spark, data_dir):
    return quality.staging_check_violations(staged(spark, data_dir))


def state_dimension_checks(spark, data_dir):
    return quality.state_dimension_checks(states(spark, data_dir))


def _refreshed(spark, data_dir) -> tuple[dict[str, DataFrame], DataFrame]:
    written = refresh.full_refresh(spark, raw(spark, data_dir), new_run_root(spark))
    tables = {name: spark.read.parquet(path) for name, path in written.items()}
    return tables, tables.pop("staging_transactions")


def mart_checks(spark, data_dir):
    tables, _ = _refreshed(spark, data_dir)
    return quality.mart_checks(tables)


def quality_report(spark, data_dir):
    tables, stg = _refreshed(spark, data_dir)
    return quality.quality_report(raw(spark, data_dir), stg, tables, states(spark, data_dir))


def end_to_end_refresh_from_exports(spark, data_dir):
    root = new_run_root(spark)
    loads.load_exports(export_lines(spark, data_dir), root)
    raw_all = raw_table(spark, [_path(data_dir, RAW)], root, loads.RAW_TABLE)
    written = refresh.full_refresh(spark, raw_all, root)
    tables = {name: spark.read.parquet(path) for name, path in written.items()}
    stg = tables.pop("staging_transactions")
    report = quality.quality_report(raw_all, stg, tables, states(spark, data_dir))
    return _published(spark, report, "quality_report")


# Incremental merges.

def incremental_daily_state_merge(spark, data_dir):
    merged = incremental.merge_daily_state(spark, raw(spark, data_dir), export_lines(spark, data_dir),
                                           new_run_root(spark))
    return merged.select(
        "transaction_date", "state", "total_transactions", "fraud_transactions", "fraud_rate", "total_amount",
        "median_amount", "p95_amount", "unique_customers",
    )


def incremental_customer_profile_merge(spark, data_dir):
    merged = incremental.merge_customer_profiles(spark, raw(spark, data_dir), export_lines(spark, data_dir),
                                                 new_run_root(spark))
    return merged.select(
        "customer_id", "customer_full_name", "state", "risk_level", "total_transactions", "fraud_transactions",
        "fraud_rate_pct", "total_amount", "first_transaction_date", "last_transaction_date", "days_active",
    )


# Streaming.

def _stream_of(spark: SparkSession, data_dir: str, table: str) -> streams.StreamSource:
    """A table as a stream of files: its part files, or the one file that holds it."""
    path = _path(data_dir, table)
    return streams.StreamSource(path, pattern="*.parquet") if is_folder(spark, path) else streams.StreamSource(
        data_dir, pattern=f"{table}.parquet")


def streaming_staging(spark, data_dir):
    return streams.stream_staging(spark, _stream_of(spark, data_dir, RAW), new_run_root(spark))


def streaming_daily_state_counts(spark, data_dir):
    return streams.stream_daily_state_counts(spark, _stream_of(spark, data_dir, RAW), new_run_root(spark))


def streaming_hourly_fraud_counts(spark, data_dir):
    return streams.stream_hourly_fraud_counts(spark, _stream_of(spark, data_dir, RAW), new_run_root(spark))


def streaming_suspicious_merchants(spark, data_dir):
    return streams.stream_suspicious_merchants(spark, _stream_of(spark, data_dir, RAW), new_run_root(spark))


def streaming_windowed_counts_with_lateness(spark, data_dir):
    return streams.stream_hourly_counts_with_lateness(spark, _stream_of(spark, data_dir, RAW), new_run_root(spark))


def streaming_export_load(spark, data_dir):
    source = _stream_of(spark, data_dir, LINES)
    rows = streams.stream_export_load(spark, source, new_run_root(spark))
    return rows.select(
        "file_name", "line_number", "transaction_time", "merch", "amount", "name_1", "name_2", "us_state",
        F.col("target"),
    )


# Models.

def fraud_classifier_scores(spark, data_dir):
    return models.fraud_classifier_scores(staged(spark, data_dir))


def customer_spend_segments(spark, data_dir):
    return models.customer_spend_segments(staged(spark, data_dir))


def customer_anomaly_scores(spark, data_dir):
    return models.customer_anomaly_scores(staged(spark, data_dir))
