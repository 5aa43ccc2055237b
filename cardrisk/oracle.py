"""DuckDB SQL that states what each query returns, for queries where plain
SQL can: the test suite runs it next to the Spark jobs. Every statement
reads the source tables as views named card_transactions, export_lines,
card_feed and us_states. The statements live beside the code of their queries; this
module only gathers them by query name."""

from cardrisk.operators import feed, investigations, marts, quality, reports, sharing, staging, timelines


def _over(sql: str, select: str, where: str | None = None) -> str:
    return f"SELECT {select} FROM ({sql}) q" + (f" WHERE {where}" if where else "")


_STREAM_STAGING = ", ".join([
    "transaction_id", "transaction_time", "transaction_date", "transaction_hour", "day_of_week", "merchant_name",
    "category", "amount", "amount_bucket", "is_large_transaction", "customer_id", "state", "distance_km", "is_fraud",
])

_FULL_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM ({sql}) q) AS BIGINT) AS row_count"
    for name, sql in [
        ("staging_transactions", staging.STAGED_TRANSACTIONS_SQL),
        ("daily_state_metrics", marts.DAILY_STATE_METRICS_SQL),
        ("fraud_by_category", marts.FRAUD_BY_CATEGORY_SQL),
        ("fraud_by_state", marts.FRAUD_BY_STATE_SQL),
        ("customer_risk_profile", marts.CUSTOMER_RISK_PROFILE_SQL),
        ("hourly_fraud_pattern", marts.HOURLY_FRAUD_PATTERN_SQL),
        ("merchant_analytics", marts.MERCHANT_ANALYTICS_SQL),
    ]
)

ORACLE_SQL: dict[str, str] = {
    "staging_transactions": staging.STAGED_TRANSACTIONS_SQL,
    "daily_state_metrics": marts.DAILY_STATE_METRICS_SQL,
    "fraud_by_category": marts.FRAUD_BY_CATEGORY_SQL,
    "fraud_by_state": marts.FRAUD_BY_STATE_SQL,
    "customer_risk_profile": marts.CUSTOMER_RISK_PROFILE_SQL,
    "hourly_fraud_pattern": marts.HOURLY_FRAUD_PATTERN_SQL,
    "merchant_analytics": marts.MERCHANT_ANALYTICS_SQL,
    "full_refresh": _FULL_REFRESH_SQL,
    "load_state_dimension": "SELECT state_code, state_name, region FROM us_states",
    "global_fraud_baseline": reports.GLOBAL_FRAUD_BASELINE_SQL,
    "monthly_fraud_trend": reports.MONTHLY_FRAUD_TREND_SQL,
    "state_monthly_fraud": reports.STATE_MONTHLY_FRAUD_SQL,
    "fraud_by_amount_bucket": reports.FRAUD_BY_AMOUNT_BUCKET_SQL,
    "weekday_fraud_summary": reports.WEEKDAY_FRAUD_SUMMARY_SQL,
    "category_hour_fraud": reports.CATEGORY_HOUR_FRAUD_SQL,
    "category_state_fraud": reports.CATEGORY_STATE_FRAUD_SQL,
    "gender_fraud_by_category": reports.GENDER_FRAUD_BY_CATEGORY_SQL,
    "hour_fraud_summary": reports.HOUR_FRAUD_SUMMARY_SQL,
    "merchant_daily_turnover": reports.MERCHANT_DAILY_TURNOVER_SQL,
    "customer_category_mix": reports.CUSTOMER_CATEGORY_MIX_SQL,
    "new_customers_per_month": reports.NEW_CUSTOMERS_PER_MONTH_SQL,
    "fraud_by_region": reports.FRAUD_BY_REGION_SQL,
    "unmatched_state_codes": reports.UNMATCHED_STATE_CODES_SQL,
    "top_merchants_per_state": reports.TOP_MERCHANTS_PER_STATE_SQL,
    "top_fraud_loss_customers": reports.TOP_FRAUD_LOSS_CUSTOMERS_SQL,
    "merchant_turnover_pareto": reports.MERCHANT_TURNOVER_PARETO_SQL,
    "merchant_category_sets": reports.MERCHANT_CATEGORY_SETS_SQL,
    "suspicious_merchant_transactions": reports.SUSPICIOUS_MERCHANT_TRANSACTIONS_SQL,
    "high_risk_period_by_category": reports.HIGH_RISK_PERIOD_BY_CATEGORY_SQL,
    "merchant_risk_tier_summary": reports.MERCHANT_RISK_TIER_SUMMARY_SQL,
    "customer_risk_tier_by_state": reports.CUSTOMER_RISK_TIER_BY_STATE_SQL,
    "customer_velocity_24h": timelines.CUSTOMER_VELOCITY_24H_SQL,
    "daily_fraud_rolling_7d": timelines.DAILY_FRAUD_ROLLING_7D_SQL,
    "customer_first_fraud": timelines.CUSTOMER_FIRST_FRAUD_SQL,
    "duplicate_transaction_ids": quality.DUPLICATE_TRANSACTION_IDS_SQL,
    "unknown_gender_values": quality.UNKNOWN_GENDER_VALUES_SQL,
    "raw_null_counts": quality.RAW_NULL_COUNTS_SQL,
    "repeated_raw_rows": quality.REPEATED_RAW_ROWS_SQL,
    "unparseable_transaction_times": quality.UNPARSEABLE_TRANSACTION_TIMES_SQL,
    "namesake_customers": quality.NAMESAKE_CUSTOMERS_SQL,
    "prefixed_merchant_pairs": quality.PREFIXED_MERCHANT_PAIRS_SQL,
    "staging_range_violations": quality.STAGING_RANGE_VIOLATIONS_SQL,
    "negative_amount_rows": quality.NEGATIVE_AMOUNT_ROWS_SQL,
    "invalid_hour_rows": quality.INVALID_HOUR_ROWS_SQL,
    "category_fraud_rate_bounds": _over(
        marts.FRAUD_BY_CATEGORY_SQL, "category, fraud_rate", "fraud_rate < 0 OR fraud_rate > 100"),
    "state_fraud_count_consistency": _over(
        marts.FRAUD_BY_STATE_SQL,
        "state, total_transactions, fraud_transactions", "fraud_transactions > total_transactions"),
    "customer_risk_level_consistency": _over(
        marts.CUSTOMER_RISK_PROFILE_SQL,
        "customer_id, customer_full_name, risk_level, fraud_rate_pct",
        "(fraud_rate_pct >= 10 AND risk_level IS DISTINCT FROM 'HIGH') OR "
        "(fraud_rate_pct >= 5 AND fraud_rate_pct < 10 AND risk_level IS DISTINCT FROM 'MEDIUM') OR "
        "(fraud_rate_pct < 5 AND risk_level IS DISTINCT FROM 'LOW')"),
    "raw_source_checks": quality.RAW_SOURCE_CHECKS_SQL,
    "staging_checks": quality.STAGING_CHECKS_SQL,
    "state_dimension_checks": quality.STATE_DIMENSION_CHECKS_SQL,
    "streaming_staging": _over(staging.STAGED_TRANSACTIONS_SQL, _STREAM_STAGING),
    "streaming_daily_state_counts": _over(
        marts.DAILY_STATE_METRICS_SQL,
        "transaction_date, state, total_transactions, fraud_transactions, large_transactions, total_amount, "
        "fraud_amount"),
    "streaming_hourly_fraud_counts": _over(
        marts.HOURLY_FRAUD_PATTERN_SQL,
        "day_of_week, transaction_hour, total_transactions, fraud_transactions, fraud_rate"),
    "streaming_suspicious_merchants": _over(
        marts.MERCHANT_ANALYTICS_SQL,
        "merchant_name, merchant_clean_name, total_transactions, fraud_transactions", "is_suspicious = 1"),
    "customer_fraud_episodes": investigations.CUSTOMER_FRAUD_EPISODES_SQL,
    "suspicious_merchant_backtest": investigations.SUSPICIOUS_MERCHANT_BACKTEST_SQL,
    "resolved_customer_profiles": investigations.RESOLVED_CUSTOMER_PROFILES_SQL,
    "common_purchase_points": investigations.COMMON_PURCHASE_POINTS_SQL,
    "staging_check_violations": quality.STAGING_CHECK_VIOLATIONS_SQL,
    "customer_velocity_alerts": feed.CUSTOMER_VELOCITY_ALERTS_SQL,
    "point_in_time_features": feed.POINT_IN_TIME_FEATURES_SQL,
    "deduplicated_feed": feed.REPEATED_RECORDS_SQL,
    "shareable_transactions": sharing.SHAREABLE_TRANSACTIONS_SQL,
    "date_partitioned_transactions": f"SELECT *, CAST(({staging.PARSED_TIME_SQL}) AS DATE) AS transaction_date FROM card_transactions",
}
