"""Staging: one enriched row per raw transaction.

A narrow, shuffle-free projection: parsed time, surrogate keys, calendar
parts, amount band, flags and customer-to-merchant distance. Nothing is
dropped, merged or trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.config import DEFAULT_PARAMS
from cardrisk.functions import (
    amount_bucket,
    amount_text,
    haversine_km,
    parse_transaction_time,
    surrogate_key,
    weekday_monday_one,
)


def stage_transactions(raw: DataFrame, large_amount: float = DEFAULT_PARAMS.large_amount) -> DataFrame:
    """Enrich raw transactions into the 25 staging columns.

    ``raw`` needs the 13 used raw columns; street, city, post code, population
    and job are never read. ``large_amount`` is the threshold of
    ``is_large_transaction``.
    """
    ts = parse_transaction_time(F.col("transaction_time"))
    amount = F.col("amount").cast("double")
    parsed = raw.select(
        ts.alias("_ts"),
        F.col("merch"),
        F.col("cat_id"),
        amount.alias("_amount"),
        F.col("name_1"),
        F.col("name_2"),
        F.col("gender"),
        F.col("us_state"),
        F.col("lat").cast("double").alias("_lat"),
        F.col("lon").cast("double").alias("_lon"),
        F.col("merchant_lat").cast("double").alias("_mlat"),
        F.col("merchant_lon").cast("double").alias("_mlon"),
        F.col("target").cast("int").alias("_target"),
    )
    return parsed.select(
        surrogate_key(
            F.col("_ts").cast("string"),
            F.col("merch"),
            amount_text(F.col("_amount")),
            F.col("name_1"),
            F.col("name_2"),
        ).alias("transaction_id"),
        F.col("_ts").alias("transaction_time"),
        F.to_date("_ts").alias("transaction_date"),
        F.hour("_ts").alias("transaction_hour"),
        weekday_monday_one(F.to_date("_ts")).alias("day_of_week"),
        F.month("_ts").alias("transaction_month"),
        F.year("_ts").alias("transaction_year"),
        F.col("merch").alias("merchant_name"),
        F.regexp_replace(F.col("merch"), r"^fraud_", "").alias("merchant_clean_name"),
        F.col("cat_id").alias("category"),
        F.col("_amount").alias("amount"),
        amount_bucket(F.col("_amount")).alias("amount_bucket"),
        F.when(F.col("_amount") >= F.lit(large_amount), 1).otherwise(0).alias("is_large_transaction"),
        F.concat(F.col("name_1"), F.lit(" "), F.col("name_2")).alias("customer_full_name"),
        surrogate_key(F.col("name_1"), F.col("name_2")).alias("customer_id"),
        F.col("name_1").alias("first_name"),
        F.col("name_2").alias("last_name"),
        F.col("gender"),
        F.col("us_state").alias("state"),
        F.col("_lat").alias("customer_lat"),
        F.col("_lon").alias("customer_lon"),
        F.col("_mlat").alias("merchant_lat"),
        F.col("_mlon").alias("merchant_lon"),
        haversine_km(F.col("_lat"), F.col("_lon"), F.col("_mlat"), F.col("_mlon")).alias("distance_km"),
        F.col("_target").alias("is_fraud"),
    )


# DuckDB statement stating the staging table, used as an independent check.
PARSED_TIME_SQL = r"""
CASE WHEN regexp_full_match(coalesce(transaction_time, ''), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}(:\d{2})?')
      AND TRY_CAST(substr(transaction_time, 15, 2) AS INTEGER) <= 59
      AND (length(transaction_time) = 16 OR TRY_CAST(substr(transaction_time, 18, 2) AS INTEGER) <= 59)
     THEN try_strptime(transaction_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M'])
END"""

STAGED_TRANSACTIONS_SQL = rf"""
SELECT
  md5(coalesce(strftime(ts, '%Y-%m-%d %H:%M:%S'), '{{m}}') || '-' || coalesce(merch, '{{m}}') || '-'
      || coalesce(regexp_replace(CAST(amount AS VARCHAR), '\.0$', ''), '{{m}}') || '-'
      || coalesce(name_1, '{{m}}') || '-' || coalesce(name_2, '{{m}}')) AS transaction_id,
  CAST(ts AS TIMESTAMP) AS transaction_time,
  CAST(ts AS DATE) AS transaction_date,
  CAST(hour(ts) AS INTEGER) AS transaction_hour,
  CAST(isodow(ts) AS INTEGER) AS day_of_week,
  CAST(month(ts) AS INTEGER) AS transaction_month,
  CAST(year(ts) AS INTEGER) AS transaction_year,
  merch AS merchant_name,
  regexp_replace(merch, '^fraud_', '') AS merchant_clean_name,
  cat_id AS category,
  CAST(amount AS DOUBLE) AS amount,
  CASE WHEN amount IS NULL THEN NULL WHEN amount < 10 THEN 'micro' WHEN amount < 50 THEN 'small'
       WHEN amount < 100 THEN 'medium' WHEN amount < 500 THEN 'large' WHEN amount < 1000 THEN 'xlarge'
       ELSE 'xxlarge' END AS amount_bucket,
  CASE WHEN amount >= 500 THEN 1 ELSE 0 END AS is_large_transaction,
  name_1 || ' ' || name_2 AS customer_full_name,
  md5(coalesce(name_1, '{{m}}') || '-' || coalesce(name_2, '{{m}}')) AS customer_id,
  name_1 AS first_name,
  name_2 AS last_name,
  gender,
  us_state AS state,
  CAST(lat AS DOUBLE) AS customer_lat,
  CAST(lon AS DOUBLE) AS customer_lon,
  CAST(merchant_lat AS DOUBLE) AS merchant_lat,
  CAST(merchant_lon AS DOUBLE) AS merchant_lon,
  6371 * 2 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance_km,
  CAST(target AS INTEGER) AS is_fraud
FROM (
  SELECT *,
    pow(sin(radians(merchant_lat - lat) / 2), 2)
      + cos(radians(lat)) * cos(radians(merchant_lat)) * pow(sin(radians(merchant_lon - lon) / 2), 2) AS h,
    {PARSED_TIME_SQL} AS ts
  FROM card_transactions
) src""".replace("{m}", "_dbt_utils_surrogate_key_null_")
