"""Reports for fraud investigators: episodes, people behind customer names, where cards
were stolen, and how well the merchant flag predicts fraud.

A customer or merchant can hold a large share of all rows. So rows are summed up per
customer or merchant and stretch of the calendar first; windows and joins see at most one
row per stretch.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from cardrisk.config import DEFAULT_PARAMS, RiskParams
from cardrisk.functions import epoch_seconds, pct, ratio, risk_level
from cardrisk.operators import measures as M
from cardrisk.operators.flags import suspicious_flag
from cardrisk.operators.sql_parts import with_staged as _with_staged

HOUR = 3_600


def _timed_customers(stg: DataFrame) -> DataFrame:
    return stg.filter(F.col("customer_full_name").isNotNull() & F.col("transaction_time").isNotNull())


def customer_fraud_episodes(stg: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Each customer's frauds in episodes: a fraud at most ``gap_hours`` after the one before belongs to
    the same episode. With every episode come its legitimate transactions, which may be test purchases.

    Frauds within one stretch of ``gap_hours`` belong together, and every stretch from an episode's
    start to its end holds a fraud. So the first and last fraud of each stretch settle the episodes,
    and rows find theirs by customer and stretch.
    """
    gap = gap_hours * HOUR
    second = epoch_seconds(F.col("transaction_time"))
    rows = _timed_customers(stg).filter(F.col("is_fraud").isin(0, 1)).select(
        "customer_id", "transaction_time", "amount", "merchant_name", "is_fraud", F.floor(second / gap).alias("stretch"))
    stretches = rows.filter(M.is_fraud()).groupBy("customer_id", "stretch").agg(
        F.min("transaction_time").alias("first"), F.max("transaction_time").alias("last"))
    in_order = Window.partitionBy("customer_id").orderBy("stretch")
    idle = epoch_seconds(F.col("first")) - epoch_seconds(F.lag("last").over(in_order))
    stretches = stretches.withColumn("_new", F.when(F.coalesce(idle > gap, F.lit(True)), F.col("first")))
    stretches = stretches.withColumn("episode_start", F.last("_new", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    stretches = stretches.withColumn("episode_end", F.max("last").over(Window.partitionBy("customer_id", "episode_start")))
    inside = M.is_legit() & F.col("transaction_time").between(F.col("episode_start"), F.col("episode_end"))
    found = rows.join(stretches.select("customer_id", "stretch", "episode_start", "episode_end"), ["customer_id", "stretch"])
    return found.groupBy("customer_id", "episode_start", "episode_end").agg(
        M.n_where(M.is_fraud()).alias("fraud_transactions"), M.amount_sum(M.is_fraud()).alias("fraud_amount"),
        M.distinct("merchant_name", M.is_fraud()).alias("fraud_merchants"), M.n_where(inside).alias("legit_transactions"))


CUSTOMER_FRAUD_EPISODES_SQL = _with_staged("""
, s AS (SELECT * FROM staged WHERE customer_full_name IS NOT NULL AND transaction_time IS NOT NULL),
f AS (SELECT *, lag(transaction_time) OVER (PARTITION BY customer_id ORDER BY transaction_time) AS before FROM s WHERE is_fraud = 1),
g AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR transaction_time > before + INTERVAL 24 HOUR)
             OVER (PARTITION BY customer_id ORDER BY transaction_time) AS episode FROM f),
e AS (SELECT customer_id, min(transaction_time) AS episode_start, max(transaction_time) AS episode_end, count(*) AS fraud_transactions,
             coalesce(CAST(sum(CAST(amount AS DECIMAL(18,6))) AS DOUBLE), 0.0) AS fraud_amount, count(DISTINCT merchant_name) AS fraud_merchants
      FROM g GROUP BY customer_id, episode)
SELECT *, (SELECT count(*) FROM s WHERE s.customer_id = e.customer_id AND is_fraud = 0
           AND transaction_time BETWEEN episode_start AND episode_end) AS legit_transactions FROM e""")


def suspicious_merchant_backtest(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """How much fraud the merchants had in each month that were suspicious by all earlier months, and the others.

    Every merchant's earlier totals come from its own months, so months without sales need no rows.
    """
    merchant = Window.partitionBy("merchant_name").orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    months = stg.filter(F.col("transaction_date").isNotNull()).groupBy(
        "merchant_name", F.trunc("transaction_date", "month").alias("month_start")).agg(M.n_rows().alias("n"), M.n_where(M.is_fraud()).alias("f"))
    months = months.select("*", F.coalesce(F.sum("n").over(merchant), F.lit(0)).alias("n_before"), F.coalesce(F.sum("f").over(merchant), F.lit(0)).alias("f_before"))
    # One row per month of the calendar.
    every = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    whole = months.groupBy("month_start").agg(F.sum("n").alias("n_all"), F.sum("f").alias("month_frauds"))
    whole = whole.select("month_start", "month_frauds", ratio(F.sum("month_frauds").over(every), F.sum("n_all").over(every)).alias("fraction"))
    flag = suspicious_flag(F.col("n_before"), F.col("f_before"), F.col("fraction"), params)
    return months.join(F.broadcast(whole), "month_start").groupBy("month_start", flag.alias("was_suspicious")).agg(
        M.n_rows().alias("merchants"), F.sum("n").alias("total_transactions"), F.sum("f").alias("fraud_transactions"),
        pct(F.sum("f"), F.sum("n")).alias("fraud_rate"), pct(F.sum("f"), F.first("month_frauds")).alias("fraud_share_pct"))


SUSPICIOUS_MERCHANT_BACKTEST_SQL = _with_staged("""
, s AS (SELECT coalesce(merchant_name, chr(1)) AS m, is_fraud = 1 AS f, CAST(date_trunc('month', transaction_date) AS DATE) AS month_start
        FROM staged WHERE transaction_date IS NOT NULL),
months AS (SELECT DISTINCT month_start FROM s),
past AS (SELECT months.month_start, m, count(*) AS n, count(*) FILTER (WHERE f) AS f FROM months JOIN s ON s.month_start < months.month_start GROUP BY ALL),
flags AS (SELECT month_start, m, f >= 5 AND CAST(f AS DOUBLE) / n > 2 * (sum(f) OVER w / CAST(sum(n) OVER w AS DOUBLE)) AS flag FROM past WINDOW w AS (PARTITION BY month_start))
SELECT month_start, CAST(coalesce(flag, false) AS INTEGER) AS was_suspicious, count(DISTINCT m) AS merchants, count(*) AS total_transactions,
       count(*) FILTER (WHERE f) AS fraud_transactions, 100.0 * count(*) FILTER (WHERE f) / count(*) AS fraud_rate,
       100.0 * count(*) FILTER (WHERE f) / nullif(sum(count(*) FILTER (WHERE f)) OVER (PARTITION BY month_start), 0) AS fraud_share_pct
FROM s LEFT JOIN flags USING (month_start, m) GROUP BY 1, 2""")


@F.pandas_udf(T.StringType())
def plain_name(name: pd.Series) -> pd.Series:
    """A name in lower case, composed Unicode and without edge spaces, so that its spellings agree."""
    return name.map(lambda x: None if x is None else unicodedata.normalize("NFC", unicodedata.normalize("NFC", x).lower()).strip(" "))


def resolved_customer_profiles(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Risk per person: spellings of one name are joined, and namesakes with other homes kept apart.

    Rows are summed up per exact spelling and home first, so each spelling is normalised once.
    """
    home = ["customer_lat", "customer_lon"]
    spelled = stg.dropna(subset=["first_name", "last_name", *home]).groupBy("first_name", "last_name", *home).agg(
        M.n_rows().alias("n"), M.n_where(M.is_fraud()).alias("f"), M.exact_amount_sum().alias("amount"))
    people = spelled.select(plain_name("first_name").alias("first_name"), plain_name("last_name").alias("last_name"), *home, "n", "f", "amount")
    return people.groupBy("first_name", "last_name", *home).agg(
        M.n_rows().alias("spellings"), F.sum("n").alias("total_transactions"), F.sum("f").alias("fraud_transactions"),
        F.coalesce(F.sum("amount").cast("double"), F.lit(0.0)).alias("total_amount"),
        risk_level(ratio(F.sum("f"), F.sum("n")), params.high_risk, params.medium_risk).alias("risk_level"))


RESOLVED_CUSTOMER_PROFILES_SQL = _with_staged("""
SELECT trim(nfc_normalize(lower(nfc_normalize(first_name))), ' ') AS first_name, trim(nfc_normalize(lower(nfc_normalize(last_name))), ' ') AS last_name,
       customer_lat, customer_lon, count(DISTINCT (staged.first_name, staged.last_name)) AS spellings, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_fraud = 1) AS fraud_transactions, coalesce(CAST(sum(CAST(amount AS DECIMAL(18,6))) AS DOUBLE), 0.0) AS total_amount,
       CASE WHEN count(*) FILTER (WHERE is_fraud = 1) >= 0.1 * count(*) THEN 'HIGH'
            WHEN count(*) FILTER (WHERE is_fraud = 1) >= 0.05 * count(*) THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM staged WHERE staged.first_name IS NOT NULL AND staged.last_name IS NOT NULL AND customer_lat IS NOT NULL AND customer_lon IS NOT NULL
GROUP BY 1, 2, 3, 4""")


def common_purchase_points(stg: DataFrame, days_before: int = 30) -> DataFrame:
    """Merchants and how many of their customers were defrauded for the first time within ``days_before`` after a visit.

    A high ``lift`` over the average merchant points to where card data was stolen. Visits are legitimate purchases
    before a customer's first fraud. Per customer, merchant and day the first and last visit are enough.
    """
    rows = _timed_customers(stg)
    first_fraud = rows.filter(M.is_fraud()).groupBy("customer_id").agg(F.min("transaction_time").alias("fraud"))
    visits = rows.filter(M.is_legit() & F.col("merchant_name").isNotNull()).groupBy("customer_id", "merchant_name", "transaction_date").agg(
        F.min("transaction_time").alias("first"), F.max("transaction_time").alias("last"))
    visits = visits.join(first_fraud, "customer_id", "left").filter(F.col("fraud").isNull() | (F.col("first") < F.col("fraud")))
    soon = F.col("last") >= F.col("fraud") - F.expr(f"INTERVAL {int(days_before)} DAYS")
    pairs = visits.groupBy("merchant_name", "customer_id").agg(F.max(F.coalesce(soon, F.lit(False)).cast("int")).alias("hit"))
    merchants = pairs.groupBy("merchant_name").agg(M.n_rows().alias("customers"), F.sum("hit").alias("defrauded_customers"))
    overall = merchants.agg(ratio(F.sum("defrauded_customers"), F.sum("customers")).alias("_overall"))
    share = ratio(F.col("defrauded_customers"), F.col("customers"))
    return merchants.crossJoin(F.broadcast(overall)).select(
        "merchant_name", "customers", "defrauded_customers", share.alias("defrauded_share"), ratio(share, F.col("_overall")).alias("lift"))


COMMON_PURCHASE_POINTS_SQL = _with_staged("""
, s AS (SELECT * FROM staged WHERE customer_full_name IS NOT NULL AND transaction_time IS NOT NULL),
f AS (SELECT customer_id, min(transaction_time) AS fraud FROM s WHERE is_fraud = 1 GROUP BY 1),
m AS (SELECT merchant_name, count(DISTINCT customer_id) AS customers,
             count(DISTINCT customer_id) FILTER (WHERE transaction_time >= fraud - INTERVAL 720 HOUR) AS defrauded_customers
      FROM s LEFT JOIN f USING (customer_id)
      WHERE merchant_name IS NOT NULL AND is_fraud = 0 AND (fraud IS NULL OR transaction_time < fraud) GROUP BY 1)
SELECT *, defrauded_customers / CAST(customers AS DOUBLE) AS defrauded_share,
       (defrauded_customers / CAST(customers AS DOUBLE)) / nullif((SELECT sum(defrauded_customers) / CAST(sum(customers) AS DOUBLE) FROM m), 0) AS lift FROM m""")
