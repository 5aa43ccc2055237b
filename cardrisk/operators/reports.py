"""Fraud reports over the staging table: trends, breakdowns, top lists and
summaries of the marts.

All are hash aggregations with partial aggregation before the shuffle.
Windows are only used over aggregated rows whose number is fixed by the
domain (dates, categories, states) or inside a partition key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardrisk.config import DEFAULT_PARAMS, RiskParams
from cardrisk.functions import day_name, pct, ratio, risk_level
from cardrisk.functions import round_half_even as rnd
from cardrisk.operators import measures as M
from cardrisk.operators.flags import (
    MERCHANT_KEYS,
    SLOT_KEYS,
    high_risk_slots,
    merchant_flags,
    null_safe_semi_join,
    with_global_fraction,
)
from cardrisk.operators.marts import first_row_pick
from cardrisk.operators.ranking import whole_table_ranks
from cardrisk.operators.sql_parts import count_if as _cnt
from cardrisk.operators.sql_parts import distinct as _nd
from cardrisk.operators.sql_parts import money_mean as _mean
from cardrisk.operators.sql_parts import money_sum as _sum
from cardrisk.operators.sql_parts import pct as _pct
from cardrisk.operators.sql_parts import r as _r
from cardrisk.operators.sql_parts import ratio as _ratio
from cardrisk.operators.sql_parts import with_staged as _with_staged


def _whole():
    """A window over all rows; used only on aggregated rows of fixed number."""
    return Window.partitionBy()


def _fraud_counts(stg: DataFrame, keys: list[str], *extra: Column) -> DataFrame:
    return stg.groupBy(*keys).agg(M.n_rows().alias("n"), M.n_where(M.is_fraud()).alias("f"), *extra)


def _rate() -> Column:
    return rnd(pct(F.col("f"), F.col("n")), 4)


def global_fraud_baseline(stg: DataFrame) -> DataFrame:
    """One row: row count, fraud count, fraud fraction and mean amount of the whole table."""
    return stg.agg(
        M.n_rows().alias("total_transactions"),
        M.n_where(M.is_fraud()).alias("fraud_transactions"),
        ratio(M.n_where(M.is_fraud()), M.n_rows()).alias("fraud_fraction"),
        M.amount_mean().alias("avg_amount"),
    )


def monthly_fraud_trend(stg: DataFrame) -> DataFrame:
    """Fraud volume, rate and money per calendar month."""
    g = _fraud_counts(
        stg, ["transaction_year", "transaction_month"],
        M.amount_sum().alias("s"), M.amount_sum(M.is_fraud()).alias("sf"),
        M.distinct("customer_id").alias("uc"), M.distinct("merchant_name").alias("um"),
    )
    return g.select(
        "transaction_year", "transaction_month",
        F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"),
        _rate().alias("fraud_rate"), rnd("s", 2).alias("total_amount"), rnd("sf", 2).alias("fraud_amount"),
        F.col("uc").alias("unique_customers"), F.col("um").alias("unique_merchants"),
    )


def state_monthly_fraud(stg: DataFrame) -> DataFrame:
    """Fraud volume and rate per state and month."""
    g = _fraud_counts(stg, ["state", "transaction_year", "transaction_month"], M.amount_sum(M.is_fraud()).alias("sf"))
    return g.select(
        "state", "transaction_year", "transaction_month",
        F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"),
        _rate().alias("fraud_rate"), rnd("sf", 2).alias("fraud_amount"),
    )


def fraud_by_amount_bucket(stg: DataFrame) -> DataFrame:
    """Fraud rate and share per amount band."""
    g = _fraud_counts(
        stg, ["amount_bucket"], M.n_where(M.is_legit()).alias("l"),
        M.amount_sum().alias("s"), M.amount_mean().alias("a"),
    )
    return g.select(
        "amount_bucket",
        F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"),
        F.col("l").alias("legit_transactions"), _rate().alias("fraud_rate"),
        rnd(pct(F.col("f"), F.sum("f").over(_whole())), 2).alias("fraud_share"),
        rnd("s", 2).alias("total_amount"), rnd("a", 2).alias("avg_amount"),
    )


def weekday_fraud_summary(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Fraud rate per weekday with lift over the global rate and a high-risk flag."""
    g = with_global_fraction(_fraud_counts(stg, ["day_of_week"]))
    rate = ratio(F.col("f"), F.col("n"))
    return g.select(
        "day_of_week", day_name(F.col("day_of_week")).alias("day_name"),
        F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"),
        _rate().alias("fraud_rate"),
        rnd(F.try_divide(rate, F.col("_G")), 2).alias("fraud_rate_multiplier"),
        F.when(rate > F.col("_G") * F.lit(params.period_lift), 1).otherwise(0).alias("is_high_risk_period"),
    )


def category_hour_fraud(stg: DataFrame) -> DataFrame:
    """Fraud rate per category and hour of day."""
    g = _fraud_counts(stg, ["category", "transaction_hour"], M.amount_sum(M.is_fraud()).alias("sf"))
    return g.select(
        "category", "transaction_hour",
        F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"),
        _rate().alias("fraud_rate"), rnd("sf", 2).alias("fraud_amount"),
    )


def category_state_fraud(stg: DataFrame) -> DataFrame:
    """Fraud rate per category and state, with each state's rank in its category."""
    g = _fraud_counts(stg, ["category", "state"], M.amount_sum(M.is_fraud()).alias("sf"))
    w = Window.partitionBy("category").orderBy(ratio(F.col("f"), F.col("n")).desc(), F.col("state").asc_nulls_last())
    return g.select(
        "category", "state",
        F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"),
        _rate().alias("fraud_rate"), rnd("sf", 2).alias("fraud_amount"),
        F.row_number().over(w).cast("long").alias("state_rank_in_category"),
    )


def gender_fraud_by_category(stg: DataFrame) -> DataFrame:
    """Fraud rate per category and gender value, invalid values kept apart."""
    g = _fraud_counts(stg, ["category", "gender"])
    return g.select(
        "category", "gender",
        F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"), _rate().alias("fraud_rate"),
    )


def hour_fraud_summary(stg: DataFrame) -> DataFrame:
    """Fraud rate and ticket sizes per hour of day."""
    g = _fraud_counts(stg, ["transaction_hour"], M.amount_mean().alias("a"), M.amount_mean(M.is_fraud()).alias("af"))
    return g.select(
        "transaction_hour",
        F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"), _rate().alias("fraud_rate"),
        rnd("a", 2).alias("avg_amount"), rnd("af", 2).alias("avg_fraud_amount"),
    )


def merchant_daily_turnover(stg: DataFrame) -> DataFrame:
    """Daily turnover and fraud per merchant."""
    g = _fraud_counts(
        stg, ["merchant_name", "transaction_date"], M.amount_sum().alias("s"), M.amount_sum(M.is_fraud()).alias("sf")
    )
    return g.select(
        "merchant_name", "transaction_date",
        F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"),
        rnd("s", 2).alias("turnover"), rnd("sf", 2).alias("fraud_amount"),
    )


def customer_category_mix(stg: DataFrame) -> DataFrame:
    """Each customer's volume and spend per category, with the category's
    share of the customer's rows. The share's window runs over at most one
    row per category of a customer."""
    g = _fraud_counts(stg, ["customer_id", "category"], M.amount_sum().alias("s"))
    per_customer = F.sum("n").over(Window.partitionBy("customer_id"))
    return g.select(
        "customer_id", "category",
        F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"),
        rnd("s", 2).alias("amount"), rnd(pct(F.col("n"), per_customer), 2).alias("share_pct"),
    )


def new_customers_per_month(stg: DataFrame) -> DataFrame:
    """Customers by the month of their first transaction, and how many of
    them are ever defrauded."""
    timed = stg.filter(F.col("transaction_time").isNotNull())
    c = timed.groupBy("customer_id", "customer_full_name").agg(
        F.min("transaction_time").alias("first_t"),
        F.max(F.when(M.is_fraud(), 1).otherwise(0)).alias("defrauded"),
    )
    return (
        c.groupBy(F.year("first_t").alias("first_year"), F.month("first_t").alias("first_month"))
        .agg(F.count(F.lit(1)).alias("new_customers"), F.sum("defrauded").cast("long").alias("defrauded_customers"))
    )


def fraud_by_region(stg: DataFrame, states: DataFrame) -> DataFrame:
    """Fraud volume and rate per census region of the customer's state.

    The dimension is joined on exact codes; unmatched rows fall in the NULL
    region. It is broadcast when its measured size allows (the dimension
    does not grow with the data), else shuffled.
    """
    dim = states.select(F.col("state_code").alias("_code"), F.col("region"))
    joined = stg.join(dim, stg["state"] == dim["_code"], "left")
    g = joined.groupBy("region").agg(
        M.n_rows().alias("n"), M.n_where(M.is_fraud()).alias("f"),
        M.amount_sum().alias("s"), M.amount_sum(M.is_fraud()).alias("sf"),
        M.distinct("state").alias("sc"), M.distinct("customer_id").alias("uc"),
    )
    return g.select(
        "region", F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"),
        _rate().alias("fraud_rate"), rnd("s", 2).alias("total_amount"), rnd("sf", 2).alias("fraud_amount"),
        F.col("sc").alias("states_count"), F.col("uc").alias("unique_customers"),
    )


def unmatched_state_codes(raw: DataFrame, states: DataFrame) -> DataFrame:
    """State values of the transactions that the dimension lacks, and
    dimension codes that no transaction uses (exact comparison)."""
    used = raw.filter(F.col("us_state").isNotNull()).groupBy(F.col("us_state").alias("code")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
    codes = states.select(F.col("state_code").alias("code")).filter(F.col("code").isNotNull()).distinct()
    missing_in_dim = used.join(codes, "code", "left_anti").select(
        F.lit("transactions").alias("side"), "code", "row_count"
    )
    unused = codes.join(used.select("code"), "code", "left_anti").select(
        F.lit("dimension").alias("side"), "code", F.lit(0).cast("long").alias("row_count")
    )
    return missing_in_dim.unionByName(unused)


def top_merchants_per_state(stg: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` merchants by turnover in each state."""
    rows = stg.filter(F.col("state").isNotNull() & F.col("merchant_name").isNotNull())
    g = _fraud_counts(rows, ["state", "merchant_name"], M.exact_amount_sum().alias("t"))
    g = g.withColumn("t", F.coalesce(F.col("t"), F.lit(0).cast("decimal(28,6)")))
    w = Window.partitionBy("state").orderBy(F.col("t").desc(), F.col("merchant_name").asc())
    ranked = g.withColumn("turnover_rank", F.row_number().over(w).cast("long")).filter(F.col("turnover_rank") <= top)
    return ranked.select(
        "state", "turnover_rank", "merchant_name", rnd(F.col("t").cast("double"), 2).alias("turnover"),
        F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"),
    )


def top_fraud_loss_customers(stg: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` customers by fraud losses, as a distributed top-k."""
    g = _fraud_counts(stg, ["customer_id", "customer_full_name"], M.exact_amount_sum(M.is_fraud()).alias("loss"))
    g = g.filter(F.col("f") > 0).withColumn("loss", F.coalesce(F.col("loss"), F.lit(0).cast("decimal(28,6)")))
    order = [F.col("loss").desc(), F.col("customer_id").asc_nulls_last(), F.col("customer_full_name").asc_nulls_last()]
    best = g.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("loss_rank"),
        "customer_id", "customer_full_name", F.col("f").alias("fraud_transactions"),
        rnd(F.col("loss").cast("double"), 2).alias("fraud_amount"), F.col("n").alias("total_transactions"),
    )


def merchant_turnover_pareto(stg: DataFrame) -> DataFrame:
    """Merchants ranked by turnover with the cumulative share of all turnover
    they reach; ranks and running totals are worked out over all tasks."""
    rows = stg.filter(F.col("merchant_name").isNotNull())
    g = rows.groupBy("merchant_name").agg(M.exact_amount_sum().alias("t"))
    g = g.withColumn("t", F.coalesce(F.col("t"), F.lit(0).cast("decimal(28,6)")))
    total = g.agg(F.sum("t").cast("double").alias("_total"))
    ranked = whole_table_ranks(
        g, {"turnover_rank": [F.col("t").desc(), F.col("merchant_name").asc()]}, running_sums={"_running": "t"}
    )
    ranked = ranked.crossJoin(F.broadcast(total))
    return ranked.select(
        "turnover_rank", "merchant_name", rnd(F.col("t").cast("double"), 2).alias("turnover"),
        rnd(pct(F.col("_running"), F.col("_total")), 4).alias("cumulative_share_pct"),
    )


def merchant_category_sets(stg: DataFrame) -> DataFrame:
    """Each merchant's sorted set of categories. A set holds at most the
    category domain, so it stays small even for the busiest merchant."""
    g = stg.groupBy("merchant_name").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    return g.select("merchant_name", "categories", F.size("categories").cast("long").alias("category_count"))


def suspicious_merchant_transactions(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Every staged row of a merchant flagged suspicious, for case review."""
    flagged = merchant_flags(stg, params).filter(F.col("is_suspicious") == 1).select(*MERCHANT_KEYS)
    rows = null_safe_semi_join(stg, flagged, MERCHANT_KEYS)
    return rows.select("transaction_id", "transaction_time", "merchant_name", "customer_id", "amount", "is_fraud")


def high_risk_period_by_category(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Per category, volume and fraud inside the high-risk weekday-hour slots."""
    rows = null_safe_semi_join(stg, high_risk_slots(stg, params), SLOT_KEYS)
    g = _fraud_counts(rows, ["category"], M.amount_sum(M.is_fraud()).alias("sf"))
    return g.select(
        "category", F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"),
        _rate().alias("fraud_rate"), rnd("sf", 2).alias("fraud_amount"),
    )


def merchant_risk_tier_summary(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Merchants per risk tier and suspicious flag, with their volumes."""
    m = merchant_flags(stg, params)
    return m.groupBy("risk_level", "is_suspicious").agg(
        F.count(F.lit(1)).alias("merchants"),
        F.sum("n").cast("long").alias("total_transactions"),
        F.sum("f").cast("long").alias("fraud_transactions"),
    )


def customer_risk_tier_by_state(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Customers of each risk tier per state (the profile's picked state)."""
    keys = ["customer_id", "customer_full_name"]
    c = stg.groupBy(F.struct(*keys).alias("_k")).agg(M.n_rows().alias("n"), M.n_where(M.is_fraud()).alias("f"))
    joined = c.join(first_row_pick(stg, keys, keyed=True), "_k", "left")
    tiered = joined.select(
        "state", risk_level(ratio(F.col("f"), F.col("n")), params.high_risk, params.medium_risk).alias("risk_level"),
        "n", "f",
    )
    return tiered.groupBy("state", "risk_level").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("n").cast("long").alias("total_transactions"),
        F.sum("f").cast("long").alias("fraud_transactions"),
    )


# DuckDB statements stating each report, used as independent checks.

_F = "is_fraud = 1"
_RATE = _r(_pct("f", "n"), 4)


def _fraud_rollup_sql(keys: str, extra: str = "", outer: str = "") -> str:
    return _with_staged(f"""
, g AS (SELECT {keys}, count(*) AS n, {_cnt(_F)} AS f{extra} FROM staged GROUP BY {keys})
SELECT {keys}, CAST(n AS BIGINT) AS total_transactions, f AS fraud_transactions, {_RATE} AS fraud_rate{outer}
FROM g""")


GLOBAL_FRAUD_BASELINE_SQL = _with_staged(f"""
SELECT CAST(count(*) AS BIGINT) AS total_transactions, {_cnt(_F)} AS fraud_transactions,
       {_ratio(_cnt(_F), 'count(*)')} AS fraud_fraction, {_mean()} AS avg_amount
FROM staged""")

MONTHLY_FRAUD_TREND_SQL = _fraud_rollup_sql(
    "transaction_year, transaction_month",
    f", {_sum()} AS s, {_sum(_F)} AS sf, {_nd('customer_id')} AS uc, {_nd('merchant_name')} AS um",
    f", {_r('s', 2)} AS total_amount, {_r('sf', 2)} AS fraud_amount, uc AS unique_customers, um AS unique_merchants",
)

STATE_MONTHLY_FRAUD_SQL = _fraud_rollup_sql(
    "state, transaction_year, transaction_month", f", {_sum(_F)} AS sf", f", {_r('sf', 2)} AS fraud_amount"
)

CATEGORY_HOUR_FRAUD_SQL = _fraud_rollup_sql(
    "category, transaction_hour", f", {_sum(_F)} AS sf", f", {_r('sf', 2)} AS fraud_amount"
)

GENDER_FRAUD_BY_CATEGORY_SQL = _fraud_rollup_sql("category, gender")

HOUR_FRAUD_SUMMARY_SQL = _fraud_rollup_sql(
    "transaction_hour", f", {_mean()} AS a, {_mean(_F)} AS af",
    f", {_r('a', 2)} AS avg_amount, {_r('af', 2)} AS avg_fraud_amount",
)

CATEGORY_STATE_FRAUD_SQL = _fraud_rollup_sql(
    "category, state", f", {_sum(_F)} AS sf",
    f", {_r('sf', 2)} AS fraud_amount, CAST(row_number() OVER (PARTITION BY category ORDER BY "
    f"{_ratio('f', 'n')} DESC, state ASC NULLS LAST) AS BIGINT) AS state_rank_in_category",
)

FRAUD_BY_AMOUNT_BUCKET_SQL = _with_staged(f"""
, g AS (SELECT amount_bucket, count(*) AS n, {_cnt(_F)} AS f, {_cnt('is_fraud = 0')} AS l, {_sum()} AS s,
               {_mean()} AS a FROM staged GROUP BY amount_bucket)
SELECT amount_bucket, CAST(n AS BIGINT) AS total_transactions, f AS fraud_transactions, l AS legit_transactions,
       {_RATE} AS fraud_rate, {_r(_pct('f', 'sum(f) OVER ()'), 2)} AS fraud_share, {_r('s', 2)} AS total_amount,
       {_r('a', 2)} AS avg_amount
FROM g""")

WEEKDAY_FRAUD_SUMMARY_SQL = _with_staged(f"""
, g AS (SELECT day_of_week, count(*) AS n, {_cnt(_F)} AS f FROM staged GROUP BY day_of_week),
b AS (SELECT {_ratio('sum(f)', 'sum(n)')} AS gr FROM g)
SELECT day_of_week,
       CASE day_of_week WHEN 1 THEN 'Понедельник' WHEN 2 THEN 'Вторник' WHEN 3 THEN 'Среда'
            WHEN 4 THEN 'Четверг' WHEN 5 THEN 'Пятница' WHEN 6 THEN 'Суббота' WHEN 7 THEN 'Воскресенье'
       END AS day_name,
       CAST(n AS BIGINT) AS total_transactions, f AS fraud_transactions, {_RATE} AS fraud_rate,
       {_r(_ratio(_ratio('f', 'n'), 'gr'), 2)} AS fraud_rate_multiplier,
       CASE WHEN {_ratio('f', 'n')} > gr * 1.5 THEN 1 ELSE 0 END AS is_high_risk_period
FROM g, b""")

MERCHANT_DAILY_TURNOVER_SQL = _with_staged(f"""
SELECT merchant_name, transaction_date, CAST(count(*) AS BIGINT) AS total_transactions,
       {_cnt(_F)} AS fraud_transactions, {_r(_sum(), 2)} AS turnover, {_r(_sum(_F), 2)} AS fraud_amount
FROM staged GROUP BY merchant_name, transaction_date""")

CUSTOMER_CATEGORY_MIX_SQL = _with_staged(f"""
, g AS (SELECT customer_id, category, count(*) AS n, {_cnt(_F)} AS f, {_sum()} AS s
        FROM staged GROUP BY customer_id, category)
SELECT customer_id, category, CAST(n AS BIGINT) AS total_transactions, f AS fraud_transactions,
       {_r('s', 2)} AS amount, {_r(_pct('n', 'sum(n) OVER (PARTITION BY customer_id)'), 2)} AS share_pct
FROM g""")

NEW_CUSTOMERS_PER_MONTH_SQL = _with_staged(f"""
, c AS (SELECT customer_id, customer_full_name, min(transaction_time) AS t0,
               max(CASE WHEN {_F} THEN 1 ELSE 0 END) AS fr
        FROM staged WHERE transaction_time IS NOT NULL GROUP BY customer_id, customer_full_name)
SELECT CAST(year(t0) AS INTEGER) AS first_year, CAST(month(t0) AS INTEGER) AS first_month,
       CAST(count(*) AS BIGINT) AS new_customers, CAST(sum(fr) AS BIGINT) AS defrauded_customers
FROM c GROUP BY 1, 2""")

FRAUD_BY_REGION_SQL = _with_staged(f"""
, j AS (SELECT s.*, d.region FROM staged s LEFT JOIN us_states d ON s.state = d.state_code)
SELECT region, CAST(count(*) AS BIGINT) AS total_transactions, {_cnt(_F)} AS fraud_transactions,
       {_r(_pct(_cnt(_F), 'count(*)'), 4)} AS fraud_rate, {_r(_sum(), 2)} AS total_amount,
       {_r(_sum(_F), 2)} AS fraud_amount, {_nd('state')} AS states_count, {_nd('customer_id')} AS unique_customers
FROM j GROUP BY region""")

UNMATCHED_STATE_CODES_SQL = """
SELECT 'transactions' AS side, us_state AS code, CAST(count(*) AS BIGINT) AS row_count
FROM card_transactions t
WHERE us_state IS NOT NULL AND NOT EXISTS (SELECT 1 FROM us_states d WHERE d.state_code = t.us_state)
GROUP BY us_state
UNION ALL
SELECT DISTINCT 'dimension' AS side, state_code AS code, CAST(0 AS BIGINT) AS row_count
FROM us_states d
WHERE state_code IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM card_transactions t WHERE t.us_state = d.state_code)"""

TOP_MERCHANTS_PER_STATE_SQL = _with_staged(f"""
, g AS (SELECT state, merchant_name, count(*) AS n, {_cnt(_F)} AS f,
               coalesce(sum(CAST(amount AS DECIMAL(18,6))), 0) AS t
        FROM staged WHERE state IS NOT NULL AND merchant_name IS NOT NULL GROUP BY state, merchant_name),
rk AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY t DESC, merchant_name ASC) AS rn FROM g)
SELECT state, CAST(rn AS BIGINT) AS turnover_rank, merchant_name, {_r('CAST(t AS DOUBLE)', 2)} AS turnover,
       CAST(n AS BIGINT) AS total_transactions, f AS fraud_transactions
FROM rk WHERE rn <= 5""")

TOP_FRAUD_LOSS_CUSTOMERS_SQL = _with_staged(f"""
, g AS (SELECT customer_id, customer_full_name, count(*) AS n, {_cnt(_F)} AS f,
               coalesce(sum(CAST(amount AS DECIMAL(18,6))) FILTER (WHERE {_F}), 0) AS loss
        FROM staged GROUP BY customer_id, customer_full_name HAVING count(*) FILTER (WHERE {_F}) > 0),
rk AS (SELECT *, row_number() OVER (ORDER BY loss DESC, customer_id ASC NULLS LAST,
                                    customer_full_name ASC NULLS LAST) AS rn FROM g)
SELECT CAST(rn AS BIGINT) AS loss_rank, customer_id, customer_full_name, f AS fraud_transactions,
       {_r('CAST(loss AS DOUBLE)', 2)} AS fraud_amount, CAST(n AS BIGINT) AS total_transactions
FROM rk WHERE rn <= 100""")

MERCHANT_TURNOVER_PARETO_SQL = _with_staged("""
, g AS (SELECT merchant_name, coalesce(sum(CAST(amount AS DECIMAL(18,6))), 0) AS t
        FROM staged WHERE merchant_name IS NOT NULL GROUP BY merchant_name),
rk AS (SELECT *, row_number() OVER (ORDER BY t DESC, merchant_name ASC) AS rn,
              sum(t) OVER (ORDER BY t DESC, merchant_name ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run,
              sum(t) OVER () AS total FROM g)
SELECT CAST(rn AS BIGINT) AS turnover_rank, merchant_name, """ + _r("CAST(t AS DOUBLE)", 2) + """ AS turnover,
       """ + _r(_pct("CAST(run AS DOUBLE)", "CAST(total AS DOUBLE)"), 4) + """ AS cumulative_share_pct
FROM rk""")

MERCHANT_CATEGORY_SETS_SQL = _with_staged("""
SELECT merchant_name,
       coalesce(list_sort(list(DISTINCT category) FILTER (WHERE category IS NOT NULL)), []) AS categories,
       CAST(len(coalesce(list(DISTINCT category) FILTER (WHERE category IS NOT NULL), [])) AS BIGINT)
         AS category_count
FROM staged GROUP BY merchant_name""")

_MERCHANT_FLAGS_SQL = f"""
, mg AS (SELECT merchant_name, merchant_clean_name, count(*) AS n, {_cnt(_F)} AS f
         FROM staged GROUP BY merchant_name, merchant_clean_name),
mb AS (SELECT {_ratio('sum(f)', 'sum(n)')} AS gr FROM mg),
mf AS (SELECT mg.*, CASE WHEN {_ratio('f', 'n')} > gr * 2 AND f >= 5 THEN 1 ELSE 0 END AS is_suspicious,
              CASE WHEN {_ratio('f', 'n')} >= 0.1 THEN 'HIGH' WHEN {_ratio('f', 'n')} >= 0.05 THEN 'MEDIUM'
                   ELSE 'LOW' END AS risk_level
       FROM mg, mb)"""

SUSPICIOUS_MERCHANT_TRANSACTIONS_SQL = _with_staged(_MERCHANT_FLAGS_SQL + """
SELECT s.transaction_id, s.transaction_time, s.merchant_name, s.customer_id, s.amount, s.is_fraud
FROM staged s JOIN mf ON s.merchant_name IS NOT DISTINCT FROM mf.merchant_name
                     AND s.merchant_clean_name IS NOT DISTINCT FROM mf.merchant_clean_name
WHERE mf.is_suspicious = 1""")

MERCHANT_RISK_TIER_SUMMARY_SQL = _with_staged(_MERCHANT_FLAGS_SQL + """
SELECT risk_level, is_suspicious, CAST(count(*) AS BIGINT) AS merchants, CAST(sum(n) AS BIGINT) AS total_transactions,
       CAST(sum(f) AS BIGINT) AS fraud_transactions
FROM mf GROUP BY risk_level, is_suspicious""")

HIGH_RISK_PERIOD_BY_CATEGORY_SQL = _with_staged(f"""
, sg AS (SELECT day_of_week, transaction_hour, count(*) AS n, {_cnt(_F)} AS f
         FROM staged GROUP BY day_of_week, transaction_hour),
sb AS (SELECT {_ratio('sum(f)', 'sum(n)')} AS gr FROM sg),
hot AS (SELECT day_of_week, transaction_hour FROM sg, sb WHERE {_ratio('f', 'n')} > gr * 1.5),
rows AS (SELECT s.* FROM staged s JOIN hot h ON s.day_of_week IS NOT DISTINCT FROM h.day_of_week
                                          AND s.transaction_hour IS NOT DISTINCT FROM h.transaction_hour)
SELECT category, CAST(count(*) AS BIGINT) AS total_transactions, {_cnt(_F)} AS fraud_transactions,
       {_r(_pct(_cnt(_F), 'count(*)'), 4)} AS fraud_rate, {_r(_sum(_F), 2)} AS fraud_amount
FROM rows GROUP BY category""")

CUSTOMER_RISK_TIER_BY_STATE_SQL = _with_staged(f"""
, c AS (SELECT customer_id, customer_full_name, count(*) AS n, {_cnt(_F)} AS f,
               arg_min_null(state, (transaction_time IS NULL, transaction_time, transaction_id IS NULL,
                                    transaction_id, gender IS NULL, gender, state IS NULL, state)) AS state
        FROM staged GROUP BY customer_id, customer_full_name)
SELECT state, CASE WHEN {_ratio('f', 'n')} >= 0.1 THEN 'HIGH' WHEN {_ratio('f', 'n')} >= 0.05 THEN 'MEDIUM'
                   ELSE 'LOW' END AS risk_level,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(n) AS BIGINT) AS total_transactions,
       CAST(sum(f) AS BIGINT) AS fraud_transactions
FROM c GROUP BY 1, 2""")
