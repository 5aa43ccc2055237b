"""Time-ordered reports: rolling windows and first events per customer.

A customer can hold a large share of all rows, so no report here puts one
customer's whole history into a single window partition.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardrisk.functions import epoch_seconds, money, parse_transaction_time, pct
from cardrisk.functions import round_half_even as rnd
from cardrisk.operators import measures as M
from cardrisk.operators.running import last_day_totals
from cardrisk.operators.sql_parts import pct as _pct
from cardrisk.operators.sql_parts import r as _r
from cardrisk.operators.sql_parts import with_staged as _with_staged

def customer_velocity_24h(stg: DataFrame) -> DataFrame:
    """For each transaction, the customer's number of transactions and money
    spent in the 24 hours up to it (rows at the same time included).

    Totals are worked out per customer and second, and then joined to the rows.
    """
    rows = stg.filter(F.col("customer_id").isNotNull() & F.col("transaction_time").isNotNull()).select(
        "transaction_id", "customer_id", "transaction_time", "amount", "is_fraud",
        epoch_seconds(F.col("transaction_time")).alias("_s"),
    )
    seconds = rows.groupBy("customer_id", "_s").agg(M.n_rows().alias("_n"), F.coalesce(F.sum(money("amount")), F.lit(0)).alias("_amt"))
    totals = last_day_totals(seconds, ["customer_id"], "_s", ["_n", "_amt"])
    return rows.join(totals, ["customer_id", "_s"]).select(
        "transaction_id", "customer_id", "transaction_time", "amount", "is_fraud",
        F.col("_n").cast("long").alias("txn_count_24h"), rnd(F.col("_amt").cast("double"), 2).alias("amount_sum_24h"),
    )


def daily_fraud_rolling_7d(stg: DataFrame) -> DataFrame:
    """National daily counts with a trailing seven-calendar-day fraud rate.

    The window runs over one row per date, a number fixed by the calendar.
    """
    daily = stg.filter(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        M.n_rows().alias("n"), M.n_where(M.is_fraud()).alias("f")
    )
    day_no = F.datediff(F.col("transaction_date"), F.lit("1970-01-01").cast("date"))
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "transaction_date",
        F.col("n").alias("total_transactions"),
        F.col("f").alias("fraud_transactions"),
        F.sum("n").over(w).cast("long").alias("rolling_transactions"),
        F.sum("f").over(w).cast("long").alias("rolling_fraud"),
        rnd(pct(F.sum("f").over(w), F.sum("n").over(w)), 4).alias("rolling_fraud_rate"),
    )


def customer_first_fraud(stg: DataFrame) -> DataFrame:
    """For each defrauded customer: first transaction, first fraud, how many
    transactions came strictly before the first fraud, and fraud count.

    Two aggregations joined on the customer key: adaptive execution splits a
    hot customer's partition of the row side instead of sending it to one task.
    """
    keys = ["customer_id", "customer_full_name"]
    timed = stg.filter(F.col("transaction_time").isNotNull())
    firsts = timed.groupBy(*keys).agg(
        F.min("transaction_time").alias("first_transaction_time"),
        F.min(F.when(M.is_fraud(), F.col("transaction_time"))).alias("first_fraud_time"),
        M.n_where(M.is_fraud()).alias("fraud_transactions"),
    ).filter(F.col("fraud_transactions") > 0)
    probe = firsts.select(*[F.col(k).alias(f"_f_{k}") for k in keys], "first_fraud_time")
    cond = None
    for k in keys:
        c = timed[k].eqNullSafe(probe[f"_f_{k}"])
        cond = c if cond is None else cond & c
    before = (
        timed.join(probe, cond, "inner")
        .filter(F.col("transaction_time") < F.col("first_fraud_time"))
        .groupBy(*[f"_f_{k}" for k in keys])
        .agg(F.count(F.lit(1)).alias("transactions_before"))
    )
    cond2 = None
    for k in keys:
        c = firsts[k].eqNullSafe(before[f"_f_{k}"])
        cond2 = c if cond2 is None else cond2 & c
    out = firsts.join(before, cond2, "left")
    return out.select(
        *keys, "first_transaction_time", "first_fraud_time",
        F.coalesce(F.col("transactions_before"), F.lit(0)).cast("long").alias("transactions_before"),
        F.col("fraud_transactions").cast("long").alias("fraud_transactions"),
    )


# DuckDB statements stating each report, used as independent checks.

CUSTOMER_VELOCITY_24H_SQL = _with_staged("""
, s AS (SELECT * FROM staged WHERE customer_id IS NOT NULL AND transaction_time IS NOT NULL)
SELECT a.transaction_id, a.customer_id, a.transaction_time, a.amount, a.is_fraud,
       CAST(count(*) AS BIGINT) AS txn_count_24h,
       """ + _r("coalesce(CAST(sum(CAST(b.amount AS DECIMAL(18,6))) AS DOUBLE), 0.0)", 2) + """ AS amount_sum_24h
FROM (SELECT *, row_number() OVER () AS rid FROM s) a
JOIN s b ON a.customer_id = b.customer_id
        AND b.transaction_time BETWEEN a.transaction_time - INTERVAL 24 HOUR AND a.transaction_time
GROUP BY a.rid, a.transaction_id, a.customer_id, a.transaction_time, a.amount, a.is_fraud""")

DAILY_FRAUD_ROLLING_7D_SQL = _with_staged("""
, d AS (SELECT transaction_date, count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS f
        FROM staged WHERE transaction_date IS NOT NULL GROUP BY transaction_date),
w AS (SELECT a.transaction_date, a.n, a.f, sum(b.n) AS rn, sum(b.f) AS rf
      FROM d a JOIN d b ON b.transaction_date BETWEEN a.transaction_date - 6 AND a.transaction_date
      GROUP BY a.transaction_date, a.n, a.f)
SELECT transaction_date, CAST(n AS BIGINT) AS total_transactions, CAST(f AS BIGINT) AS fraud_transactions,
       CAST(rn AS BIGINT) AS rolling_transactions, CAST(rf AS BIGINT) AS rolling_fraud,
       """ + _r(_pct("rf", "rn"), 4) + """ AS rolling_fraud_rate
FROM w""")

CUSTOMER_FIRST_FRAUD_SQL = _with_staged("""
, s AS (SELECT * FROM staged WHERE transaction_time IS NOT NULL),
c AS (SELECT customer_id, customer_full_name, min(transaction_time) AS t0,
             min(transaction_time) FILTER (WHERE is_fraud = 1) AS tf,
             count(*) FILTER (WHERE is_fraud = 1) AS nf
      FROM s GROUP BY customer_id, customer_full_name HAVING count(*) FILTER (WHERE is_fraud = 1) > 0)
SELECT c.customer_id, c.customer_full_name, c.t0 AS first_transaction_time, c.tf AS first_fraud_time,
       CAST((SELECT count(*) FROM s WHERE s.customer_id IS NOT DISTINCT FROM c.customer_id
              AND s.customer_full_name IS NOT DISTINCT FROM c.customer_full_name
              AND s.transaction_time < c.tf) AS BIGINT) AS transactions_before,
       CAST(c.nf AS BIGINT) AS fraud_transactions
FROM c""")


def merchant_category_drift(feed: DataFrame, least_records: int = 10, least_drift: Fraction = Fraction(1, 2)) -> DataFrame:
    """Months in which a merchant sells in other categories than in all its earlier months, a sign that
    its name passed to another business.

    ``drift`` is 0 for the same mix of categories and 1 for none in common. Both sides need
    ``least_records`` records. Counts are summed per merchant, month and category first.
    """
    month = F.trunc(parse_transaction_time("transaction_time"), "month").alias("month_start")
    records = feed.select("merch", month, F.lower(F.trim("cat_id")).alias("category")).dropna()
    counts = records.groupBy("merch", "month_start", "category").agg(F.count(F.lit(1)).alias("n"))
    so_far = Window.partitionBy("merch", "category").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("total", F.sum("n").over(so_far))
    # Totals only grow, so the largest one seen before a month is that of its most frequent earlier category.
    months = counts.groupBy("merch", "month_start").agg(
        F.sum("n").alias("transactions"), F.min(F.struct(-F.col("n"), "category")).alias("top"),
        F.min(F.struct(-F.col("total"), "category")).alias("top_so_far"))
    before = Window.partitionBy("merch").orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)
    months = months.select(
        "merch", "month_start", "transactions", F.sum("transactions").over(before).alias("earlier_transactions"),
        F.col("top.category").alias("top_category"), F.min("top_so_far").over(before)["category"].alias("earlier_top_category"))
    months = months.filter((F.col("transactions") >= least_records) & (F.col("earlier_transactions") >= least_records))

    def times(a, b):
        return a.cast("decimal(18,0)") * b.cast("decimal(18,0)")

    # Shares are compared as whole numbers, over the common denominator transactions * earlier_transactions.
    common = F.least(times(F.col("n"), F.col("earlier_transactions")), times(F.col("total") - F.col("n"), F.col("transactions")))
    keys = months.columns
    found = months.join(counts, ["merch", "month_start"]).groupBy(*keys).agg(F.sum(common).alias("common"))
    whole = times(F.col("transactions"), F.col("earlier_transactions"))
    drifted = (whole - F.col("common")) * least_drift.denominator >= whole * least_drift.numerator
    return found.filter(drifted).withColumn("drift", (whole - F.col("common")).cast("double") / whole.cast("double")).select(
        "merch", "month_start", "transactions", "earlier_transactions", "drift", "top_category", "earlier_top_category")
