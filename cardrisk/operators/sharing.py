"""Transactions for outside analysts, with personal traits only where enough customers share them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import parse_transaction_time
from cardrisk.operators.staging import PARSED_TIME_SQL
from cardrisk.session import ensure_checkpoint_dir

#: From the most to the least telling; each round hides the last one left.
TRAITS = ["gender", "us_state", "jobs"]


def shareable_transactions(raw: DataFrame, least_customers: int = 10) -> DataFrame:
    """Release rows whose gender, state and job at least ``least_customers`` customers share; of the rest, those that do so without
    the job, then without the state, then without any trait. What remains is withheld if it has fewer customers than that.

    The rounds look at distinct customers and traits only; the rows are read once more at the end.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    # Structs compare nulls as equal.
    left = raw.select(F.struct(*TRAITS).alias("traits"), F.struct("name_1", "name_2").alias("customer")).distinct().checkpoint()
    released = []
    for shown in range(len(TRAITS), -1, -1):
        group = F.struct(F.lit(0).alias("all"), *[F.col(f"traits.{t}") for t in TRAITS[:shown]]).alias("group")
        grouped = left.select(group, "traits", "customer")
        enough = grouped.distinct().groupBy("group").agg(F.count_distinct("customer").alias("n")).filter(F.col("n") >= least_customers).select("group")
        released.append(grouped.join(enough, "group", "left_semi").select("traits").distinct().withColumn("_shown", F.lit(shown)))
        left = grouped.join(enough, "group", "left_anti").select("traits", "customer").checkpoint()
    known = reduce(DataFrame.union, released).checkpoint()
    rows = raw.withColumn("traits", F.struct(*TRAITS)).join(known, "traits")
    return rows.select(parse_transaction_time("transaction_time").cast("date").alias("transaction_date"), "merch", "cat_id", "amount",
                       *[F.when(F.col("_shown") > i, F.col(t)).alias(t) for i, t in enumerate(TRAITS)], "target")


SHAREABLE_TRANSACTIONS_SQL = f"""
WITH a AS (SELECT *, (name_1, name_2) AS who FROM card_transactions),
b AS (SELECT *, count(DISTINCT who) OVER (PARTITION BY gender, us_state, jobs) >= 10 AS r1 FROM a),
c AS (SELECT *, NOT r1 AND count(DISTINCT CASE WHEN NOT r1 THEN who END) OVER (PARTITION BY gender, us_state) >= 10 AS r2 FROM b),
d AS (SELECT *, NOT r1 AND NOT r2 AND count(DISTINCT CASE WHEN NOT r1 AND NOT r2 THEN who END) OVER (PARTITION BY gender) >= 10 AS r3 FROM c),
e AS (SELECT *, NOT r1 AND NOT r2 AND NOT r3 AND count(DISTINCT CASE WHEN NOT r1 AND NOT r2 AND NOT r3 THEN who END) OVER () >= 10 AS r4 FROM d)
SELECT CAST(({PARSED_TIME_SQL}) AS DATE) AS transaction_date, merch, cat_id, amount, CASE WHEN r1 OR r2 OR r3 THEN gender END AS gender,
       CASE WHEN r1 OR r2 THEN us_state END AS us_state, CASE WHEN r1 THEN jobs END AS jobs, target FROM e WHERE r1 OR r2 OR r3 OR r4"""
