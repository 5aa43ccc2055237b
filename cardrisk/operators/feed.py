"""Reports over the live feed of transaction records, which arrive late, repeated and out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardrisk.functions import epoch_seconds, money, parse_transaction_time, ratio
from cardrisk.operators.investigations import plain_name
from cardrisk.operators.running import DAY, earlier_totals, last_day_totals
from cardrisk.operators.staging import PARSED_TIME_SQL

CUSTOMER = ["name_1", "name_2"]


def customer_velocity_alerts(feed: DataFrame, count_factor: int = 3, amount_factor: int = 10) -> DataFrame:
    """Records whose customer made far more transactions, or spent far more, in the 24 hours up to them than on a typical day before.

    The typical day is the mean over the days with records that ended before those 24 hours. The order of arrival does not matter.
    An alert depends on customer and second only, so it is settled there, and then joined to the few records it concerns.
    """
    records = feed.withColumn("transaction_time", parse_transaction_time("transaction_time")).dropna(subset=[*CUSTOMER, "transaction_time"])
    records = records.select("record_id", *CUSTOMER, "transaction_time", "amount", epoch_seconds(F.col("transaction_time")).alias("_s"))
    seconds = records.groupBy(*CUSTOMER, "_s").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(money("amount")), F.lit(0)).alias("spent"))
    past = Window.partitionBy(*CUSTOMER).orderBy("_day").rangeBetween(Window.unboundedPreceding, -2)
    days = seconds.groupBy(*CUSTOMER, F.floor(F.col("_s") / DAY).alias("_day")).agg(F.sum("n").alias("n"), F.sum("spent").alias("spent"))
    days = days.select(*CUSTOMER, "_day", F.count(F.lit(1)).over(past).alias("past_days"), F.sum("n").over(past).alias("past_n"),
                       F.sum("spent").over(past).cast("decimal(28,6)").alias("past_spent")).filter("past_days > 0")
    now = last_day_totals(seconds, CUSTOMER, "_s", ["n", "spent"]).withColumn("_day", F.floor(F.col("_s") / DAY)).join(days, [*CUSTOMER, "_day"])
    # Products of whole numbers and decimals instead of quotients, so that limits are exact.
    often = F.col("n") * F.col("past_days") > F.col("past_n") * count_factor
    much = (F.col("past_spent") > 0) & (F.col("spent").cast("decimal(28,6)") * F.col("past_days").cast("decimal(9,0)") > F.col("past_spent") * amount_factor)
    alerts = now.select(*CUSTOMER, "_s", F.when(often & much, "both").when(often, "count").when(much, "amount").alias("alert"),
                        F.col("n").alias("count_24h"), F.col("spent").cast("double").alias("amount_24h"),
                        ratio(F.col("past_n"), F.col("past_days")).alias("typical_count"), ratio(F.col("past_spent"), F.col("past_days")).alias("typical_amount"))
    return records.join(alerts.dropna(subset=["alert"]), [*CUSTOMER, "_s"]).select(
        "record_id", *CUSTOMER, "transaction_time", "alert", "count_24h", "amount_24h", "typical_count", "typical_amount")


CUSTOMER_VELOCITY_ALERTS_SQL = f"""
WITH r AS (SELECT record_id, name_1, name_2, CAST(amount AS DECIMAL(18,6)) AS amount, {PARSED_TIME_SQL} AS t FROM card_feed WHERE name_1 IS NOT NULL AND name_2 IS NOT NULL),
x AS (SELECT a.record_id, a.name_1, a.name_2, a.t, count(*) FILTER (WHERE b.t >= a.t - INTERVAL 24 HOUR) AS n,
             coalesce(sum(b.amount) FILTER (WHERE b.t >= a.t - INTERVAL 24 HOUR), 0) AS spent,
             count(*) FILTER (WHERE b.t < CAST(a.t - INTERVAL 24 HOUR AS DATE)) AS hn,
             coalesce(sum(b.amount) FILTER (WHERE b.t < CAST(a.t - INTERVAL 24 HOUR AS DATE)), 0) AS hs,
             count(DISTINCT CAST(b.t AS DATE)) FILTER (WHERE b.t < CAST(a.t - INTERVAL 24 HOUR AS DATE)) AS hd
      FROM r a JOIN r b ON a.name_1 = b.name_1 AND a.name_2 = b.name_2 AND b.t <= a.t GROUP BY ALL)
SELECT record_id, name_1, name_2, CAST(t AS TIMESTAMP) AS transaction_time,
       CASE WHEN n * hd > 3 * hn AND hs > 0 AND spent * hd > 10 * hs THEN 'both' WHEN n * hd > 3 * hn THEN 'count' ELSE 'amount' END AS alert,
       n AS count_24h, CAST(spent AS DOUBLE) AS amount_24h, hn / CAST(hd AS DOUBLE) AS typical_count, CAST(hs AS DOUBLE) / hd AS typical_amount
FROM x WHERE hd > 0 AND (n * hd > 3 * hn OR (hs > 0 AND spent * hd > 10 * hs))"""


def point_in_time_features(feed: DataFrame) -> DataFrame:
    """What was known about each record's customer and merchant when it arrived, from records received earlier only.

    These features train fraud models without later knowledge: records that arrive later never change them."""
    records = feed.select("record_id", *CUSTOMER, "merch", "amount", "target", epoch_seconds(F.col("received_at").cast("timestamp_ntz")).alias("_s"))
    one, fraud = F.lit(1), (F.col("target") == 1).cast("int")
    customer = earlier_totals(records, CUSTOMER, "_s", {"n": one, "f": fraud, "paid": F.col("amount").isNotNull().cast("int"), "spent": money("amount")})
    customer = customer.select(*CUSTOMER, "_s", F.col("n").alias("customer_records"), F.col("f").alias("customer_frauds"),
                               ratio(F.col("spent"), F.col("paid")).alias("customer_avg_amount"), (F.col("_s") - F.col("latest")).cast("double").alias("customer_idle_seconds"))
    visits = earlier_totals(records, [*CUSTOMER, "merch"], "_s", {"customer_merchant_records": one}).drop("latest")
    merchant = earlier_totals(records, ["merch"], "_s", {"merchant_records": one, "merchant_frauds": fraud}).drop("latest")
    found = records.join(customer, [*CUSTOMER, "_s"], "left").join(visits, [*CUSTOMER, "merch", "_s"], "left").join(merchant, ["merch", "_s"], "left")
    return found.select("record_id", "customer_records", "customer_frauds", "customer_avg_amount", "customer_idle_seconds",
                        "customer_merchant_records", "merchant_records", "merchant_frauds", "target")


POINT_IN_TIME_FEATURES_SQL = """
SELECT a.record_id,
       CASE WHEN name_1 || name_2 IS NOT NULL THEN (SELECT count(*) FROM card_feed b WHERE b.name_1 = a.name_1 AND b.name_2 = a.name_2 AND b.received_at < a.received_at) END AS customer_records,
       CASE WHEN name_1 || name_2 IS NOT NULL THEN (SELECT count(*) FROM card_feed b WHERE b.name_1 = a.name_1 AND b.name_2 = a.name_2 AND b.received_at < a.received_at AND target = 1) END AS customer_frauds,
       (SELECT CAST(sum(CAST(amount AS DECIMAL(18,6))) AS DOUBLE) / count(amount) FROM card_feed b WHERE b.name_1 = a.name_1 AND b.name_2 = a.name_2 AND b.received_at < a.received_at) AS customer_avg_amount,
       CAST(date_diff('second', (SELECT max(received_at) FROM card_feed b WHERE b.name_1 = a.name_1 AND b.name_2 = a.name_2 AND b.received_at < a.received_at), received_at) AS DOUBLE) AS customer_idle_seconds,
       CASE WHEN name_1 || name_2 || merch IS NOT NULL THEN (SELECT count(*) FROM card_feed b WHERE b.name_1 = a.name_1 AND b.name_2 = a.name_2 AND b.merch = a.merch AND b.received_at < a.received_at) END AS customer_merchant_records,
       CASE WHEN merch IS NOT NULL THEN (SELECT count(*) FROM card_feed b WHERE b.merch = a.merch AND b.received_at < a.received_at) END AS merchant_records,
       CASE WHEN merch IS NOT NULL THEN (SELECT count(*) FROM card_feed b WHERE b.merch = a.merch AND b.received_at < a.received_at AND target = 1) END AS merchant_frauds, target
FROM card_feed a"""


def repeated_records(feed: DataFrame, amount_step: str = "0.01") -> DataFrame:
    """For every record the one that stays of its purchase, and how many records the purchase has.

    Records are copies if names, merchant and minute agree, whatever their spelling, and amounts form a chain of steps
    up to ``amount_step``. The first one received stays. Records that lack any of these are purchases of their own.
    """
    texts = [plain_name(c).alias(f"_{c}") for c in (*CUSTOMER, "merch")]
    minute = F.date_trunc("minute", parse_transaction_time("transaction_time")).alias("_minute")
    records = feed.select("record_id", "received_at", *texts, minute, money("amount").alias("_amount"))
    same = [f"_{c}" for c in (*CUSTOMER, "merch", "minute")]
    whole = records.dropna(subset=[*same, "_amount"])
    # One row per exact amount, so that a record repeated very often takes no room in the window.
    amounts = whole.groupBy(*same, "_amount").agg(F.min(F.struct("received_at", "record_id")).alias("first"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*same).orderBy("_amount")
    new = F.coalesce(F.col("_amount") - F.lag("_amount").over(order) > F.lit(amount_step).cast("decimal(28,6)"), F.lit(True))
    amounts = amounts.withColumn("_new", new.cast("int")).withColumn("_purchase", F.sum("_new").over(order))
    purchase = Window.partitionBy(*same, "_purchase")
    amounts = amounts.select(*same, "_amount", F.min("first").over(purchase)["record_id"].alias("kept_record_id"), F.sum("n").over(purchase).alias("purchase_records"))
    return records.join(amounts, [*same, "_amount"], "left").select(
        "record_id", F.coalesce("kept_record_id", "record_id").alias("kept_record_id"), F.coalesce("purchase_records", F.lit(1)).cast("long").alias("purchase_records"))


REPEATED_RECORDS_SQL = f"""
WITH r AS (SELECT record_id, received_at, date_trunc('minute', {PARSED_TIME_SQL}) AS m, CAST(amount AS DECIMAL(18,6)) AS a,
                  trim(nfc_normalize(lower(nfc_normalize(name_1))), ' ') AS x, trim(nfc_normalize(lower(nfc_normalize(name_2))), ' ') AS y,
                  trim(nfc_normalize(lower(nfc_normalize(merch))), ' ') AS z FROM card_feed),
s AS (SELECT *, x || y || z IS NULL OR m IS NULL OR a IS NULL OR coalesce(a - lag(a) OVER (PARTITION BY x, y, z, m ORDER BY a, record_id) > 0.01, true) AS new FROM r),
p AS (SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY x, y, z, m ORDER BY a, record_id) AS p FROM s)
SELECT record_id, first_value(record_id) OVER (PARTITION BY x, y, z, m, p ORDER BY received_at, record_id) AS kept_record_id,
       count(*) OVER (PARTITION BY x, y, z, m, p) AS purchase_records FROM p"""
