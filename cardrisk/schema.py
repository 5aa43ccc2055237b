"""Schemas of the raw transaction table, the staging table and the state dimension."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 raw columns, in the order of the raw table.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("transaction_time", T.StringType()),
        T.StructField("merch", T.StringType()),
        T.StructField("cat_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("name_1", T.StringType()),
        T.StructField("name_2", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("one_city", T.StringType()),
        T.StructField("us_state", T.StringType()),
        T.StructField("post_code", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("population_city", T.LongType()),
        T.StructField("jobs", T.StringType()),
        T.StructField("merchant_lat", T.DoubleType()),
        T.StructField("merchant_lon", T.DoubleType()),
        T.StructField("target", T.IntegerType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Raw columns that staging never reads; inputs may leave them out.
UNUSED_RAW_COLUMNS = ["street", "one_city", "post_code", "population_city", "jobs"]

STATES_SCHEMA = T.StructType(
    [
        T.StructField("state_code", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

STAGING_COLUMNS = [
    "transaction_id",
    "transaction_time",
    "transaction_date",
    "transaction_hour",
    "day_of_week",
    "transaction_month",
    "transaction_year",
    "merchant_name",
    "merchant_clean_name",
    "category",
    "amount",
    "amount_bucket",
    "is_large_transaction",
    "customer_full_name",
    "customer_id",
    "first_name",
    "last_name",
    "gender",
    "state",
    "customer_lat",
    "customer_lon",
    "merchant_lat",
    "merchant_lon",
    "distance_km",
    "is_fraud",
]

AMOUNT_BUCKETS = ["micro", "small", "medium", "large", "xlarge", "xxlarge"]
RISK_LEVELS = ["HIGH", "MEDIUM", "LOW"]
REGIONS = ["Northeast", "South", "Midwest", "West"]
