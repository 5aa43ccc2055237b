"""Data-quality checks and profiling queries.

A check is declared once (not-null, accepted values, range, unique key) and
compiled into Spark work: all row-level checks of a table are fused into one
aggregation, so a table is scanned once however many checks it has; key
checks each add one grouped aggregation. A check passes when its failure
count is 0.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import parse_transaction_time
from cardrisk.operators.flags import null_safe_semi_join
from cardrisk.operators.sql_parts import with_staged as _with_staged
from cardrisk.operators.staging import PARSED_TIME_SQL
from cardrisk.schema import AMOUNT_BUCKETS, RAW_COLUMNS, REGIONS, RISK_LEVELS
from cardrisk.session import rows_with_keys

CHECK_SCHEMA = "check_name string, failures bigint, status string"


@dataclass(frozen=True)
class Check:
    """One declared check.

    kind: ``not_null``, ``accepted_values`` (``values``), ``range`` (``low``
    and/or ``high``, inclusive) or ``unique`` (``columns``, one or more).
    NULL values pass accepted-values and range checks; unique checks ignore
    keys with a NULL part when the key is one column.
    """

    kind: str
    column: str
    values: tuple = ()
    low: float | None = None
    high: float | None = None
    columns: tuple = field(default_factory=tuple)
    name: str | None = None

    @property
    def check_name(self) -> str:
        if self.name:
            return self.name
        prefix = {"not_null": "not_null", "accepted_values": "accepted_values", "range": "range", "unique": "unique"}
        return f"{prefix[self.kind]}_{self.column}"


def not_null(col: str) -> Check:
    return Check("not_null", col)


def accepted(col: str, values) -> Check:
    return Check("accepted_values", col, values=tuple(values))


def between(col: str, low=None, high=None) -> Check:
    return Check("range", col, low=low, high=high)


def unique(*cols: str, name: str | None = None) -> Check:
    return Check("unique", cols[0] if len(cols) == 1 else "_".join(cols), columns=tuple(cols), name=name)


def _broken(check: Check) -> Column:
    """Whether a row breaks a check of single rows."""
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(*check.values)
    if check.kind == "range":
        bad = F.lit(False)
        if check.low is not None:
            bad = bad | (c < F.lit(check.low))
        if check.high is not None:
            bad = bad | (c > F.lit(check.high))
        return c.isNotNull() & bad
    raise ValueError(check.kind)


def _repeated_keys(df: DataFrame, check: Check) -> DataFrame:
    cols = list(check.columns)
    keyed = df.filter(F.col(cols[0]).isNotNull()) if len(cols) == 1 else df
    return keyed.groupBy(*cols).count().filter(F.col("count") > 1)


def _rows_of_repeated_hashes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows whose hash of ``columns`` occurs more than once: all rows that are equal in them, and rare collisions.

    Only the hashes are shuffled, not the rows."""
    hashed = df.withColumn("_h", F.xxhash64(*columns))
    repeated = hashed.groupBy("_h").count().filter(F.col("count") > 1)
    return rows_with_keys(hashed, repeated, "_h").select(*df.columns)


def _unique_failures(df: DataFrame, check: Check) -> DataFrame:
    """Number of distinct keys that occur more than once. Long keys are not shuffled, but for the few whose hash repeats."""
    columns = list(check.columns)
    return _repeated_keys(_rows_of_repeated_hashes(df.select(*columns), columns), check).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.check_name).alias("check_name"), "failures"
    )


def run_checks(df: DataFrame, checks: list[Check]) -> DataFrame:
    """Failure count and status of each check: (check_name, failures, status)."""
    spark = df.sparkSession
    row_checks = [c for c in checks if c.kind != "unique"]
    parts = []
    if row_checks:
        agg = df.agg(*[F.count_if(_broken(c)).alias(f"c{i}") for i, c in enumerate(row_checks)])
        stacked = agg.select(
            F.explode(
                F.array(*[
                    F.struct(F.lit(c.check_name).alias("check_name"), F.col(f"c{i}").alias("failures"))
                    for i, c in enumerate(row_checks)
                ])
            ).alias("r")
        ).select("r.check_name", "r.failures")
        parts.append(stacked)
    for c in checks:
        if c.kind == "unique":
            parts.append(_unique_failures(df, c))
    if not parts:
        return spark.createDataFrame([], CHECK_SCHEMA)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "check_name", F.col("failures").cast("long").alias("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
    )


def violations(df: DataFrame, checks: list[Check]) -> DataFrame:
    """The rows that break each check: ``check_name``, then the row as it is, once per check that it breaks.

    All checks of single rows share one scan. Of a unique check, every row comes whose key occurs more than once.
    """
    out = None
    row_checks = [c for c in checks if c.kind != "unique"]
    if row_checks:
        names = F.array_compact(F.array(*[F.when(_broken(c), F.lit(c.check_name)) for c in row_checks]))
        out = df.select(F.explode(names).alias("check_name"), "*")
    for check in checks:
        if check.kind == "unique":
            keyed = df.dropna(subset=list(check.columns)) if len(check.columns) == 1 else df
            rows = _rows_of_repeated_hashes(keyed, list(check.columns)).checkpoint()
            rows = null_safe_semi_join(rows, _repeated_keys(rows, check), list(check.columns))
            rows = rows.select(F.lit(check.check_name).alias("check_name"), "*")
            out = rows if out is None else out.unionByName(rows)
    return df.select(F.lit("").alias("check_name"), "*").limit(0) if out is None else out


# Declared checks of each table.

RAW_CHECKS = [
    not_null("transaction_time"), not_null("merch"), not_null("cat_id"), not_null("amount"),
    not_null("us_state"), not_null("target"),
    accepted("gender", ["M", "F"]), accepted("target", [0, 1]),
]

STATE_CHECKS = [
    not_null("state_code"), not_null("state_name"), not_null("region"),
    unique("state_code"), accepted("region", REGIONS),
]

_STAGING_OPTIONAL = {"transaction_month", "transaction_year", "merchant_clean_name", "first_name", "last_name"}
_STAGING_ORDER = [
    "transaction_id", "transaction_time", "transaction_date", "transaction_hour", "day_of_week",
    "transaction_month", "transaction_year", "merchant_name", "merchant_clean_name", "category", "amount",
    "amount_bucket", "is_large_transaction", "customer_full_name", "customer_id", "first_name", "last_name",
    "gender", "state", "customer_lat", "customer_lon", "merchant_lat", "merchant_lon", "distance_km", "is_fraud",
]

STAGING_CHECKS = (
    [not_null(c) for c in _STAGING_ORDER if c not in _STAGING_OPTIONAL]
    + [unique("transaction_id")]
    + [
        accepted("amount_bucket", AMOUNT_BUCKETS), accepted("gender", ["M", "F"]),
        accepted("is_large_transaction", [0, 1]), accepted("is_fraud", [0, 1]),
        between("transaction_hour", 0, 23), between("day_of_week", 1, 7),
        between("amount", 0, None), between("distance_km", 0, None),
    ]
)

MART_CHECKS = {
    "daily_state_metrics": [
        not_null("transaction_date"), not_null("state"), not_null("total_transactions"),
        between("total_transactions", 1, None), between("fraud_rate", 0, 100),
        unique("transaction_date", "state", name="unique_combination_transaction_date_state"),
    ],
    "fraud_by_category": [
        not_null("category"), not_null("total_transactions"), not_null("fraud_transactions"),
        not_null("fraud_rate"), unique("category"), between("fraud_rate", 0, 100),
    ],
    "fraud_by_state": [
        not_null("state"), not_null("total_transactions"), not_null("fraud_rate"),
        unique("state"), between("fraud_rate", 0, 100),
    ],
    "customer_risk_profile": [
        not_null("customer_id"), not_null("customer_full_name"), not_null("risk_level"),
        unique("customer_id"), accepted("risk_level", RISK_LEVELS), between("fraud_rate_pct", 0, 100),
    ],
    "hourly_fraud_pattern": [
        not_null("day_of_week"), not_null("day_name"), not_null("transaction_hour"),
        accepted("is_high_risk_period", [0, 1]), between("day_of_week", 1, 7),
        between("transaction_hour", 0, 23), between("fraud_rate", 0, 100),
        unique("day_of_week", "transaction_hour", name="unique_combination_day_of_week_transaction_hour"),
    ],
    "merchant_analytics": [
        not_null("merchant_name"), not_null("total_transactions"), not_null("is_suspicious"),
        not_null("risk_level"), unique("merchant_name"), accepted("is_suspicious", [0, 1]),
        accepted("risk_level", RISK_LEVELS), between("fraud_rate", 0, 100),
    ],
}


def raw_source_checks(raw: DataFrame) -> DataFrame:
    """The raw table's eight declared checks."""
    return run_checks(raw, RAW_CHECKS)


def staging_checks(stg: DataFrame) -> DataFrame:
    """The staging table's 29 declared checks."""
    return run_checks(stg, STAGING_CHECKS)


def staging_check_violations(stg: DataFrame) -> DataFrame:
    """The staged rows that break each declared staging check."""
    return violations(stg, STAGING_CHECKS)


def state_dimension_checks(states: DataFrame) -> DataFrame:
    """The state dimension's five declared checks."""
    return run_checks(states, STATE_CHECKS)


def mart_checks(marts: dict[str, DataFrame]) -> DataFrame:
    """The 39 declared checks of the six marts, with the mart's name."""
    out = None
    for name, checks in MART_CHECKS.items():
        part = run_checks(marts[name], checks).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# Hand-written assertions: each returns its violating rows.

def negative_amount_rows(stg: DataFrame) -> DataFrame:
    """Staged rows with a negative amount."""
    return stg.filter(F.col("amount") < 0).select(
        "transaction_id", "transaction_time", "merchant_name", "category", "amount", "customer_id", "state", "is_fraud"
    )


def invalid_hour_rows(stg: DataFrame) -> DataFrame:
    """Staged rows whose hour lies outside 0 to 23."""
    h = F.col("transaction_hour")
    return stg.filter((h < 0) | (h > 23)).select("transaction_id", "transaction_time", "transaction_hour")


def category_fraud_rate_bounds(category_mart: DataFrame) -> DataFrame:
    """Category mart rows with a fraud rate outside 0 to 100."""
    r = F.col("fraud_rate")
    return category_mart.filter((r < 0) | (r > 100)).select("category", "fraud_rate")


def state_fraud_count_consistency(state_mart: DataFrame) -> DataFrame:
    """State mart rows counting more frauds than transactions."""
    return state_mart.filter(F.col("fraud_transactions") > F.col("total_transactions")).select(
        "state", "total_transactions", "fraud_transactions"
    )


def customer_risk_level_consistency(customer_mart: DataFrame, high_pct: float = 10.0,
                                    medium_pct: float = 5.0) -> DataFrame:
    """Profiles whose tier disagrees with the rounded fraud percentage."""
    p = F.col("fraud_rate_pct")
    lvl = F.col("risk_level")
    bad = (
        ((p >= high_pct) & ~lvl.eqNullSafe("HIGH"))
        | ((p >= medium_pct) & (p < high_pct) & ~lvl.eqNullSafe("MEDIUM"))
        | ((p < medium_pct) & ~lvl.eqNullSafe("LOW"))
    )
    return customer_mart.filter(bad).select("customer_id", "customer_full_name", "risk_level", "fraud_rate_pct")


def staging_range_violations(stg: DataFrame) -> DataFrame:
    """One row per (staged row, broken range rule), in a single scan."""
    rules = [
        ("transaction_hour", (F.col("transaction_hour") < 0) | (F.col("transaction_hour") > 23)),
        ("day_of_week", (F.col("day_of_week") < 1) | (F.col("day_of_week") > 7)),
        ("amount", F.col("amount") < 0),
        ("distance_km", F.col("distance_km") < 0),
    ]
    hits = F.array(*[
        F.when(cond, F.struct(F.lit(name).alias("rule"), F.col(name).cast("double").alias("value")))
        for name, cond in rules
    ])
    any_bad = None
    for _, cond in rules:
        any_bad = cond if any_bad is None else any_bad | cond
    exploded = stg.filter(any_bad).select("transaction_id", F.explode(hits).alias("h"))
    return exploded.filter(F.col("h").isNotNull()).select("transaction_id", "h.rule", "h.value")


# Profiling queries.

def duplicate_transaction_ids(stg: DataFrame) -> DataFrame:
    """Non-NULL transaction ids held by two or more staged rows."""
    return (
        stg.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id").agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def unknown_gender_values(raw: DataFrame) -> DataFrame:
    """Raw gender values other than exactly M or F, with their row counts."""
    g = F.col("gender")
    return raw.filter(g.isNotNull() & ~g.isin("M", "F")).groupBy("gender").agg(F.count(F.lit(1)).alias("row_count"))


def raw_null_counts(raw: DataFrame) -> DataFrame:
    """NULLs per raw column, from one aggregation over the table."""
    agg = raw.agg(F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col(c).isNull()).alias(c) for c in RAW_COLUMNS])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in RAW_COLUMNS])
    return agg.select(F.explode(cells).alias("r"), "_total").select(
        "r.column_name", F.col("r.null_count").cast("long").alias("null_count"),
        F.col("_total").cast("long").alias("total_rows"),
    )


def repeated_raw_rows(raw: DataFrame) -> DataFrame:
    """Raw rows occurring more than once with all 18 columns equal (NULL equals NULL).

    A first pass counts 64-bit row hashes, so only 8 bytes per row cross the
    shuffle; rows whose hash repeats (the copies, plus rare collisions) are
    then grouped exactly on all 18 columns, which settles collisions.
    """
    candidates = _rows_of_repeated_hashes(raw, RAW_COLUMNS)
    return candidates.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def unparseable_transaction_times(raw: DataFrame) -> DataFrame:
    """Non-NULL raw time texts that do not parse, with their row counts."""
    t = F.col("transaction_time")
    bad = raw.filter(t.isNotNull() & parse_transaction_time(t).isNull())
    return bad.groupBy("transaction_time").agg(F.count(F.lit(1)).alias("row_count"))


def namesake_customers(stg: DataFrame) -> DataFrame:
    """Customer keys whose rows disagree on state or gender. The collected
    sets are bounded by the state and gender domains."""
    named = stg.filter(F.col("customer_full_name").isNotNull())
    g = named.groupBy("customer_id").agg(
        F.min("customer_full_name").alias("customer_full_name"),
        F.sort_array(F.collect_set("state")).alias("states"),
        F.sort_array(F.collect_set("gender")).alias("genders"),
        F.count(F.lit(1)).alias("total_transactions"),
    )
    return g.filter((F.size("states") >= 2) | (F.size("genders") >= 2))


def prefixed_merchant_pairs(stg: DataFrame) -> DataFrame:
    """Clean merchant names held by two or more raw names (with and without the prefix)."""
    g = stg.groupBy("merchant_clean_name").agg(
        F.sort_array(F.collect_set("merchant_name")).alias("names"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud") == 1).alias("fraud_transactions"),
    )
    return g.filter(F.size("names") >= 2)


def _count_check(violations: DataFrame, name: str) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(name).alias("check_name"), "failures"
    )


LAYERS = ("raw", "seed", "staging", "marts", "assertions")


def quality_report(raw: DataFrame, stg: DataFrame, marts: dict[str, DataFrame], states: DataFrame,
                   layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """Declared and hand-written checks of the chosen layers (all by default):
    (layer, table_name, check_name, failures, status)."""
    parts = []
    if "raw" in layers:
        parts.append(raw_source_checks(raw).select(
            F.lit("raw").alias("layer"), F.lit("raw_transactions").alias("table_name"), "*"))
    if "seed" in layers:
        parts.append(state_dimension_checks(states).select(
            F.lit("seed").alias("layer"), F.lit("state_dimension").alias("table_name"), "*"))
    if "staging" in layers:
        parts.append(staging_checks(stg).select(
            F.lit("staging").alias("layer"), F.lit("staging_transactions").alias("table_name"), "*"))
    if "marts" in layers:
        parts.append(mart_checks(marts).select(F.lit("marts").alias("layer"), "*"))
    if "assertions" in layers:
        hand_written = [
            ("staging_transactions", _count_check(negative_amount_rows(stg), "no_negative_amounts")),
            ("staging_transactions", _count_check(invalid_hour_rows(stg), "valid_transaction_hours")),
            ("fraud_by_category",
             _count_check(category_fraud_rate_bounds(marts["fraud_by_category"]), "fraud_rate_bounds")),
            ("fraud_by_state",
             _count_check(state_fraud_count_consistency(marts["fraud_by_state"]), "fraud_count_consistency")),
            ("customer_risk_profile",
             _count_check(customer_risk_level_consistency(marts["customer_risk_profile"]), "risk_level_consistency")),
        ]
        for table, df in hand_written:
            parts.append(df.select(
                F.lit("assertions").alias("layer"), F.lit(table).alias("table_name"), "check_name", "failures",
                F.when(F.col("failures") == 0, "pass").otherwise("fail").alias("status"),
            ))
    if not parts:
        raise ValueError(f"no known layer in {layers}; choose from {LAYERS}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements stating each check and profile, used as independent checks.

DUPLICATE_TRANSACTION_IDS_SQL = _with_staged("""
SELECT transaction_id, CAST(count(*) AS BIGINT) AS row_count FROM staged
WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1""")

UNKNOWN_GENDER_VALUES_SQL = """
SELECT gender, CAST(count(*) AS BIGINT) AS row_count FROM card_transactions
WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F') GROUP BY gender"""

RAW_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_count, "
    f"CAST(count(*) AS BIGINT) AS total_rows FROM card_transactions"
    for c in RAW_COLUMNS
)

REPEATED_RAW_ROWS_SQL = (
    f"SELECT {', '.join(RAW_COLUMNS)}, CAST(count(*) AS BIGINT) AS copies FROM card_transactions "
    f"GROUP BY ALL HAVING count(*) > 1"
)

UNPARSEABLE_TRANSACTION_TIMES_SQL = _with_staged("""
, p AS (SELECT c.transaction_time AS raw_time, (""" + PARSED_TIME_SQL + """) AS ts FROM card_transactions c)
SELECT raw_time AS transaction_time, CAST(count(*) AS BIGINT) AS row_count FROM p
WHERE raw_time IS NOT NULL AND ts IS NULL GROUP BY raw_time""")

NAMESAKE_CUSTOMERS_SQL = _with_staged("""
, g AS (SELECT customer_id, min(customer_full_name) AS customer_full_name,
               list_sort(list(DISTINCT state) FILTER (WHERE state IS NOT NULL)) AS states,
               list_sort(list(DISTINCT gender) FILTER (WHERE gender IS NOT NULL)) AS genders,
               CAST(count(*) AS BIGINT) AS total_transactions
        FROM staged WHERE customer_full_name IS NOT NULL GROUP BY customer_id)
SELECT customer_id, customer_full_name, coalesce(states, []) AS states, coalesce(genders, []) AS genders,
       total_transactions
FROM g WHERE len(coalesce(states, [])) >= 2 OR len(coalesce(genders, [])) >= 2""")

PREFIXED_MERCHANT_PAIRS_SQL = _with_staged("""
SELECT merchant_clean_name, list_sort(list(DISTINCT merchant_name) FILTER (WHERE merchant_name IS NOT NULL)) AS names,
       CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count(*) FILTER (WHERE is_fraud = 1) AS BIGINT) AS fraud_transactions
FROM staged GROUP BY merchant_clean_name
HAVING count(DISTINCT merchant_name) >= 2""")

STAGING_RANGE_VIOLATIONS_SQL = _with_staged("""
SELECT transaction_id, 'transaction_hour' AS rule, CAST(transaction_hour AS DOUBLE) AS value FROM staged
WHERE transaction_hour < 0 OR transaction_hour > 23
UNION ALL SELECT transaction_id, 'day_of_week', CAST(day_of_week AS DOUBLE) FROM staged
WHERE day_of_week < 1 OR day_of_week > 7
UNION ALL SELECT transaction_id, 'amount', amount FROM staged WHERE amount < 0
UNION ALL SELECT transaction_id, 'distance_km', distance_km FROM staged WHERE distance_km < 0""")

NEGATIVE_AMOUNT_ROWS_SQL = _with_staged("""
SELECT transaction_id, transaction_time, merchant_name, category, amount, customer_id, state, is_fraud
FROM staged WHERE amount < 0""")

INVALID_HOUR_ROWS_SQL = _with_staged("""
SELECT transaction_id, transaction_time, transaction_hour FROM staged
WHERE transaction_hour < 0 OR transaction_hour > 23""")


def _broken_sql(c: Check) -> str:
    col = f'"{c.column}"'
    if c.kind == "not_null":
        return f"{col} IS NULL"
    if c.kind == "accepted_values":
        return f"{col} NOT IN ({', '.join(repr(v) for v in c.values)})"
    return " OR ".join([f"{col} < {c.low}"] * (c.low is not None) + [f"{col} > {c.high}"] * (c.high is not None))


def _checks_sql(table: str, checks: list[Check]) -> str:
    parts = []
    for c in checks:
        if c.kind == "unique":
            keys = ", ".join(f'"{k}"' for k in c.columns)
            where = f'WHERE "{c.column}" IS NOT NULL ' if len(c.columns) == 1 else ""
            cnt = f"SELECT count(*) FROM (SELECT {keys} FROM {table} {where}GROUP BY {keys} HAVING count(*) > 1)"
        else:
            cnt = f"SELECT count(*) FROM {table} WHERE {_broken_sql(c)}"
        parts.append(
            f"SELECT '{c.check_name}' AS check_name, CAST(({cnt}) AS BIGINT) AS failures, "
            f"CASE WHEN ({cnt}) = 0 THEN 'pass' ELSE 'fail' END AS status"
        )
    return "\nUNION ALL\n".join(parts)


RAW_SOURCE_CHECKS_SQL = _checks_sql("card_transactions", RAW_CHECKS)
STATE_DIMENSION_CHECKS_SQL = _checks_sql("us_states", STATE_CHECKS)
STAGING_CHECKS_SQL = _with_staged(_checks_sql("staged", STAGING_CHECKS))

STAGING_CHECK_VIOLATIONS_SQL = _with_staged("\nUNION ALL\n".join(
    f"SELECT '{c.check_name}' AS check_name, * FROM staged WHERE "
    + (f"{c.column} IN (SELECT {c.column} FROM staged GROUP BY 1 HAVING count(*) > 1)" if c.kind == "unique" else _broken_sql(c))
    for c in STAGING_CHECKS))
