"""The six reporting marts, each one row per group of the staging table.

Every mart is a hash aggregation over staging (partial aggregation before
the shuffle) beside one that counts the single values of each group, for
distinct counts and percentiles, followed by row-wise rounding and, where a measure
compares a group with the whole table, a window or a one-row broadcast over
the already aggregated groups. Money is summed exactly; ``rN`` rounds half
to even at N places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardrisk.config import DEFAULT_PARAMS, RiskParams
from cardrisk.functions import day_name, pct, ratio, risk_level
from cardrisk.functions import round_half_even as rnd
from cardrisk.operators import measures as M
from cardrisk.operators.flags import suspicious_flag
from cardrisk.operators.ranking import small_row_number, whole_table_ranks
from cardrisk.operators.sql_parts import (
    count_if as _cnt,
    distinct as _nd,
    money_mean as _mean,
    money_sum as _sum,
    pct as _pct,
    quantile as _q,
    r as _r,
    ratio as _ratio,
    sorted_amounts as _amts,
    with_staged as _with_staged,
)
from cardrisk.session import ensure_checkpoint_dir, tasks_for


def _whole():
    """A window over all rows; used only on aggregated rows of fixed number."""
    return Window.partitionBy()


def _sorted_small(df: DataFrame, *order) -> DataFrame:
    """Presentation order for a mart whose rows the domain bounds (categories,
    states, weekday-hours): its whole-table window already put the rows in
    one partition, so a local sort replaces a sampled range shuffle."""
    return df.coalesce(1).sortWithinPartitions(*order)


def _key(keys: list[str]):
    """One struct column holding the group key. Struct equality treats NULL
    fields as equal, so side aggregations grouped by it join back with a
    plain equi-join on the partitioning they already have: no new shuffle."""
    return F.struct(*keys).alias("_k")


def _flatten(groups: DataFrame, keys: list[str]) -> DataFrame:
    return groups.select(*[F.col(f"_k.{k}").alias(k) for k in keys], *[c for c in groups.columns if c != "_k"])


def _digest(name: str, *cols: Column) -> list[Column]:
    """128 bits, as two numbers, that stand for values of any type, NULL apart from empty: narrower to shuffle than long names and ids."""
    parts = [x for c in cols for x in (c.isNull(), c)]
    return [F.xxhash64(*parts).alias(f"{name}_a"), F.xxhash64(F.lit("second half"), *parts).alias(f"{name}_b")]


#: Groups with at least this share of all rows are spread over many tasks.
LARGE_GROUP = 0.01


def _with_values(stg: DataFrame, groups: DataFrame, keys: list[str], distinct: dict[str, tuple[str, str | None]],
                 percentiles: dict[str, tuple[list[float], bool]] | None = None, few_groups: bool = False) -> DataFrame:
    """Join what takes a group's single values to groups keyed by ``_key(keys)``.

    ``distinct`` names, per column, the number of its distinct values and, if wanted, of those
    among frauds; ``percentiles`` names exact amount percentiles, over all rows or over frauds
    only (True). Texts are told apart by their digests.

    One narrow row per transaction moves to the task of its group, which does the rest. Large
    groups, and all if there are only a ``few_groups``, are spread over many tasks instead: their
    equal values are counted first, by group and value."""
    percentiles = percentiles or {}
    amount, group = F.lit(0).cast("tinyint"), ["_g_a", "_g_b"]
    rows = stg.select(*_digest("_g", *[F.col(k) for k in keys]), M.is_fraud().alias("_fraud"), F.col("amount").alias("_amount"), *[
        F.when(F.col(c).isNotNull(), half).alias(f"_{i}_{ab}") for i, c in enumerate(distinct, 1) for ab, half in zip("ab", _digest("_", F.col(c)))])
    none = F.lit(None)
    values = [F.struct(F.lit(i).cast("tinyint").alias("what"), none.cast("double").alias("number"), F.col(f"_{i}_a").alias("a"), F.col(f"_{i}_b").alias("b"))
              for i in range(1, len(distinct) + 1)]
    if percentiles:
        values.append(F.struct(amount.alias("what"), F.col("_amount").alias("number"), none.cast("long").alias("a"), none.cast("long").alias("b")))
    aggs, counts = [], []
    for i, (every, frauds) in enumerate(distinct.values(), 1):
        aggs.append(F.count_if(F.col("what") == i).alias(every))
        counts.append(every)
        if frauds:
            aggs.append(F.count_if((F.col("what") == i) & (F.col("_f") > 0)).alias(frauds))
            counts.append(frauds)
    for name, (ps, of_frauds) in percentiles.items():
        times = F.when(F.col("what") == amount, F.col("_f" if of_frauds else "_n")).otherwise(0)
        aggs.append(F.percentile("number", [float(p) for p in ps], times).alias(name))

    def add_up(rows: DataFrame) -> DataFrame:
        counted = rows.select(*group, "_fraud", F.inline(F.array(*values))).filter(F.col("number").isNotNull() | F.col("a").isNotNull())
        counted = counted.groupBy(*group, "what", "number", "a", "b").agg(M.n_rows().alias("_n"), M.n_where(F.col("_fraud")).alias("_f"))
        return counted.groupBy(*group).agg(*aggs)

    if few_groups:
        found = add_up(rows)
    else:
        large = rows.stat.freqItems(["_g_a"], LARGE_GROUP).first()[0]
        is_large = F.col("_g_a").isin(large)
        found = add_up((rows.filter(~is_large) if large else rows).repartition(tasks_for(stg), *group))
        if large:
            found = found.union(add_up(rows.filter(is_large)))
    of_group = dict(zip(group, _digest("_g", *[F.col(f"_k.{k}") for k in keys])))
    joined = groups.withColumns(of_group).join(found, group, "left").drop(*group)
    return joined.withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in counts})


DAILY_PERCENTILES = [0.5, 0.95, 0.99]


def daily_state_metrics(stg: DataFrame, ordered: bool = False) -> DataFrame:
    """Per transaction date and state: volume, fraud and large-amount rates,
    money totals and means, exact p50/p95/p99, distinct customers and
    merchants, mean distance. ``ordered`` sorts by date, then volume, both
    descending (a range shuffle; stored row order carries no meaning)."""
    keys = ["transaction_date", "state"]
    g = stg.groupBy(_key(keys)).agg(
        M.n_rows().alias("n"),
        M.n_where(M.is_fraud()).alias("f"),
        M.n_where(M.is_large()).alias("big"),
        M.amount_sum().alias("sum_all"),
        M.amount_sum(M.is_fraud()).alias("sum_f"),
        M.amount_mean().alias("avg_all"),
        M.amount_mean(M.is_fraud()).alias("avg_f"),
        M.mean("distance_km").alias("dist"),
    )
    out = daily_state_rows(_flatten(_with_values(
        stg, g, keys, {"customer_id": ("uc", None), "merchant_name": ("um", None)}, {"pcts": (DAILY_PERCENTILES, False)}), keys))
    if ordered:
        out = out.orderBy(F.col("transaction_date").desc(), F.col("total_transactions").desc(),
                          F.col("state").asc_nulls_last())
    return out


def daily_state_rows(groups: DataFrame) -> DataFrame:
    """The daily mart's columns from the measures of its groups."""
    return groups.select(
        "transaction_date",
        "state",
        F.col("n").alias("total_transactions"),
        F.col("f").alias("fraud_transactions"),
        F.col("big").alias("large_transactions"),
        rnd(pct(F.col("big"), F.col("n")), 2).alias("large_transaction_rate"),
        rnd(pct(F.col("f"), F.col("n")), 4).alias("fraud_rate"),
        rnd("sum_all", 2).alias("total_amount"),
        rnd("sum_f", 2).alias("fraud_amount"),
        rnd("avg_all", 2).alias("avg_check"),
        rnd("avg_f", 2).alias("avg_fraud_check"),
        rnd(F.col("pcts")[0], 2).alias("median_amount"),
        rnd(F.col("pcts")[1], 2).alias("p95_amount"),
        rnd(F.col("pcts")[2], 2).alias("p99_amount"),
        F.col("uc").alias("unique_customers"),
        F.col("um").alias("unique_merchants"),
        rnd("dist", 2).alias("avg_distance_km"),
    )


def fraud_by_category(stg: DataFrame) -> DataFrame:
    """Per category: fraud counts, rate, share of all fraud and rank; fraud
    against legitimate amounts; distinct customers and merchants; distances."""
    g = stg.groupBy(_key(["category"])).agg(
        M.n_rows().alias("n"),
        M.n_where(M.is_fraud()).alias("f"),
        M.n_where(M.is_legit()).alias("l"),
        M.amount_sum().alias("sum_all"),
        M.amount_sum(M.is_fraud()).alias("sum_f"),
        M.amount_sum(M.is_legit()).alias("sum_l"),
        M.amount_mean().alias("avg_all"),
        M.amount_mean(M.is_fraud()).alias("avg_f"),
        M.amount_mean(M.is_legit()).alias("avg_l"),
        M.mean("distance_km").alias("dist"),
        M.mean("distance_km", M.is_fraud()).alias("dist_f"),
    )
    g = _with_values(stg, g, ["category"], {"customer_id": ("uc", None), "merchant_name": ("um", None)},
                     {"p_all": ([0.5], False), "p_f": ([0.5], True)}, few_groups=True)
    g = _flatten(g, ["category"])
    rate = ratio(F.col("f"), F.col("n"))
    out = g.select(
        "category",
        F.col("n").alias("total_transactions"),
        F.col("f").alias("fraud_transactions"),
        F.col("l").alias("legit_transactions"),
        rnd(pct(F.col("f"), F.col("n")), 4).alias("fraud_rate"),
        rnd(pct(F.col("f"), F.sum("f").over(_whole())), 2).alias("fraud_share"),
        rnd("sum_all", 2).alias("total_amount"),
        rnd("sum_f", 2).alias("fraud_amount"),
        rnd("sum_l", 2).alias("legit_amount"),
        rnd("avg_all", 2).alias("avg_amount"),
        rnd("avg_f", 2).alias("avg_fraud_amount"),
        rnd("avg_l", 2).alias("avg_legit_amount"),
        rnd(F.col("p_all")[0], 2).alias("median_amount"),
        rnd(F.col("p_f")[0], 2).alias("median_fraud_amount"),
        rnd(rnd("avg_f", 2) - rnd("avg_l", 2), 2).alias("avg_amount_diff"),
        F.col("uc").alias("unique_customers"),
        F.col("um").alias("unique_merchants"),
        rnd("dist", 2).alias("avg_distance_km"),
        rnd("dist_f", 2).alias("avg_fraud_distance_km"),
        small_row_number([rate.desc(), F.col("category").asc_nulls_last()]).alias("fraud_rate_rank"),
    )
    return _sorted_small(out, F.col("fraud_rate").desc(), F.col("category").asc_nulls_last())


def fraud_by_state(stg: DataFrame) -> DataFrame:
    """Per state: fraud counts, rate, share and rank; amounts; affected
    customers, merchants and categories; per-customer volume; distance;
    gender split."""
    male = F.col("gender") == "M"
    female = F.col("gender") == "F"
    g = stg.groupBy(_key(["state"])).agg(
        M.n_rows().alias("n"),
        M.n_where(M.is_fraud()).alias("f"),
        M.n_where(M.is_legit()).alias("l"),
        M.amount_sum().alias("sum_all"),
        M.amount_sum(M.is_fraud()).alias("sum_f"),
        M.amount_sum(M.is_legit()).alias("sum_l"),
        M.amount_mean().alias("avg_all"),
        M.amount_mean(M.is_fraud()).alias("avg_f"),
        M.mean("distance_km").alias("dist"),
        M.mean("distance_km", M.is_fraud()).alias("dist_f"),
        M.n_where(male).alias("mt"),
        M.n_where(female).alias("ft"),
        M.n_where(male & M.is_fraud()).alias("mf"),
        M.n_where(female & M.is_fraud()).alias("ff"),
    )
    g = _flatten(_with_values(stg, g, ["state"], {"customer_id": ("uc", "fc"), "merchant_name": ("um", "fm"), "category": ("ucat", "fcat")}, few_groups=True), ["state"])
    rate = ratio(F.col("f"), F.col("n"))
    out = g.select(
        "state",
        F.col("n").alias("total_transactions"),
        F.col("f").alias("fraud_transactions"),
        F.col("l").alias("legit_transactions"),
        rnd(pct(F.col("f"), F.col("n")), 4).alias("fraud_rate"),
        rnd(pct(F.col("f"), F.sum("f").over(_whole())), 2).alias("fraud_share_pct"),
        rnd("sum_all", 2).alias("total_amount"),
        rnd("sum_f", 2).alias("fraud_amount"),
        rnd("sum_l", 2).alias("legit_amount"),
        rnd("avg_all", 2).alias("avg_amount"),
        rnd("avg_f", 2).alias("avg_fraud_amount"),
        F.col("uc").alias("unique_customers"),
        F.col("fc").alias("fraud_customers"),
        rnd(pct(F.col("fc"), F.col("uc")), 2).alias("customer_fraud_rate"),
        F.col("um").alias("unique_merchants"),
        F.col("fm").alias("fraud_merchants"),
        rnd(pct(F.col("fm"), F.col("um")), 2).alias("merchant_fraud_rate"),
        rnd(ratio(F.col("n"), F.col("uc")), 2).alias("avg_transactions_per_customer"),
        rnd("dist", 2).alias("avg_distance_km"),
        rnd("dist_f", 2).alias("avg_fraud_distance_km"),
        F.col("fcat").alias("fraud_categories"),
        F.col("mt").alias("male_transactions"),
        F.col("ft").alias("female_transactions"),
        F.col("mf").alias("male_fraud"),
        F.col("ff").alias("female_fraud"),
        rnd(pct(F.col("mf"), F.col("mt")), 4).alias("male_fraud_rate"),
        rnd(pct(F.col("ff"), F.col("ft")), 4).alias("female_fraud_rate"),
        small_row_number([rate.desc(), F.col("state").asc_nulls_last()]).alias("fraud_rate_rank"),
    )
    return _sorted_small(out, F.col("fraud_rate").desc(), F.col("state").asc_nulls_last())


def row_order() -> Column:
    """A row's (transaction_time, transaction_id, gender, state) as a struct that sorts NULLs last."""
    order = []
    for c in ["transaction_time", "transaction_id", "gender", "state"]:
        order += [F.col(c).isNull().alias(f"{c}_null"), F.col(c).alias(c)]
    return F.struct(*order)


def first_row_pick(stg: DataFrame, keys: list[str], keyed: bool = False) -> DataFrame:
    """Per key, gender and state of the row least by (transaction_time,
    transaction_id, gender, state), NULLs last: a deterministic ``any()``.

    Kept apart from the main aggregation because a minimum over text runs as
    a sort-based aggregate; here it sorts only a narrow projection.
    """
    picked = stg.groupBy(_key(keys)).agg(F.min(row_order()).alias("_p"))
    picked = picked.select("_k", F.col("_p.gender").alias("gender"), F.col("_p.state").alias("state"))
    return picked if keyed else _flatten(picked, keys)


def customer_risk_profile(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS, ordered: bool = False) -> DataFrame:
    """Per customer (id and full name): risk tier from the fraud fraction,
    spend, variety of categories and merchants, distances, activity span and
    mean fraud hour. ``ordered`` sorts by the unrounded fraud fraction, then
    volume, both descending."""
    keys = ["customer_id", "customer_full_name"]
    g = stg.groupBy(_key(keys)).agg(
        M.n_rows().alias("n"),
        M.n_where(M.is_fraud()).alias("f"),
        M.n_where(M.is_legit()).alias("l"),
        M.n_where(M.is_large()).alias("big"),
        M.amount_sum().alias("sum_all"),
        M.amount_sum(M.is_fraud()).alias("sum_f"),
        M.amount_sum(M.is_legit()).alias("sum_l"),
        M.amount_mean().alias("avg_all"),
        M.amount_mean(M.is_fraud()).alias("avg_f"),
        F.max("amount").alias("max_amt"),
        F.min("amount").alias("min_amt"),
        M.mean("distance_km").alias("dist"),
        F.max("distance_km").alias("max_dist"),
        F.min("transaction_date").alias("first_d"),
        F.max("transaction_date").alias("last_d"),
        M.mean("transaction_hour", M.is_fraud()).alias("fraud_hour"),
    )
    g = _with_values(stg, g, keys, {"category": ("ucat", "fcat"), "merchant_name": ("um", "fm")}, {"p_all": ([0.5], False)})
    out = customer_profile_rows(_flatten(g.join(first_row_pick(stg, keys, keyed=True), "_k", "left"), keys), params)
    if ordered:
        out = out.orderBy(
            ratio(F.col("fraud_transactions"), F.col("total_transactions")).desc(), F.col("total_transactions").desc(),
            F.col("customer_id").asc_nulls_last(), F.col("customer_full_name").asc_nulls_last(),
        )
    return out


def customer_profile_rows(groups: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """The customer mart's columns from the measures of its groups."""
    rate = ratio(F.col("f"), F.col("n"))
    span = F.datediff(F.col("last_d"), F.col("first_d")).cast("long")
    return groups.select(
        "customer_id",
        "customer_full_name",
        "gender",
        "state",
        risk_level(rate, params.high_risk, params.medium_risk).alias("risk_level"),
        F.col("n").alias("total_transactions"),
        F.col("f").alias("fraud_transactions"),
        F.col("l").alias("legit_transactions"),
        rnd(pct(F.col("f"), F.col("n")), 4).alias("fraud_rate_pct"),
        rnd("sum_all", 2).alias("total_amount"),
        rnd("sum_f", 2).alias("fraud_amount"),
        rnd("sum_l", 2).alias("legit_amount"),
        rnd("avg_all", 2).alias("avg_check"),
        rnd("avg_f", 2).alias("avg_fraud_check"),
        rnd(F.col("p_all")[0], 2).alias("median_check"),
        rnd("max_amt", 2).alias("max_transaction"),
        rnd("min_amt", 2).alias("min_transaction"),
        F.col("big").alias("large_transactions"),
        rnd(pct(F.col("big"), F.col("n")), 2).alias("large_transaction_rate"),
        F.col("ucat").alias("unique_categories"),
        F.col("fcat").alias("fraud_categories"),
        F.col("um").alias("unique_merchants"),
        F.col("fm").alias("fraud_merchants"),
        rnd("dist", 2).alias("avg_distance_km"),
        rnd("max_dist", 2).alias("max_distance_km"),
        F.col("first_d").alias("first_transaction_date"),
        F.col("last_d").alias("last_transaction_date"),
        span.alias("days_active"),
        rnd(ratio(F.col("n"), span), 2).alias("transactions_per_day"),
        rnd("fraud_hour", 1).alias("avg_fraud_hour"),
    )


def hourly_fraud_pattern(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Per weekday and hour: fraud rate and its lift over the global rate,
    high-risk flag, share of all fraud, amounts, customers and rank within
    the day. The global rate is summed from the 168 groups, not rescanned."""
    slots = ["day_of_week", "transaction_hour"]
    g = stg.groupBy(_key(slots)).agg(
        M.n_rows().alias("n"),
        M.n_where(M.is_fraud()).alias("f"),
        M.n_where(M.is_legit()).alias("l"),
        M.n_where(M.is_large()).alias("big"),
        M.amount_sum().alias("sum_all"),
        M.amount_sum(M.is_fraud()).alias("sum_f"),
        M.amount_mean().alias("avg_all"),
        M.amount_mean(M.is_fraud()).alias("avg_f"),
        M.mean("distance_km", M.is_fraud()).alias("dist_f"),
    )
    g = _flatten(_with_values(stg, g, slots, {"customer_id": ("uc", "fc")}, few_groups=True), slots)
    rate = ratio(F.col("f"), F.col("n"))
    g = g.withColumn("_G", ratio(F.sum("f").over(_whole()), F.sum("n").over(_whole())))
    g = g.withColumn("_F", F.sum("f").over(_whole()))
    out = g.select(
        "day_of_week",
        day_name(F.col("day_of_week")).alias("day_name"),
        "transaction_hour",
        F.col("n").alias("total_transactions"),
        F.col("f").alias("fraud_transactions"),
        F.col("l").alias("legit_transactions"),
        rnd(pct(F.col("f"), F.col("n")), 4).alias("fraud_rate"),
        rnd(F.try_divide(rate, F.col("_G")), 2).alias("fraud_rate_multiplier"),
        F.when(rate > F.col("_G") * F.lit(params.period_lift), 1).otherwise(0).alias("is_high_risk_period"),
        rnd(pct(F.col("f"), F.col("_F")), 2).alias("fraud_share_pct"),
        rnd("sum_all", 2).alias("total_amount"),
        rnd("sum_f", 2).alias("fraud_amount"),
        rnd("avg_all", 2).alias("avg_amount"),
        rnd("avg_f", 2).alias("avg_fraud_amount"),
        F.col("big").alias("large_transactions"),
        rnd(pct(F.col("big"), F.col("n")), 2).alias("large_transaction_rate"),
        F.col("uc").alias("unique_customers"),
        F.col("fc").alias("fraud_customers"),
        rnd("dist_f", 2).alias("avg_fraud_distance_km"),
        small_row_number(
            [rate.desc(), F.col("transaction_hour").asc_nulls_last()], partition=["day_of_week"]
        ).alias("hour_fraud_rank_in_day"),
    )
    return _sorted_small(out, F.col("day_of_week").asc_nulls_last(), F.col("transaction_hour").asc_nulls_last())


def merchant_stats(stg: DataFrame) -> DataFrame:
    """Per merchant aggregates behind the merchant mart, keyed by ``_key``."""
    male = F.col("gender") == "M"
    female = F.col("gender") == "F"
    return stg.groupBy(_key(["merchant_name", "merchant_clean_name"])).agg(
        M.n_rows().alias("n"),
        M.n_where(M.is_fraud()).alias("f"),
        M.n_where(M.is_legit()).alias("l"),
        M.n_where(M.is_large()).alias("big"),
        M.exact_amount_sum().alias("sum_dec"),
        F.count("amount").alias("n_amt"),
        M.amount_sum(M.is_fraud()).alias("sum_f"),
        M.amount_sum(M.is_legit()).alias("sum_l"),
        M.amount_mean(M.is_fraud()).alias("avg_f"),
        M.amount_mean(M.is_legit()).alias("avg_l"),
        F.max("amount").alias("max_amt"),
        M.mean("distance_km").alias("dist"),
        M.mean("distance_km", M.is_fraud()).alias("dist_f"),
        F.min("transaction_date").alias("first_d"),
        F.max("transaction_date").alias("last_d"),
        M.mean("transaction_hour", M.is_fraud()).alias("fraud_hour"),
        M.n_where(male).alias("mt"),
        M.n_where(female).alias("ft"),
    )


def merchant_analytics(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS, ordered: bool = False) -> DataFrame:
    """Per merchant: turnover, fraud rate and lift, suspicious flag, risk
    tier, check sizes, customers, spread, activity span, gender mix and two
    whole-table ranks. ``ordered`` sorts by the rounded fraud rate, then
    volume, both descending.

    The global fraud fraction and mean amount are re-added from the merchant
    groups (counts and exact sums add up), then joined as a one-row broadcast.
    The groups are written once, so that these and the ranks do not add them up again.
    """
    ensure_checkpoint_dir(stg.sparkSession)
    mkeys = ["merchant_name", "merchant_clean_name"]
    values = {"customer_id": ("uc", "fc"), "category": ("ucat", None), "state": ("ust", None)}
    g = _flatten(_with_values(stg, merchant_stats(stg), mkeys, values, {"p_all": ([0.5], False)}), mkeys).checkpoint()
    base = g.agg(
        ratio(F.sum("f"), F.sum("n")).alias("_G"),
        ratio(F.sum("sum_dec"), F.sum("n_amt")).alias("_M"),
    )
    g = g.crossJoin(F.broadcast(base))
    rate = ratio(F.col("f"), F.col("n"))
    avg_all = ratio(F.col("sum_dec"), F.col("n_amt"))
    span = F.datediff(F.col("last_d"), F.col("first_d")).cast("long")
    sum_all = F.coalesce(F.col("sum_dec").cast("double"), F.lit(0.0))
    out = g.select(
        "merchant_name",
        "merchant_clean_name",
        F.col("n").alias("total_transactions"),
        F.col("f").alias("fraud_transactions"),
        F.col("l").alias("legit_transactions"),
        rnd(pct(F.col("f"), F.col("n")), 4).alias("fraud_rate"),
        rnd(F.try_divide(rate, F.col("_G")), 2).alias("fraud_rate_multiplier"),
        suspicious_flag(F.col("n"), F.col("f"), F.col("_G"), params).alias("is_suspicious"),
        risk_level(rate, params.high_risk, params.medium_risk).alias("risk_level"),
        rnd(sum_all, 2).alias("total_turnover"),
        rnd("sum_f", 2).alias("fraud_amount"),
        rnd("sum_l", 2).alias("legit_amount"),
        rnd(avg_all, 2).alias("avg_check"),
        rnd("avg_f", 2).alias("avg_fraud_check"),
        rnd("avg_l", 2).alias("avg_legit_check"),
        rnd(F.col("p_all")[0], 2).alias("median_check"),
        rnd("max_amt", 2).alias("max_transaction"),
        rnd(F.try_divide(avg_all, F.col("_M")), 2).alias("avg_check_multiplier"),
        F.col("big").alias("large_transactions"),
        rnd(pct(F.col("big"), F.col("n")), 2).alias("large_transaction_rate"),
        F.col("uc").alias("unique_customers"),
        F.col("fc").alias("fraud_customers"),
        rnd(pct(F.col("fc"), F.col("uc")), 2).alias("customer_fraud_rate"),
        rnd(ratio(F.col("n"), F.col("uc")), 2).alias("avg_transactions_per_customer"),
        F.col("ucat").alias("categories_count"),
        F.col("ust").alias("states_count"),
        rnd("dist", 2).alias("avg_distance_km"),
        rnd("dist_f", 2).alias("avg_fraud_distance_km"),
        F.col("first_d").alias("first_transaction"),
        F.col("last_d").alias("last_transaction"),
        span.alias("days_active"),
        rnd(ratio(F.col("n"), span), 2).alias("transactions_per_day"),
        rnd(F.try_divide(sum_all, span.cast("double")), 2).alias("turnover_per_day"),
        rnd("fraud_hour", 1).alias("avg_fraud_hour"),
        F.col("mt").alias("male_transactions"),
        F.col("ft").alias("female_transactions"),
        rnd(pct(F.col("mt"), F.col("n")), 2).alias("male_pct"),
        rate.alias("_rate"),
        F.coalesce(F.col("sum_dec"), F.lit(0).cast("decimal(28,6)")).alias("_turnover"),
    )
    tie = [F.col("merchant_name").asc_nulls_last(), F.col("merchant_clean_name").asc_nulls_last()]
    out = whole_table_ranks(out, {
        "fraud_rate_rank": [F.col("_rate").desc()] + tie,
        "turnover_rank": [F.col("_turnover").desc()] + tie,
    })
    if ordered:
        out = out.orderBy(F.col("fraud_rate").desc(), F.col("total_transactions").desc(), *tie)
    return out.drop("_rate", "_turnover")


# DuckDB statements stating each mart, used as independent checks.


_F = "is_fraud = 1"
_L = "is_fraud = 0"

DAILY_STATE_METRICS_SQL = _with_staged(f"""
, g AS (
  SELECT transaction_date, state, count(*) AS n, {_cnt(_F)} AS f, {_cnt('is_large_transaction = 1')} AS big,
         {_sum()} AS s, {_sum(_F)} AS sf, {_mean()} AS a, {_mean(_F)} AS af, {_amts()} AS amts,
         {_nd('customer_id')} AS uc, {_nd('merchant_name')} AS um, avg(distance_km) AS d
  FROM staged GROUP BY transaction_date, state)
SELECT transaction_date, state, CAST(n AS BIGINT) AS total_transactions, f AS fraud_transactions,
       big AS large_transactions, {_r(_pct('big', 'n'), 2)} AS large_transaction_rate,
       {_r(_pct('f', 'n'), 4)} AS fraud_rate, {_r('s', 2)} AS total_amount, {_r('sf', 2)} AS fraud_amount,
       {_r('a', 2)} AS avg_check, {_r('af', 2)} AS avg_fraud_check,
       {_r(_q('amts', 0.5), 2)} AS median_amount, {_r(_q('amts', 0.95), 2)} AS p95_amount,
       {_r(_q('amts', 0.99), 2)} AS p99_amount, uc AS unique_customers, um AS unique_merchants,
       {_r('d', 2)} AS avg_distance_km
FROM g""")

FRAUD_BY_CATEGORY_SQL = _with_staged(f"""
, g AS (
  SELECT category, count(*) AS n, {_cnt(_F)} AS f, {_cnt(_L)} AS l,
         {_sum()} AS s, {_sum(_F)} AS sf, {_sum(_L)} AS sl, {_mean()} AS a, {_mean(_F)} AS af, {_mean(_L)} AS al,
         {_amts()} AS amts, {_amts(_F)} AS famts, {_nd('customer_id')} AS uc, {_nd('merchant_name')} AS um,
         avg(distance_km) AS d, avg(distance_km) FILTER (WHERE {_F}) AS df
  FROM staged GROUP BY category)
SELECT category, CAST(n AS BIGINT) AS total_transactions, f AS fraud_transactions, l AS legit_transactions,
       {_r(_pct('f', 'n'), 4)} AS fraud_rate, {_r(_pct('f', 'sum(f) OVER ()'), 2)} AS fraud_share,
       {_r('s', 2)} AS total_amount, {_r('sf', 2)} AS fraud_amount, {_r('sl', 2)} AS legit_amount,
       {_r('a', 2)} AS avg_amount, {_r('af', 2)} AS avg_fraud_amount, {_r('al', 2)} AS avg_legit_amount,
       {_r(_q('amts', 0.5), 2)} AS median_amount, {_r(_q('famts', 0.5), 2)} AS median_fraud_amount,
       {_r(_r('af', 2) + ' - ' + _r('al', 2), 2)} AS avg_amount_diff,
       uc AS unique_customers, um AS unique_merchants, {_r('d', 2)} AS avg_distance_km,
       {_r('df', 2)} AS avg_fraud_distance_km,
       CAST(row_number() OVER (ORDER BY {_ratio('f', 'n')} DESC, category ASC NULLS LAST) AS BIGINT) AS fraud_rate_rank
FROM g""")

FRAUD_BY_STATE_SQL = _with_staged(f"""
, g AS (
  SELECT state, count(*) AS n, {_cnt(_F)} AS f, {_cnt(_L)} AS l,
         {_sum()} AS s, {_sum(_F)} AS sf, {_sum(_L)} AS sl, {_mean()} AS a, {_mean(_F)} AS af,
         {_nd('customer_id')} AS uc, {_nd('customer_id', _F)} AS fc, {_nd('merchant_name')} AS um,
         {_nd('merchant_name', _F)} AS fm, avg(distance_km) AS d, avg(distance_km) FILTER (WHERE {_F}) AS df,
         {_nd('category', _F)} AS fcat, {_cnt("gender = 'M'")} AS mt, {_cnt("gender = 'F'")} AS ft,
         {_cnt("gender = 'M' AND " + _F)} AS mf, {_cnt("gender = 'F' AND " + _F)} AS ff
  FROM staged GROUP BY state)
SELECT state, CAST(n AS BIGINT) AS total_transactions, f AS fraud_transactions, l AS legit_transactions,
       {_r(_pct('f', 'n'), 4)} AS fraud_rate, {_r(_pct('f', 'sum(f) OVER ()'), 2)} AS fraud_share_pct,
       {_r('s', 2)} AS total_amount, {_r('sf', 2)} AS fraud_amount, {_r('sl', 2)} AS legit_amount,
       {_r('a', 2)} AS avg_amount, {_r('af', 2)} AS avg_fraud_amount,
       uc AS unique_customers, fc AS fraud_customers, {_r(_pct('fc', 'uc'), 2)} AS customer_fraud_rate,
       um AS unique_merchants, fm AS fraud_merchants, {_r(_pct('fm', 'um'), 2)} AS merchant_fraud_rate,
       {_r(_ratio('n', 'uc'), 2)} AS avg_transactions_per_customer, {_r('d', 2)} AS avg_distance_km,
       {_r('df', 2)} AS avg_fraud_distance_km, fcat AS fraud_categories,
       mt AS male_transactions, ft AS female_transactions, mf AS male_fraud, ff AS female_fraud,
       {_r(_pct('mf', 'mt'), 4)} AS male_fraud_rate, {_r(_pct('ff', 'ft'), 4)} AS female_fraud_rate,
       CAST(row_number() OVER (ORDER BY {_ratio('f', 'n')} DESC, state ASC NULLS LAST) AS BIGINT) AS fraud_rate_rank
FROM g""")

CUSTOMER_RISK_PROFILE_SQL = _with_staged(f"""
, g AS (
  SELECT customer_id, customer_full_name, count(*) AS n, {_cnt(_F)} AS f, {_cnt(_L)} AS l,
         {_cnt('is_large_transaction = 1')} AS big, {_sum()} AS s, {_sum(_F)} AS sf, {_sum(_L)} AS sl,
         {_mean()} AS a, {_mean(_F)} AS af, {_amts()} AS amts, max(amount) AS mx, min(amount) AS mn,
         {_nd('category')} AS ucat, {_nd('category', _F)} AS fcat, {_nd('merchant_name')} AS um,
         {_nd('merchant_name', _F)} AS fm, avg(distance_km) AS d, max(distance_km) AS dmax,
         min(transaction_date) AS d0, max(transaction_date) AS d1,
         avg(transaction_hour) FILTER (WHERE {_F}) AS fh,
         arg_min_null(gender, (transaction_time IS NULL, transaction_time, transaction_id IS NULL, transaction_id,
                          gender IS NULL, gender, state IS NULL, state)) AS gender,
         arg_min_null(state, (transaction_time IS NULL, transaction_time, transaction_id IS NULL, transaction_id,
                         gender IS NULL, gender, state IS NULL, state)) AS state
  FROM staged GROUP BY customer_id, customer_full_name)
SELECT customer_id, customer_full_name, gender, state,
       CASE WHEN {_ratio('f', 'n')} >= 0.1 THEN 'HIGH' WHEN {_ratio('f', 'n')} >= 0.05 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level,
       CAST(n AS BIGINT) AS total_transactions, f AS fraud_transactions, l AS legit_transactions,
       {_r(_pct('f', 'n'), 4)} AS fraud_rate_pct, {_r('s', 2)} AS total_amount, {_r('sf', 2)} AS fraud_amount,
       {_r('sl', 2)} AS legit_amount, {_r('a', 2)} AS avg_check, {_r('af', 2)} AS avg_fraud_check,
       {_r(_q('amts', 0.5), 2)} AS median_check, {_r('mx', 2)} AS max_transaction, {_r('mn', 2)} AS min_transaction,
       big AS large_transactions, {_r(_pct('big', 'n'), 2)} AS large_transaction_rate,
       ucat AS unique_categories, fcat AS fraud_categories, um AS unique_merchants, fm AS fraud_merchants,
       {_r('d', 2)} AS avg_distance_km, {_r('dmax', 2)} AS max_distance_km,
       d0 AS first_transaction_date, d1 AS last_transaction_date, CAST(d1 - d0 AS BIGINT) AS days_active,
       {_r(_ratio('n', 'd1 - d0'), 2)} AS transactions_per_day, {_r('fh', 1)} AS avg_fraud_hour
FROM g""")

HOURLY_FRAUD_PATTERN_SQL = _with_staged(f"""
, g AS (
  SELECT day_of_week, transaction_hour, count(*) AS n, {_cnt(_F)} AS f, {_cnt(_L)} AS l,
         {_cnt('is_large_transaction = 1')} AS big, {_sum()} AS s, {_sum(_F)} AS sf, {_mean()} AS a,
         {_mean(_F)} AS af, {_nd('customer_id')} AS uc, {_nd('customer_id', _F)} AS fc,
         avg(distance_km) FILTER (WHERE {_F}) AS df
  FROM staged GROUP BY day_of_week, transaction_hour),
b AS (SELECT {_ratio('sum(f)', 'sum(n)')} AS gr, sum(f) AS tf FROM g)
SELECT day_of_week,
       CASE day_of_week WHEN 1 THEN 'Понедельник' WHEN 2 THEN 'Вторник' WHEN 3 THEN 'Среда'
            WHEN 4 THEN 'Четверг' WHEN 5 THEN 'Пятница' WHEN 6 THEN 'Суббота' WHEN 7 THEN 'Воскресенье'
       END AS day_name,
       transaction_hour, CAST(n AS BIGINT) AS total_transactions, f AS fraud_transactions, l AS legit_transactions,
       {_r(_pct('f', 'n'), 4)} AS fraud_rate, {_r(_ratio(_ratio('f', 'n'), 'gr'), 2)} AS fraud_rate_multiplier,
       CASE WHEN {_ratio('f', 'n')} > gr * 1.5 THEN 1 ELSE 0 END AS is_high_risk_period,
       {_r(_pct('f', 'tf'), 2)} AS fraud_share_pct, {_r('s', 2)} AS total_amount, {_r('sf', 2)} AS fraud_amount,
       {_r('a', 2)} AS avg_amount, {_r('af', 2)} AS avg_fraud_amount, big AS large_transactions,
       {_r(_pct('big', 'n'), 2)} AS large_transaction_rate, uc AS unique_customers, fc AS fraud_customers,
       {_r('df', 2)} AS avg_fraud_distance_km,
       CAST(row_number() OVER (PARTITION BY day_of_week ORDER BY {_ratio('f', 'n')} DESC,
                               transaction_hour ASC NULLS LAST) AS BIGINT) AS hour_fraud_rank_in_day
FROM g, b""")

MERCHANT_ANALYTICS_SQL = _with_staged(f"""
, g AS (
  SELECT merchant_name, merchant_clean_name, count(*) AS n, {_cnt(_F)} AS f, {_cnt(_L)} AS l,
         {_cnt('is_large_transaction = 1')} AS big, sum(CAST(amount AS DECIMAL(18,6))) AS sdec,
         count(amount) AS na, {_sum(_F)} AS sf, {_sum(_L)} AS sl, {_mean(_F)} AS af, {_mean(_L)} AS al,
         {_amts()} AS amts, max(amount) AS mx, {_nd('customer_id')} AS uc, {_nd('customer_id', _F)} AS fc,
         {_nd('category')} AS ucat, {_nd('state')} AS ust, avg(distance_km) AS d,
         avg(distance_km) FILTER (WHERE {_F}) AS df, min(transaction_date) AS d0, max(transaction_date) AS d1,
         avg(transaction_hour) FILTER (WHERE {_F}) AS fh, {_cnt("gender = 'M'")} AS mt, {_cnt("gender = 'F'")} AS ft
  FROM staged GROUP BY merchant_name, merchant_clean_name),
b AS (SELECT {_ratio('sum(f)', 'sum(n)')} AS gr, {_ratio('sum(sdec)', 'sum(na)')} AS gm FROM g)
SELECT merchant_name, merchant_clean_name, CAST(n AS BIGINT) AS total_transactions, f AS fraud_transactions,
       l AS legit_transactions, {_r(_pct('f', 'n'), 4)} AS fraud_rate,
       {_r(_ratio(_ratio('f', 'n'), 'gr'), 2)} AS fraud_rate_multiplier,
       CASE WHEN {_ratio('f', 'n')} > gr * 2 AND f >= 5 THEN 1 ELSE 0 END AS is_suspicious,
       CASE WHEN {_ratio('f', 'n')} >= 0.1 THEN 'HIGH' WHEN {_ratio('f', 'n')} >= 0.05 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level,
       {_r('coalesce(CAST(sdec AS DOUBLE), 0.0)', 2)} AS total_turnover, {_r('sf', 2)} AS fraud_amount,
       {_r('sl', 2)} AS legit_amount, {_r(_ratio('sdec', 'na'), 2)} AS avg_check, {_r('af', 2)} AS avg_fraud_check,
       {_r('al', 2)} AS avg_legit_check, {_r(_q('amts', 0.5), 2)} AS median_check, {_r('mx', 2)} AS max_transaction,
       {_r(_ratio(_ratio('sdec', 'na'), 'gm'), 2)} AS avg_check_multiplier, big AS large_transactions,
       {_r(_pct('big', 'n'), 2)} AS large_transaction_rate, uc AS unique_customers, fc AS fraud_customers,
       {_r(_pct('fc', 'uc'), 2)} AS customer_fraud_rate, {_r(_ratio('n', 'uc'), 2)} AS avg_transactions_per_customer,
       ucat AS categories_count, ust AS states_count, {_r('d', 2)} AS avg_distance_km,
       {_r('df', 2)} AS avg_fraud_distance_km, d0 AS first_transaction, d1 AS last_transaction,
       CAST(d1 - d0 AS BIGINT) AS days_active, {_r(_ratio('n', 'd1 - d0'), 2)} AS transactions_per_day,
       {_r(_ratio('coalesce(CAST(sdec AS DOUBLE), 0.0)', 'd1 - d0'), 2)} AS turnover_per_day,
       {_r('fh', 1)} AS avg_fraud_hour, mt AS male_transactions, ft AS female_transactions,
       {_r(_pct('mt', 'n'), 2)} AS male_pct,
       CAST(row_number() OVER (ORDER BY {_ratio('f', 'n')} DESC, merchant_name ASC NULLS LAST,
                               merchant_clean_name ASC NULLS LAST) AS BIGINT) AS fraud_rate_rank,
       CAST(row_number() OVER (ORDER BY coalesce(sdec, 0) DESC, merchant_name ASC NULLS LAST,
                               merchant_clean_name ASC NULLS LAST) AS BIGINT) AS turnover_rank
FROM g, b""")
