"""Snippets for writing the DuckDB statements that state what queries return.

These build SQL text only; the statements serve as independent checks of
the Spark jobs in the test suite.
"""

from __future__ import annotations

NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def r(expr: str, places: int) -> str:
    """Round half to even at ``places`` decimals of the scaled double."""
    return f"(round_even(({expr}) * 1e{places}, 0) / 1e{places})"


def money_sum(cond: str | None = None, zero: bool = True) -> str:
    """Exact sum of amounts (as decimals) as a double; 0 when none with ``zero``."""
    filt = f" FILTER (WHERE {cond})" if cond else ""
    s = f"CAST(sum(CAST(amount AS DECIMAL(18,6))){filt} AS DOUBLE)"
    return f"coalesce({s}, 0.0)" if zero else s


def money_mean(cond: str | None = None) -> str:
    filt = f" FILTER (WHERE {cond})" if cond else ""
    return (
        f"(CAST(sum(CAST(amount AS DECIMAL(18,6))){filt} AS DOUBLE) / "
        f"nullif(count(amount){filt}, 0))"
    )


def count_if(cond: str) -> str:
    return f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT)"


def ratio(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0))"


def pct(num: str, den: str) -> str:
    return f"({ratio(num, den)} * 100)"


def sorted_amounts(cond: str | None = None) -> str:
    extra = f" AND ({cond})" if cond else ""
    return f"list_sort(list(amount) FILTER (WHERE amount IS NOT NULL{extra}))"


def quantile(lst: str, p: float) -> str:
    """Linear interpolation at position p*(k-1) of a sorted list of k values."""
    pos = f"(CAST({p} AS DOUBLE) * (len({lst}) - 1))"
    lo = f"{lst}[CAST(floor({pos}) AS BIGINT) + 1]"
    hi = f"{lst}[CAST(ceil({pos}) AS BIGINT) + 1]"
    return (
        f"(CASE WHEN len({lst}) = 0 THEN NULL WHEN {lo} = {hi} THEN {lo} "
        f"ELSE (ceil({pos}) - {pos}) * {lo} + ({pos} - floor({pos})) * {hi} END)"
    )


def distinct(col: str, cond: str | None = None) -> str:
    filt = f" FILTER (WHERE {cond})" if cond else ""
    return f"CAST(count(DISTINCT {col}){filt} AS BIGINT)"


def with_staged(body: str) -> str:
    """Prefix a statement over ``staged`` with the staging statement."""
    from cardrisk.operators.staging import STAGED_TRANSACTIONS_SQL

    return f"WITH staged AS ({STAGED_TRANSACTIONS_SQL})\n{body}"
