"""Exact search for the vectors with the largest inner products.

Candidates are ranked by length, longest first, and cut into blocks of that
order. The first block gives every query a score to beat; by the Cauchy-Schwarz
inequality a query then needs only the blocks whose vectors are long enough.
Within a block, vectors and queries are rotated onto the principal directions
of the data, so that a partial sum over the first few holds most of the product.
Only where the partial sum plus the bound on the rest reaches the score to beat
is the product worked out in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardrisk.operators.ranking import global_row_number
from cardrisk.session import ensure_checkpoint_dir

_SLICE = 512
_SCHEMA = "query_id long, vec_id long, score long"


def usable_vectors(table: DataFrame, scale: float = 64.0) -> DataFrame:
    """(vec_id, v): vectors as whole numbers, floor(``scale`` * x).

    Rows with a null id or vector, or with a null or non-finite component, are left out. Of
    rows that share an id, the smallest vector counts.
    """
    whole = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("x"))
    whole = whole.filter(F.col("vec_id").isNotNull() & F.forall("x", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
    return whole.select("vec_id", F.transform("x", lambda x: F.floor(x * scale).cast("double")).alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))


def principal_directions(vectors: DataFrame, dim: int) -> np.ndarray:
    """Orthogonal directions of the data, most important first, from the sums of products of components."""

    def moments(batches):
        total = np.zeros((dim, dim))
        for pdf in batches:
            x = np.stack(pdf["v"].to_numpy()) if len(pdf) else np.zeros((0, dim))
            total += x.T @ x
        yield pd.DataFrame({"at": np.arange(dim * dim), "sum": total.ravel()})

    sums = vectors.select("v").mapInPandas(moments, "at long, sum double").groupBy("at").agg(F.sum("sum").alias("sum")).collect()
    matrix = np.zeros(dim * dim)
    for r in sums:
        matrix[r["at"]] = r["sum"]
    matrix = matrix.reshape(dim, dim)
    return np.linalg.svd((matrix + matrix.T) / 2)[0]


def _best_of_block(k: int, axes: np.ndarray):
    head = max(1, axes.shape[0] // 4)

    def search(key, queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        block = block.sort_values("place")
        q, c = np.stack(queries["v"].to_numpy()), np.stack(block["v"].to_numpy())
        q_id, c_id = queries["vec_id"].to_numpy(), block["vec_id"].to_numpy()
        beat = queries["beat"].to_numpy(dtype=np.float64)
        rq, rc = q @ axes, c @ axes
        rest_q, rest_c = np.linalg.norm(rq[:, head:], axis=1), np.linalg.norm(rc[:, head:], axis=1)
        slack = 1e-9 * (1 + np.linalg.norm(q, axis=1).max() * np.linalg.norm(c, axis=1).max())
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        for at in range(0, len(c), _SLICE):
            part = slice(at, at + _SLICE)
            bound = rq[:, :head] @ rc[part, :head].T + np.outer(rest_q, rest_c[part]) + slack
            i, j = np.nonzero((bound >= beat[:, None]) & (q_id[:, None] != c_id[None, part]))
            if not len(i):
                continue
            # Products of whole numbers are exact in doubles up to 2 ** 53.
            score = (q @ c[part].T)[i, j] if len(i) * 4 > bound.size else np.einsum("nd,nd->n", q[i], c[part][j])
            good = score >= beat[i]
            i, j, score = (np.concatenate([b, x[good]]) for b, x in zip(best, (i, c_id[part][j], score)))
            order = np.lexsort((j, -score, i))
            i, j, score = i[order], j[order], score[order]
            rank = np.arange(len(i)) - np.searchsorted(i, i)
            full = rank == k - 1
            beat[i[full]] = np.maximum(beat[i[full]], score[full])
            best = (i[rank < k], j[rank < k], score[rank < k])
        return pd.DataFrame({"query_id": q_id[best[0]], "vec_id": best[1], "score": best[2].astype(np.int64)})

    return search


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 20, *, block_rows: int = 8192, query_rows: int = 4096) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query: (query_id, rank, vec_id, score).

    Both tables are (vec_id, v) as ``usable_vectors`` returns them. A query is never its own
    candidate; ties go to the smaller vec_id; with fewer candidates all are returned. Shorter
    vectors count as if filled up with zeros. A task holds ``block_rows`` candidates and about
    ``query_rows`` queries. Scores must stay below 2 ** 53.
    """
    spark = candidates.sparkSession
    ensure_checkpoint_dir(spark)
    dim = candidates.select(F.size("v").alias("n")).union(queries.select(F.size("v").alias("n"))).agg(F.max("n")).first()[0]
    if not dim:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def filled(df: DataFrame) -> DataFrame:
        v = F.slice(F.concat("v", F.array_repeat(F.lit(0.0), dim)), 1, dim)
        norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
        return df.select("vec_id", v.alias("v"), norm.alias("norm"))

    ranked = global_row_number(filled(candidates), [F.col("norm").desc(), F.col("vec_id")], "place")
    blocks = ranked.withColumn("block", F.floor((F.col("place") - 1) / block_rows).cast("int")).checkpoint()
    axes = principal_directions(blocks, dim)
    asked = filled(queries)
    groups = max(1, -(-asked.count() // query_rows))
    asked = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int"))
    search = _best_of_block(k, axes)

    def search_blocks(asked: DataFrame, blocks: DataFrame) -> DataFrame:
        # A block is copied only for the groups with a query that needs it.
        pairs = asked.select(F.col("group").alias("asking"), F.col("block").alias("asked")).distinct()
        spread = blocks.join(pairs, F.col("block") == F.col("asked")).withColumn("group", F.col("asking") + 0)
        return asked.select("group", "block", "vec_id", "v", "beat").groupBy("group", "block").cogroup(
            spread.select("group", "block", "vec_id", "v", "place").groupBy("group", "block")).applyInPandas(search, _SCHEMA)

    first = search_blocks(asked.withColumns({"beat": F.lit(float("-inf")), "block": F.lit(0)}), blocks.filter("block = 0")).checkpoint()
    beat = first.groupBy("query_id").agg(F.when(F.count("score") >= k, F.min("score")).cast("double").alias("beat"))
    # Blocks are looked up by their level, the power of two below their number; there are at most 31 levels.
    levels = blocks.filter("block > 0").groupBy(F.floor(F.log2("block")).cast("int").alias("level")).agg(
        F.max("norm").alias("longest"), F.max("block").alias("last")).collect()
    found = first
    if levels:
        needed = [F.when(F.col("norm") * r["longest"] * (1 + 1e-9) >= F.col("beat"), F.sequence(F.lit(1 << r["level"]), F.lit(r["last"])))
                  .otherwise(F.array().cast("array<int>")) for r in levels]
        rest = asked.join(beat, asked["vec_id"] == beat["query_id"], "left").withColumn("beat", F.coalesce("beat", F.lit(float("-inf"))))
        # Queries that need equally many blocks share a group, so that one with a long way to go does not take others' blocks along.
        rest = rest.withColumn("_needed", F.concat(*needed)).withColumn("group", F.size("_needed") * groups + F.col("group"))
        found = found.union(search_blocks(rest.withColumn("block", F.explode("_needed")), blocks.filter("block > 0")))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
