"""Exact copies, clusters and conversation repair against plain Python, on small rows made up for these tests."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardrisk.llm import conversation_repair, exact_copies, threshold_clusters

BLANKS = " \t\n\x0b\x0c\r"


@pytest.mark.parametrize("values", [[0], [5], [0, 1, 2, 3], [7, 2**43, 2**44 - 1], list(range(0, 10**6, 997))])
def test_golomb_codes_decode(values):
    values = np.array(values, dtype=np.int64)
    coded = exact_copies.golomb_encode(values)
    assert (exact_copies.golomb_decode(len(values), int(values[0]), *coded) == values).all()


def plain_copies(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    out = []
    for text, members in groups.items():
        members.sort()
        ids = [None if m[1] else m[2] for m in members]
        out += [(i, ids[0], len(ids), n == 0, hashlib.sha256(text.encode()).hexdigest()) for n, i in enumerate(ids)]
    return sorted(out, key=str)


def test_exact_copies_match_plain_grouping(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "a b", "ab", "a b", "é", "é", "x" * 300_000] + [f"text {i}" for i in range(30)]
    rows = [(i, rng.choice(texts)) for i in range(400)] + [(1000 + i, "hot\n" * (i % 3 + 1)) for i in range(300)] + [(7, "twin"), (7, "twin"), (None, "twin"), (None, None)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, sender int, row int").repartition(7)
    got = exact_copies.group_copies(docs).collect()
    assert sorted(map(tuple, got), key=str) == plain_copies(rows)


def test_texts_with_one_digest_are_told_apart(spark):
    """The digests are made up: no two texts with one SHA-256 digest are known."""
    rows = [(1, 1, "a", 0), (2, 1, "b", 1), (3, 1, "b", 2)]
    suspects = spark.createDataFrame(rows, "doc_id long, size int, text string, row long").withColumn("text_sha256", F.lit(b"same"))
    got = exact_copies._compare(suspects).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, True), (2, 2, 2, True), (3, 2, 2, False)]


def test_fingerprints_are_matched_without_a_shuffle(spark):
    rows = exact_copies._bucketed(spark, spark.range(50).select((F.col("id") % 4).cast("int").alias("sender"), "id"), 4)
    plan = rows.groupBy("sender").applyInArrow(lambda t: t, "sender int, id long")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and rows.count() == 50


def test_copies_of_an_empty_table(spark):
    assert exact_copies.group_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def plain_clusters(ids, x, k, rounds, seed):
    first = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest(), x[i].tolist()))[:k]
    centroids = x[first]

    def nearest():
        away = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        return away.argmin(axis=1), away.min(axis=1)

    for _ in range(rounds):
        cluster, _ = nearest()
        centroids = np.array([x[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c] for c in range(len(centroids))])
    return centroids, *nearest()


@pytest.mark.parametrize("spread", [2, 1000])  # 2: many ties and equal vectors
def test_clusters_match_full_search(spark, spread):
    rng = np.random.default_rng(2)
    x = rng.integers(-spread, spread, (300, 5))
    rows = [(i, [float(c) / 4 for c in v], 1) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [1.0] * 4, 1), (902, [None] + [1.0] * 4, 1), (903, [float("nan")] + [1.0] * 4, 1), (904, [float("-inf")] + [1.0] * 4, 1), (905, [], 1), (906, [1e300] * 5, 1)]
    vectors = threshold_clusters.whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster int"), 5, 4.0)
    got, centroids = threshold_clusters.cluster_vectors(vectors, 9, 3, "s")
    expected, cluster, away = plain_clusters(list(range(300)), x, 9, 3, "s")
    assert (centroids == expected).all()
    full = sorted(threshold_clusters.with_inertia(got, centroids).collect())
    assert [tuple(r)[:3] for r in full] == list(zip(range(300), cluster.tolist(), away.tolist()))
    assert all(r.inertia == away.sum() and r.cluster_inertia == away[cluster == r.cluster].sum() for r in full)
    assert all(r.centroid_sha256 == hashlib.sha256(",".join(map(str, expected[r.cluster])).encode()).hexdigest() for r in full)


def test_clusters_of_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(1, [0, 0]), (2, [4, 4]), (2, [4, 4])], "vec_id long, v array<long>")
    got, _ = threshold_clusters.cluster_vectors(vectors, 9, 2)
    assert sorted((r.vec_id, r.distance) for r in got.collect()) == [(1, 0), (2, 0), (2, 0)]
    assert threshold_clusters.with_inertia(*threshold_clusters.cluster_vectors(vectors.filter("false"), 9, 2)).collect() == []


def plain_repair(messages):
    """(cost, edits) by going back from the end over all roles, and the conversation's lines after it."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    given = {last: roles[-1] for last, roles in follows.items()}

    def with_inserts(best):
        for _ in follows:
            best = {last: min(best[last], (best[given[last]][0] + 2, "I" + best[given[last]][1])) for last in best}
        return best

    best = with_inserts({"": (0, ""), "s": (10**9, ""), "u": (10**9, ""), "a": (0, "")})
    for role, _, fault in reversed(messages):
        now = {}
        for last in best:
            options = [(3, "D", last)]
            if fault not in ("blank", "duplicate"):
                options += [(2 + (fault == "truncated"), "R", given[last])] + [(int(fault == "truncated"), "K", role[:1])] * (role[:1] in tuple(follows[last]))
            now[last] = min((best[then][0] + cost, edit + best[then][1]) for cost, edit, then in options)
        best = with_inserts(now)
    cost, edits = best[""]
    last, lines, rest = "", [], iter(messages)
    for edit in edits:
        role, text, _ = ("", "", None) if edit == "I" else next(rest)
        if edit != "D":
            last = role[0] if edit == "K" else given[last]
            lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
    return cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def plain_report(rows):
    rows = sorted((t is not None, t or 0, *(" " if x is None else x for x in message)) for t, *message in rows)
    seen, messages = set(), []
    for _, _, role, text in rows:
        end = text.rstrip(BLANKS)[-1:]
        messages.append((role, text, "blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated"))
        seen.add((role, text))
    turns = {r[1] for r in rows if r[0]}
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *[sum(m[2] == f for m in messages) for f in ("blank", "duplicate", "truncated")], illegal, *plain_repair(messages))


@pytest.mark.parametrize("block", [3, 256])  # 3: nearly every conversation is cut
def test_conversation_repair_matches_plain_search(spark, block):
    rng, rows = random.Random(4), []  # all messages are made up for this test
    for conv in range(60):
        for _ in range(rng.choice([1, 2, 5, 9, 40])):
            rows.append((conv, rng.choice([None, *range(12)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                         rng.choice(["Hi.", "Why?", "Well", "Yes!\n", "", " ", None, *[f"Number {i}." for i in range(20)]])))
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, first int")
    ids = spark.createDataFrame([(c,) for c in range(61)], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.repair_report(table, ids, block).collect()}
    expected = {c: plain_report([r[1:] for r in rows if r[0] == c]) for c in range(60)}
    assert got == expected | {60: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
