"""Similarity join on word shingles with PartEnum signatures.

Sets of like size that are similar enough differ in at most ``k`` items. The
item domain is partitioned, each partition is cut in two, and every subset of one
half gives a signature. Of ``m`` halves the two sets have ``m - k`` or more in
common. If both list their halves in the same order, one of these is among the
first ``k + 1`` of either, so only those are kept. The order puts full halves first:
they say most about a set, and hardly any unrelated set shares them. Sets without
a common signature need no comparison.

Equal sets count as one. Sets linked by signatures form candidate groups, whose
texts are then compared exactly. Groups of any size are cut into blocks, and each
pair of blocks is a task; a task returns a spanning forest of its links, never
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.components import components
from cardrisk.llm.lookup import only_documents
from cardrisk.llm.word_sets import mix, set_hash, shingles
from cardrisk.session import ensure_checkpoint_dir

#: Signatures a task holds before it hands them on.
_HELD = 1 << 20
#: Shingles in a block of a candidate group.
_BLOCK = 1 << 20


def bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """The size bands in which a set of ``size`` items meets its partners, as (band number, parts of
    the domain, largest difference from a partner there): its own band, and the next if partners reach it."""

    def top(low: int) -> int:
        return max(low * 100 // percent, low * 8 // 5)

    number, low = 0, 1
    while top(low) < size:
        number, low = number + 1, top(low) + 1
    found, largest = [], size * 100 // percent
    for band, start in ((number, low), (number + 1, top(low) + 1)):
        if start <= max(size, largest):
            most = 2 * top(start) * (100 - percent) // (100 + percent)
            k = (size + min(largest, top(start))) * (100 - percent) // (100 + percent)
            found.append((band, 2 * (most * 3 // 5 + 1), k))
    return found


def signatures(items: np.ndarray, size_bands: list[tuple[int, int, int]]) -> np.ndarray:
    """PartEnum signatures of a set of hashes."""
    found = []
    for band, parts, k in size_bands:
        if k == 0:  # only equal sets are similar enough
            continue
        mixed = mix(items)
        part = (mixed % np.uint64(parts)).astype(np.int64)
        sums = np.zeros(parts, dtype=np.uint64)
        np.add.at(sums, part, mix(mixed))
        every = mix(sums + mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)))
        # The fullest parts come first, in an order that all sets share.
        order = np.lexsort((every, -np.minimum(np.bincount(part, minlength=parts), 15)))
        found.append(every[order[: k + 1]])
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _sets(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, n_shingles, node) for every row; equal sets share the node."""

    @F.pandas_udf("n long, node long")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [(len(s), set_hash(s)) for s in (shingles(t, length) for t in texts)]
            yield pd.DataFrame(rows, columns=["n", "node"])

    return docs.select("doc_id", describe("text").alias("s")).select("doc_id", F.col("s.n").alias("n_shingles"), F.col("s.node").alias("node"))


def _candidate_edges(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """(a, b): nodes that share a signature, each linked to one node per signature."""

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """(signature, node, other). Within the batch a signature is handed on once; further nodes that
        have it come as an edge to that one, so that no signature is frequent after this step."""
        known: dict[int, list[tuple[int, int]]] = {}
        seen: set[int] = set()
        held: list[np.ndarray] = []
        nodes: list[int] = []

        def flush() -> pd.DataFrame:
            sig = np.concatenate(held)
            node = np.repeat(np.array(nodes, dtype=np.int64), [len(h) for h in held])
            order = np.argsort(sig, kind="stable")
            sig, node = sig[order], node[order]
            first = np.concatenate([[True], sig[1:] != sig[:-1]])
            other = node[first][np.cumsum(first) - 1]
            keep = first | (node != other)
            # Edges need no common place, so they are dealt out by their node.
            sig = np.where(first, sig, mix(node.view(np.uint64)))
            return pd.DataFrame({"signature": sig.view(np.int64), "node": node, "other": other})[keep]

        size = 0
        for pdf in batches:
            for text in pdf["text"]:
                items = shingles(text, length)
                node = set_hash(items)
                if node in seen or not len(items):
                    continue
                seen.add(node)
                if len(items) not in known:
                    known[len(items)] = bands(len(items), percent)
                sig = signatures(items, known[len(items)])
                if len(sig):
                    held.append(sig)
                    nodes.append(node)
                    size += len(sig)
                if size > _HELD:
                    yield flush()
                    held, nodes, size = [], [], 0
                    seen.clear()
        if held:
            yield flush()

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Edges from rows sorted by signature; a signature may go on in the next batch."""
        last_sig, last_node = None, None
        for pdf in batches:
            if not len(pdf):
                continue
            sig, node, other = (pdf[c].to_numpy() for c in ("signature", "node", "other"))
            first = np.concatenate([[sig[0] != last_sig], sig[1:] != sig[:-1]])
            heads = np.concatenate([[0 if last_node is None else last_node], node[first]])
            head = heads[np.cumsum(first)]
            last_sig, last_node = sig[-1], head[-1]
            a, b = np.concatenate([node, node]), np.concatenate([head, other])
            yield pd.DataFrame({"a": a[a != b], "b": b[a != b]}).drop_duplicates()

    rows = docs.select("text").mapInPandas(emit, "signature long, node long, other long")
    return rows.repartition("signature").sortWithinPartitions("signature").mapInPandas(link, "a long, b long")


def _forest(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links (100 * common >= percent * union) that connect all linked sets, found breadth first:
    each set is compared once with all others, by counting them along its items."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, item = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(item, kind="stable")
    holders, begin = owner[order], np.concatenate([[0], np.cumsum(np.bincount(item))])
    offset = np.concatenate([[0], np.cumsum(sizes)])
    reached, links = np.zeros(len(sets), dtype=bool), []
    for root in range(len(sets)):
        if reached[root]:
            continue
        reached[root] = True
        queue = [root]
        while queue and not reached.all():
            i = queue.pop()
            own = item[offset[i] : offset[i + 1]]
            n = begin[own + 1] - begin[own]
            at = np.repeat(begin[own] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
            common = np.bincount(holders[at], minlength=len(sets))
            new = np.flatnonzero((100 * common >= percent * (sizes[i] + sizes - common)) & ~reached)
            reached[new] = True
            links += [(i, int(j)) for j in new]
            queue += new.tolist()
    return links


def _verified_edges(docs: DataFrame, sets: DataFrame, groups: DataFrame, length: int, percent: int) -> DataFrame:
    """(a, b): nodes of a candidate group whose sets are similar enough, as spanning forests."""
    one = sets.join(groups, "node").groupBy("node", "component", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    blocks = groups.join(sets.select("node", "n_shingles").distinct(), "node").groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / _BLOCK).cast("int").alias("blocks")).checkpoint()  # so that the join can split a large component
    one = one.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # A block goes to every pair of blocks that it is part of.
    one = one.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "doc_id", "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        found = {set_hash(s): s for s in (shingles(t, length) for t in pdf["text"])}
        nodes = list(found)
        links = _forest(list(found.values()), percent)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    texts = only_documents(docs, one).join(one, "doc_id")
    return texts.groupBy("component", "low", "high").applyInPandas(compare, "a long, b long")


def jaccard_groups(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked if their sets of ``length``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more; ``component_id`` is the smallest doc_id that links lead to. Texts with
    fewer words have one shingle, of all their words. Null, empty and blank texts have none and are
    linked with nothing. Repeated rows stay, and share a component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sets = _sets(docs, length).checkpoint()
    candidates = components(_candidate_edges(docs, length, percent).distinct())
    linked = components(_verified_edges(docs, sets, candidates, length, percent))
    named = sets.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    # Written, so that the join shuffles both sides and can split a component that very many rows share.
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id")).checkpoint()
    found = named.join(least, "component")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
