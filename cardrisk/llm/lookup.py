"""Keep or drop the documents of a list of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.session import ensure_checkpoint_dir

#: Up to this many ids (8 bytes each) are sent to every task; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _join(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ensure_checkpoint_dir(docs.sparkSession)
    ids = ids.select("doc_id").distinct().checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how).select(*docs.columns)


def only_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is among ``ids``."""
    return _join(docs, ids, "left_semi")


def without_documents(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not among ``ids``; rows with a null doc_id stay."""
    return _join(docs, ids, "left_anti")
