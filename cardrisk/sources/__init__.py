"""Sources and sinks: raw tables, the state dimension, export files and snapshots."""

from cardrisk.sources.tables import (
    append_batch,
    latest_snapshot,
    publish_snapshot,
    read_appended,
    read_raw_transactions,
    read_snapshot,
    read_states,
)

__all__ = [
    "append_batch",
    "latest_snapshot",
    "publish_snapshot",
    "read_appended",
    "read_raw_transactions",
    "read_snapshot",
    "read_states",
]
