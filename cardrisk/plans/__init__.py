"""Multi-step jobs: loads, full refreshes, incremental merges and the
per-query job functions that read a data folder."""
