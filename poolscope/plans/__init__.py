"""Jobs over the store: loads, backfills, refreshes, backtests and compaction."""
