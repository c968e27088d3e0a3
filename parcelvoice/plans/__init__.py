"""Jobs that write to the warehouse: per-layer loads, the daily refresh and incremental merges."""
