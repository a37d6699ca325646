"""DataFrame operators: changelog tables, as-of joins, scans, windows, compaction."""
