"""Table-in, table-out operators: CDC, incremental loads, skew-safe scans, checks."""
