"""DataFrame-to-DataFrame operators: legs, ledger scans, as-of lookups, rolling windows, summaries."""
