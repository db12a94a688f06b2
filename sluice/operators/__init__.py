"""DataFrame operators: scans, windows, lateness, patterns, enrichment, CDC."""
