"""DataFrame operators: ordered scans, as-of lookups, routing, windows and joins."""
