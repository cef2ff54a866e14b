"""Structured Streaming jobs: stateful enrichment of the orders stream, routed sinks,
de-duplication, upserts, windows, sessions and stream-stream joins."""
