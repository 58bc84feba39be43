"""Structured Streaming jobs that ingest the feeds and incrementally maintain sets, aggregates and alerts.

Late data is never dropped. A job produces the same tables regardless of how a feed is split into files
or the order in which they are processed, and it can be stopped and restarted at any point.
"""
