"""Streaming jobs: producer, consumer, store ingestion and live monitors.

Each ``start_*`` function starts and returns checkpointed queries; ``runner.supervise_queries``
waits for them. They can be stopped at any point and restarted without losing or duplicating rows
in their tables.
"""
