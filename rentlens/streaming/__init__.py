"""Structured Streaming forms of ingest, scoring and monitoring.

Sinks are written per micro-batch into ``batch_id=<n>`` folders with overwrite,
so a batch replayed after a failure replaces its own output instead of adding
to it; readers of the sink exclude the current batch when deciding what is new.
"""
