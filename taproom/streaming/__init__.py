"""Structured Streaming jobs: continuous bronze landing, per-snapshot gold
counts, API status windows and task failure alerts.

Status windows are appended once final, with still-open windows read from
the checkpointed state. The other results are kept as an upsert log: each micro-batch writes its changed rows
into its own ``batch_id=N`` partition (replaced if the batch is replayed
after a restart, so nothing is counted twice), and the current result is the
newest logged row per key.
"""
