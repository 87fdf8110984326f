"""Structured Streaming jobs. Late payments are never dropped unless the caller sets a lateness limit.

State is kept in Spark's state store, so a micro-batch's cost depends on its rows and affected keys, not on the length
of the history. Rows are pre-aggregated within each task, so a hot account key produces only a few partial aggregates.
Each micro-batch commits its changed rows under its batch ID, which makes replays idempotent.
"""
