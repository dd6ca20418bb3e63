"""Structured Streaming jobs that keep warehouse tables up to date.

Corrections arrive weeks late and must still be applied, so no job uses a watermark. State is stored in keyed
tables instead of the state store: each micro-batch is upserted by version, and the affected groups are
recomputed. Both steps are idempotent, so Spark's at-least-once batch delivery gives exactly-once results,
regardless of batch boundaries and arrival order.
"""
