"""Keeping report results current as source rows arrive.

* ``latest`` -- streaming "latest row per key" tables, upserted per batch.
* ``ingest`` -- streaming typed loads with a quarantine.
* ``incremental`` -- the credit report merged batch by batch.
* ``jobs`` -- runnable ``(spark, source)`` entry points.
"""
