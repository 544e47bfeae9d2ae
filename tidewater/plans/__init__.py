"""Batch questions over the readings table and the landed topic.

``readings`` (statistics, windows, ordered per-device scans over the stored
table), ``topic`` (decoding outcomes, volume, offsets, copies, payload keys),
``arrivals`` (latency, lateness, arrival order, clock offsets), ``sketches``
(approximate distinct counts, quantiles, heavy hitters), ``reconcile`` (topic
against table, de-duplication of readings), ``decoding`` (each decoder step on
its own), ``maintenance`` (rewrites, exports, backfill, schema evolution).
``readings_sql`` and ``topic_sql`` state the expected results as SQL for tests.
"""
