"""Structured Streaming jobs over the sensor topic.

``delivery`` hands each micro-batch's new messages to sinks exactly once,
``ingest`` is the ingest job with its quarantine and debug side outputs and
the table operations built on its layout, and ``aggregates`` keeps results up
to date from the stream.
"""
