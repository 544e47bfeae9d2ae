"""tidewater: a PySpark engine for device-telemetry ingest and analytics.

Sensors publish JSON readings to a message topic.  tidewater decodes those
messages with lenient, well-defined coercion rules, appends the accepted
readings to a catalog table with restart-safe delivery, sets rejects aside
with a reason, and answers analytical questions over the topic and the table.

Everything is expressed with DataFrames, Spark SQL and Structured Streaming;
the same transforms serve batch and streaming input.
"""

__version__ = "0.1.0"
