"""Operators composed from DataFrame primitives: ordered scans, ranking, dedup, quantiles."""
