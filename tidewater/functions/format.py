"""Rendering readings as text: the debug line and the JSON message encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _time_parts(ts: Column) -> tuple[Column, Column, Column]:
    """A zoneless time as ``yyyy-MM-ddTHH:mm``, its seconds and its six fraction digits.

    Taken from the cast to text: ``date_format`` would go through the session time zone.
    """
    text = ts.cast("string")
    base = F.concat(F.substring_index(text, " ", 1), F.lit("T"), F.substring(F.substring_index(text, " ", -1), 1, 5))
    clock = F.substring_index(text, " ", -1)
    return base, F.substring(clock, 7, 2), F.rpad(F.substring(clock, 10, 6), 6, "0")


def local_datetime_text(ts: Column | str) -> Column:
    """A zoneless time as ``yyyy-MM-ddTHH:mm``, then ``:ss`` unless seconds and fraction are
    zero, then a fraction of 3 or 6 digits, the fewest that hold it exactly."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    base, seconds, micros = _time_parts(ts)
    fraction = (
        F.when(micros == "000000", F.lit(""))
        .when(F.substring(micros, 4, 3) == "000", F.concat(F.lit("."), F.substring(micros, 1, 3)))
        .otherwise(F.concat(F.lit("."), micros))
    )
    tail = F.when((seconds == "00") & (micros == "000000"), F.lit("")).otherwise(
        F.concat(F.lit(":"), seconds, fraction)
    )
    return F.concat(base, tail)


def one_decimal_text(x: Column | str) -> Column:
    """A double with exactly one decimal, rounded half away from zero from its shortest
    decimal form; NaN and infinities print as NaN, Infinity and -Infinity."""
    x = F.col(x) if isinstance(x, str) else x
    # Digits and exponent of the shortest form; a decimal holds 38 digits, and a double
    # of 1e16 or more is whole, so its digits only need zeros after them.
    text = x.cast("string")
    exponent = F.coalesce(F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    digits = F.regexp_replace(F.substring_index(text, "E", 1), r"^-|\.0$|\.", "")
    whole = F.concat(
        F.when(x < 0, "-").otherwise(""),
        F.rpad(digits, (exponent + 1).cast("int"), F.lit("0")),
        F.lit(".0"),
    )
    # Under 0.01 everything rounds to zero; else at most 17 digits follow the point.
    small = F.when(F.abs(x) < 0.01, F.lit("0.0")).otherwise(text).try_cast("decimal(38,20)")
    rounded = F.when(F.abs(x) >= 1e16, whole).otherwise(F.round(small, 1).cast("decimal(38,1)").cast("string"))
    return (
        F.when(F.isnan(x), F.lit("NaN"))
        .when(x == float("inf"), F.lit("Infinity"))
        .when(x == float("-inf"), F.lit("-Infinity"))
        .otherwise(rounded)
    )


def debug_line(
    device_id: str = "device_id",
    event_ts: str = "event_ts",
    temperature: str = "temperature",
    record_id: str = "record_id",
) -> Column:
    """``DEBUG POJO: ID=<device>, TS=<time>, Temp=<t.t>, RecordID=<id>`` for one reading."""
    return F.concat(
        F.lit("DEBUG POJO: ID="),
        F.col(device_id),
        F.lit(", TS="),
        local_datetime_text(event_ts),
        F.lit(", Temp="),
        one_decimal_text(temperature),
        F.lit(", RecordID="),
        F.col(record_id).cast("string"),
    )


def json_number(x: Column) -> Column:
    """A double as JSON text that parses back to the same bits.

    Spark's double-to-text cast is round-trip exact.  Negative zero gets an
    exponent so that JSON readers that keep exact decimals still read a signed
    double; NaN and infinities, which JSON numbers cannot express, are written
    as the strings the decoder reads back as those values; NULL is ``null``.
    """
    text = x.cast("string")
    return (
        F.when(x.isNull(), F.lit("null"))
        .when(F.isnan(x), F.lit('"NaN"'))
        .when(x == float("inf"), F.lit('"Infinity"'))
        .when(x == float("-inf"), F.lit('"-Infinity"'))
        .when(text == "-0.0", F.lit("-0.0E0"))
        .otherwise(text)
    )


def reading_message(
    device_id: str = "device_id",
    event_ts: str = "event_ts",
    temperature: str = "temperature",
    humidity: str = "humidity",
    record_id: str = "record_id",
) -> Column:
    """A reading as one JSON object with the five wire keys; NULLs are written as JSON null.

    The device id is escaped as JSON requires (Unicode kept), the timestamp
    keeps all six fraction digits, and doubles are written so that they parse
    back to the same bits.
    """
    minute, second, micros = _time_parts(F.col(event_ts))
    head = F.to_json(
        F.struct(
            F.col(device_id).alias("device_id"),
            F.concat(minute, F.lit(":"), second, F.lit("."), micros).alias("timestamp"),
        ),
        {"ignoreNullFields": "false"},
    )
    open_head = head.substr(F.lit(1), F.length(head) - 1)
    return F.concat(
        open_head,
        F.lit(',"temperature":'),
        json_number(F.col(temperature)),
        F.lit(',"humidity":'),
        json_number(F.col(humidity)),
        F.lit(',"record_id":'),
        F.coalesce(F.col(record_id).cast("string"), F.lit("null")),
        F.lit("}"),
    )
