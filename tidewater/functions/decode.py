"""Column expressions that decode sensor messages into typed readings.

The decoder is lenient in a precise way.  A message must be a JSON object that
holds the five keys ``device_id``, ``timestamp``, ``temperature``, ``humidity``
and ``record_id``; a missing key rejects it, while a JSON ``null`` counts as
present and coerces to a default.  Values are coerced like this:

* ``device_id``: strings as they are, numbers and booleans as their text,
  ``null`` as the text ``'null'``, objects and arrays as ``''``.
* ``temperature``, ``humidity``: numbers, and strings holding numbers, give
  their value; ``true`` gives 1.0; anything else 0.0.
* ``record_id``: as above, truncated toward zero; anything else 0.
* ``timestamp``: an ISO-8601 local date-time string ``yyyy-MM-ddTHH:mm[:ss[.f]]``
  with an optional ``Z`` or ``+hh:mm[:ss]`` offset and ``[zone]``; the offset is
  dropped, not applied, and the fraction is cut to microseconds.

A rejected message carries the first failure as ``reason``: ``malformed_json``,
``missing_<key>`` or ``bad_timestamp``.  Every expression here is a built-in
Spark function, so decoding runs inside whole-stage code generation with no
Python on the data path, in batch and streaming queries alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.schema import READING_COLUMNS, READING_FIELDS

# A local date-time with optional seconds and fraction (group 1), followed by an
# optional zone suffix (group 2): 'Z', an offset, and an optional bracketed zone name.
TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[Tt]\d\d:\d\d(?::\d\d(?:\.\d{0,9})?)?)"
    r"((?:[Zz]|[+-]\d\d:\d\d(?::\d\d)?)(?:\[[^\]]+\])?)?\z"
)

# Text that a JSON object may start with: optional JSON white space, then '{'.
OBJECT_START_PATTERN = r"^[ \t\n\r]*\{"

# Numeric words that Spark's cast accepts but the decoder treats as non-numbers;
# only 'NaN' and 'Infinity' with an optional sign are numeric words for the decoder.
_SPARK_ONLY_NUMERIC_WORD = r"(?i)^[ \t\n\r]*[+-]?(inf|infinity|nan)[ \t\n\r]*$"
_DECODER_NUMERIC_WORD = r"^[ \t\n\r]*[+-]?(Infinity|NaN)[ \t\n\r]*$"

REASON_MALFORMED = "malformed_json"
REASON_BAD_TIMESTAMP = "bad_timestamp"


def payload_text(value: Column | str = "value") -> Column:
    """The message bytes as UTF-8 text, invalid sequences replaced by U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def parse_object(text: Column) -> Column:
    """The message as a variant when its text begins with a JSON object, else NULL.

    Text after the object is ignored and a repeated key keeps its last value
    (the latter needs ``spark.sql.variant.allowDuplicateKeys``).
    """
    return F.when(text.rlike(OBJECT_START_PATTERN), F.try_parse_json(text))


def field_value(doc: Column, key: str) -> Column:
    """The raw variant under a top-level key: NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(doc, f"$.{key}", "variant")


def json_kind(value: Column) -> Column:
    """The JSON kind of a variant value: string, number, boolean, null, object or array."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(kind == "VOID", "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def value_kind(value: Column) -> Column:
    """Spark's type name of a variant value: VOID, BOOLEAN, STRING, BIGINT, DECIMAL(p,s), DOUBLE, OBJECT<...>, ..."""
    return F.schema_of_variant(value)


def value_text(value: Column) -> Column:
    """A variant value read as text (a string as is, a number or boolean as its text)."""
    return F.try_variant_get(value, "$", "string")


def coerce_text(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """Any JSON value as text, the way the decoder reads ``device_id``.

    ``kind`` and ``text`` may pass :func:`value_kind` and :func:`value_text` of
    ``value`` when they are already computed.
    """
    kind = value_kind(value) if kind is None else kind
    text = value_text(value) if text is None else text
    return (
        F.when(kind == "VOID", F.lit("null"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(""))
        # A number written with a fraction or exponent reads as a double's text; whole
        # numbers beyond 64 bits keep their digits.
        .when(
            kind.startswith("DECIMAL") & ~kind.rlike(r"\((19|[23][0-9]),0\)$"),
            F.try_variant_get(value, "$", "double").cast("string"),
        )
        .otherwise(text)
    )


def _string_is_decoder_non_number(kind: Column, text: Column) -> Column:
    return (kind == "STRING") & text.rlike(_SPARK_ONLY_NUMERIC_WORD) & ~text.rlike(_DECODER_NUMERIC_WORD)


def coerce_double(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """Any JSON value as a double, defaulting to 0.0, the way the decoder reads measurements."""
    kind = value_kind(value) if kind is None else kind
    text = value_text(value) if text is None else text
    as_double = F.try_variant_get(value, "$", "double")
    return F.when(_string_is_decoder_non_number(kind, text), F.lit(0.0)).otherwise(
        F.coalesce(as_double, F.lit(0.0))
    )


def coerce_long(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """Any JSON value as a long, truncated toward zero and defaulting to 0."""
    kind = value_kind(value) if kind is None else kind
    text = value_text(value) if text is None else text
    exact = F.try_variant_get(value, "$", "bigint")
    through_double = F.try_variant_get(value, "$", "double").try_cast("bigint")
    return F.when(_string_is_decoder_non_number(kind, text), F.lit(0).cast("bigint")).otherwise(
        F.coalesce(exact, through_double, F.lit(0).cast("bigint"))
    )


def timestamp_parts(
    value: Column, kind: Column | None = None, text: Column | None = None
) -> tuple[Column, Column]:
    """(local date-time text, zone suffix text) of a timestamp value, NULLs when unusable."""
    kind = value_kind(value) if kind is None else kind
    text = value_text(value) if text is None else text
    text = F.when(kind == "STRING", text)
    matches = text.rlike(TIMESTAMP_PATTERN)
    local = F.when(matches, F.regexp_extract(text, TIMESTAMP_PATTERN, 1))
    suffix = F.when(matches, F.regexp_extract(text, TIMESTAMP_PATTERN, 2))
    return local, suffix


def parse_local_timestamp(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """A strict ISO-8601 local date-time; any zone is dropped, never applied."""
    local, _ = timestamp_parts(value, kind, text)
    return F.upper(local).try_cast("timestamp_ntz")


def zone_suffix(value: Column) -> Column:
    """The zone text written after the time ('' when none), as the decoder discards it."""
    _, suffix = timestamp_parts(value)
    return suffix


def _value(key: str) -> str:
    return f"_v_{key}"


def decode(
    df: DataFrame,
    value: str = "value",
    keep: tuple[str, ...] = (),
    extra: dict[str, Callable[[], Column]] | None = None,
    parse: Callable[[Column], Column] = parse_object,
    parse_time: Callable[[Column, Column, Column], Column] = parse_local_timestamp,
) -> DataFrame:
    """Decode the payload column of ``df`` into ``reason`` and the five reading columns.

    ``keep`` lists input columns carried through.  ``extra`` maps output names to
    functions building further columns from the parsed message, which is
    available as the column ``_doc`` (a variant; NULL unless the text begins
    with a JSON object), its top-level values as ``_v_<key>``, its text as
    ``_text`` and its length in bytes as ``_bytes`` (0 for a NULL payload).  Rejected
    messages get NULL in all five reading columns.  ``parse`` and ``parse_time`` may
    read texts and timestamps more leniently than usual.  Works on streaming frames too.

    The work is staged so that each costly step runs once per message: the
    payload is parsed once, behind a generator so that later filters cannot be
    pushed below it and re-run the parse; each key is looked up once; and the
    coercions read those looked-up values.
    """
    extra = extra or {}
    keys = [key for key, _, _ in READING_FIELDS]
    texted = df.select(
        *keep,
        payload_text(value).alias("_text"),
        F.coalesce(F.octet_length(value), F.lit(0)).cast("bigint").alias("_bytes"),
    )
    parsed = texted.select(
        *keep,
        "_bytes",
        F.inline(F.array(F.struct(F.col("_text"), parse(F.col("_text")).alias("_doc")))),
    )
    looked_up = parsed.select(
        *keep, "_bytes", "_text", "_doc", *[field_value(F.col("_doc"), key).alias(_value(key)) for key in keys]
    )
    kinded = looked_up.select(
        "*",
        *[value_kind(F.col(_value(key))).alias(f"_k_{key}") for key in keys],
        *[value_text(F.col(_value(key))).alias(f"_s_{key}") for key in keys],
    )

    def parts(key: str) -> tuple[Column, Column, Column]:
        return F.col(_value(key)), F.col(f"_k_{key}"), F.col(f"_s_{key}")

    typed = kinded.select(
        "*",
        coerce_text(*parts("device_id")).alias("_device_id"),
        parse_time(*parts("timestamp")).alias("_event_ts"),
        coerce_double(*parts("temperature")).alias("_temperature"),
        coerce_double(*parts("humidity")).alias("_humidity"),
        coerce_long(*parts("record_id")).alias("_record_id"),
    )

    reason = F.when(F.col("_doc").isNull(), F.lit(REASON_MALFORMED))
    for key in keys:
        reason = reason.when(F.col(_value(key)).isNull(), F.lit(f"missing_{key}"))
        if key == "timestamp":
            reason = reason.when(F.col("_event_ts").isNull(), F.lit(REASON_BAD_TIMESTAMP))
    with_reason = typed.select("*", reason.alias("reason"))
    ok = F.col("reason").isNull()
    return with_reason.select(
        *keep,
        "reason",
        *[F.when(ok, F.col(f"_{name}")).alias(name) for name in READING_COLUMNS],
        *[fn().alias(name) for name, fn in extra.items()],
    )
