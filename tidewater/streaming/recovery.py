"""Recovery of rejected messages that are complete but badly written.

Messages that the decoder rejects wait in a quarantine table.  Recovery reads them again
with a few repairs: an object may stand alone in an array, single quotes may take the place
of double ones, and a timestamp may have a space for its ``T`` or count seconds since 1970.
What can be read then goes to the readings table; the rest stays in quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.decode import decode, parse_local_timestamp, parse_object, value_kind
from tidewater.schema import MESSAGE_KEY, QUARANTINE_SCHEMA, READING_COLUMNS
from tidewater.session import apply_decoder_conf
from tidewater.sources import catalog, versions
from tidewater.sources.tables import TOPIC
from tidewater.sources.topic import decoded_messages
from tidewater.streaming.ingest import run_namespace

# What the records of commits call this job.
RECOVERY = "recovery"

# Greatest number read as seconds since 1970: the first second of the year 2100.
LAST_SECOND = 4_102_444_800

ARRAY_START_PATTERN = r"^[ \t\n\r]*\["

# A local date-time with a space between date and time.
SPACED_PATTERN = r"^(\d{4}-\d\d-\d\d) (?=\d\d:)"


def only_element(text: Column) -> Column:
    """The object that stands alone in the array with which ``text`` begins, else NULL."""
    array = F.when(text.rlike(ARRAY_START_PATTERN), F.try_parse_json(text))
    first = F.try_variant_get(array, "$[0]", "variant")
    alone = F.try_variant_get(array, "$[1]", "variant").isNull() & value_kind(first).startswith("OBJECT")
    return F.when(alone, first)


def parse_leniently(text: Column) -> Column:
    """The message in ``text``, also from an array of one or with single quotes for double ones."""
    requoted = F.replace(text, F.lit("'"), F.lit('"'))
    return F.coalesce(parse_object(text), only_element(text), parse_object(requoted), only_element(requoted))


def parse_time_leniently(value: Column, kind: Column, text: Column) -> Column:
    """A local date-time, also with a space for its ``T`` or as whole seconds since 1970."""
    seconds = F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
    counted = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.coalesce(
        parse_local_timestamp(value, kind, F.regexp_replace(text, SPACED_PATTERN, "$1T")),
        F.when(seconds.between(0, LAST_SECOND), counted),
    )


def read_again(rejects: DataFrame) -> DataFrame:
    """Rejected messages decoded with repairs.

    ``still`` is the reason why a message can't be read even so; it is NULL, and the five
    reading columns are filled, if it can.
    """
    apply_decoder_conf(rejects.sparkSession)
    columns = QUARANTINE_SCHEMA.names
    again = decode(
        rejects.withColumnRenamed("reason", "_reason"), "value_text", keep=(*columns[:-1], "_reason"),
        parse=parse_leniently, parse_time=parse_time_leniently,
    )
    return again.withColumnsRenamed({"reason": "still", "_reason": "reason"})


def recover_rejected(spark: SparkSession, quarantine: str, table: str) -> DataFrame:
    """Move the readings that can be recovered from the table ``quarantine`` to ``table``.

    Returns the messages recovered, each with its original reason.  Only messages set aside
    since the last run are read for this.  The readings are appended in one commit that notes
    how far the quarantine was read, so no later or repeated run appends them again, not even
    after a failure between the two tables' commits.
    """
    log, readings = versions.commit_log(spark, quarantine), versions.commit_log(spark, table)
    last, known = log.last(), readings.last()
    seen = readings.commit(known)["writers"].get(RECOVERY, -1) if known >= 0 else -1
    commits = [log.commit(number) for number in range(seen + 1, last + 1)]
    # Commits that also remove folders only rewrite messages that came earlier.
    fresh = [folder for commit in commits if not commit["removed"] for folder in commit["added"]]
    again = read_again(versions.read_folders(spark, fresh, QUARANTINE_SCHEMA))
    recovered = again.where("still is null").select(*MESSAGE_KEY, "reason", *READING_COLUMNS)
    if fresh:
        versions.append(spark, table, recovered.select(*READING_COLUMNS), RECOVERY, RECOVERY, last)
    if fresh or (last >= 0 and log.commit(last)["kind"] != RECOVERY):
        unread = lambda rows: read_again(rows).where("still is not null").select(*QUARANTINE_SCHEMA.names)
        versions.rewrite(spark, quarantine, unread, RECOVERY)
    return recovered


def set_aside(spark: SparkSession, quarantine: str, messages: DataFrame) -> None:
    """Append the rejected ones of decoded ``messages``, which have their ``value_text``, to a quarantine table."""
    rejects = messages.where("reason is not null").select(*QUARANTINE_SCHEMA.names)
    versions.append(spark, quarantine, rejects, "quarantine")


def create_quarantine(spark: SparkSession, name: str, location: str) -> None:
    """Ensure that the quarantine table ``name`` exists; an existing one keeps its rows."""
    ddl = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in QUARANTINE_SCHEMA)
    catalog.create_table_if_absent(spark, name, location, ddl)


def recover_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set the landed topic's rejected messages aside, then recover those that are only badly written."""
    namespace, root = run_namespace(spark, "recover")
    table, quarantine = (catalog.qualified(namespace, name) for name in ("readings", "rejects"))
    catalog.create_table_if_absent(spark, table, f"{root}/table")
    create_quarantine(spark, quarantine, f"{root}/rejects")
    # Accepted texts, nearly all of the topic, are not carried along.
    text = {"value_text": lambda: F.when(F.col("reason").isNotNull(), F.col("_text"))}
    set_aside(spark, quarantine, decoded_messages(spark, data_dir, TOPIC, extra=text))
    return recover_rejected(spark, quarantine, table)
