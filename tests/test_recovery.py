"""Recovery of badly written messages from quarantine."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidewater.schema import MESSAGE_SCHEMA
from tidewater.sources import catalog
from tidewater.sources.topic import decoded_landing, decoded_messages
from tidewater.session import apply_decoder_conf, new_run_dir
from tidewater.streaming import recovery

AT = datetime(2026, 3, 5, 6, 7, 8)


def message(time: str = '"2026-03-05T06:07:08"') -> str:
    return '{"device_id": "d", "timestamp": %s, "temperature": 1.5, "humidity": 2, "record_id": 3}' % time


# Made up: badly written messages, with the event time that recovery finds.
TEXTS = [
    (f"[{message()}]", AT),
    (f" [{message()}] trailing", AT),
    (f"[{message()}, 1]", None),
    (f"[{message()}, null]", None),
    ("[[1]]", None),
    ("[]", None),
    (message().replace('"', "'"), AT),
    (f"[{message()}]".replace('"', "'"), AT),
    (message('"2026-03-05 06:07:08"'), AT),
    (message('"2026-03-05 06:07:08.25+07:00"'), AT.replace(microsecond=250000)),
    (message('"2026-03-05  06:07:08"'), None),
    (message('"2026-02-30 06:07:08"'), None),
    (message("0"), datetime(1970, 1, 1)),
    (message("1772690828"), AT),
    (message("4102444800"), datetime(2100, 1, 1)),
    (message("4102444801"), None),
    (message("1772690828.0"), None),
    (message("1.772690828e9"), None),
    (message("-1"), None),
    (message('"1772690828"'), None),
    (message("null"), None),
    (message()[:-10], None),
    ('{"device_id": "d"}', None),
    ("", None),
    (None, None),
]


@pytest.fixture
def tables(spark):
    root, namespace = new_run_dir(spark, "recovery"), f"recovery_{uuid.uuid4().hex[:8]}"
    catalog.ensure_namespace(spark, namespace, f"{root}/warehouse")
    catalog.create_table_if_absent(spark, f"{namespace}.readings", f"{root}/readings")
    recovery.create_quarantine(spark, f"{namespace}.rejects", f"{root}/rejects")
    return f"{namespace}.rejects", f"{namespace}.readings"


def decoded(spark, texts: list, first: int = 0):
    apply_decoder_conf(spark)
    rows = [(0, first + i, AT, text.encode() if text is not None else None) for i, text in enumerate(texts)]
    return decoded_landing(spark.createDataFrame(rows, MESSAGE_SCHEMA), {"value_text": lambda: F.col("_text")})


def test_what_is_recovered_moves_once(spark, tables):
    quarantine, table = tables
    assert recovery.recover_rejected(spark, quarantine, table).isEmpty()
    recovery.set_aside(spark, quarantine, decoded(spark, [message(), *(text for text, _ in TEXTS)]))
    assert spark.table(quarantine).count() == len(TEXTS)
    found = {row.msg_offset - 1: row for row in recovery.recover_rejected(spark, quarantine, table).collect()}
    assert {i: row.event_ts for i, row in found.items()} == {i: at for i, (_, at) in enumerate(TEXTS) if at}
    assert {tuple(row)[5:] for row in found.values()} == {(1.5, 2.0, 3)}
    assert found[0].reason == "malformed_json" and found[8].reason == "bad_timestamp"
    left = {i + 1 for i, (_, at) in enumerate(TEXTS) if not at}
    stays = lambda: {row.msg_offset for row in spark.table(quarantine).collect()}
    assert stays() == left and spark.table(table).count() == len(found)
    # Nothing new; then one more of each kind.
    assert recovery.recover_rejected(spark, quarantine, table).isEmpty()
    assert stays() == left and spark.table(table).count() == len(found)
    recovery.set_aside(spark, quarantine, decoded(spark, [f"[{message()}]", "x"], first=100))
    assert [row.msg_offset for row in recovery.recover_rejected(spark, quarantine, table).collect()] == [100]
    assert stays() == left | {101} and spark.table(table).count() == len(found) + 1


def test_failure_between_the_commits_repeats_nothing(spark, tables, monkeypatch):
    quarantine, table = tables
    recovery.set_aside(spark, quarantine, decoded(spark, [f"[{message()}]", "x"]))

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patch:
        patch.setattr(recovery.versions, "rewrite", fail)
        with pytest.raises(OSError):
            recovery.recover_rejected(spark, quarantine, table)
    assert spark.table(quarantine).count() == 2
    recovery.recover_rejected(spark, quarantine, table)
    assert spark.table(quarantine).count() == 1 and spark.table(table).count() == 1


def test_landed_topic(spark, tiny):
    found = recovery.recover_rejected_messages(spark, tiny)
    rejected = decoded_messages(spark, tiny).where("reason is not null")
    keys = ["partition_no", "msg_offset", "reason"]
    assert 0 < found.count() == found.join(rejected, keys, "left_semi").count() < rejected.count()
