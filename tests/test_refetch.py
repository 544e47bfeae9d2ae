"""Statuses of messages fetched twice equal those of comparing both complete fetches."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.streaming import refetch


def plain_statuses(spark, data_dir):
    fetches = []
    for name in ("sensor_messages", "sensor_messages_next"):
        rows = spark.read.parquet(f"{data_dir}/{name}.parquet").collect()
        fetches.append({(row.partition_no, row.msg_offset): (row.broker_ts, row.value) for row in rows})
    first, second = fetches
    low = {}
    for partition, offset in second:
        low[partition] = min(offset, low.get(partition, offset))
    found = {}
    for key in first.keys() | second.keys():
        if key not in first:
            found[key] = "new"
        elif key in second:
            found[key] = "confirmed" if first[key] == second[key] else "altered"
        else:
            found[key] = "missing" if key[0] in low and key[1] > low[key[0]] else "earlier"
    return found


def test_statuses_however_the_fetches_arrive(spark, tiny, tmp_path):
    first, second = (spark.read.parquet(f"{tiny}/{name}.parquet") for name in ("sensor_messages", "sensor_messages_next"))
    low = dict(map(tuple, second.groupBy("partition_no").agg(F.min("msg_offset")).collect()))
    low_offset = F.create_map(*(F.lit(x) for pair in low.items() for x in pair))[F.col("partition_no")]
    # Altered, lost and emptied messages are made up for the test; one partition was not fetched again.
    overlap = F.col("msg_offset") - low_offset
    second = second.where((overlap % 7 != 3) & (F.col("partition_no") != 2)).withColumn(
        "value", F.when(F.col("partition_no") == 3, F.lit(b"other")).when(F.col("partition_no") == 4, F.lit(None)).otherwise(F.col("value"))
    )
    ahead = F.col("msg_offset") <= low_offset + 8
    for name, parts in (("sensor_messages", [first.where(ahead), first.where(~ahead)]), ("sensor_messages_next", [second.where(ahead), second.where(~ahead)])):
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
    expected = plain_statuses(spark, str(tmp_path))
    assert set(expected.values()) == {"confirmed", "altered", "missing", "earlier", "new"}
    for files in (1, 100):
        rows = refetch.confirm_refetched_messages_stream(spark, str(tmp_path), files).collect()
        assert len(rows) == len(expected) and {(row.partition_no, row.msg_offset): row.status for row in rows} == expected
