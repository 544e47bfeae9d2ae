"""The audit of ingest commits against a plain count and against its own totals."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidewater.plans.commits import COMMIT_LOG, appended_by_commit, audit_ingest_commits, covered_by_commits
from tidewater.sources.tables import TOPIC, load
from tidewater.sources.topic import accepted, decoded_messages, read_landed

LOG = "commit_id bigint, partition_no int, first_offset bigint, last_offset bigint, committed_at timestamp, launch string"


def plain_audit(messages, log):
    accepts = {(p, o): ok for p, o, ok in messages}
    covers, when = {}, {}
    for commit, partition, first, last, at, _ in log:
        when[commit] = at
        covers.setdefault(commit, set())
        if None not in (partition, first, last):
            covers[commit] |= {key for key in accepts if key[0] == partition and first <= key[1] <= last}
    seen, out = set(), {}
    for commit in sorted(covers, key=lambda c: (when[c], c)):
        good = {key for key in covers[commit] if accepts[key]}
        out[commit] = (len(covers[commit]), len(good), len(covers[commit]) - len(good), len(good & seen))
        seen |= covers[commit]
    return out


def test_counts_match_a_plain_audit(spark):
    rng = random.Random(5)
    start = datetime(2026, 3, 1)
    messages = [(p, o, (p + o) % 5 > 0) for p in range(3) for o in range(0, 30_000, 37)]
    log = []
    for commit in range(40):
        at = start + timedelta(minutes=rng.randrange(20))
        for _ in range(rng.randrange(1, 4)):
            first = rng.randrange(32_000)
            log.append((commit, rng.randrange(3), first, first + rng.choice([0, 50, 3_000, 20_000]), at, "a"))
    # Repeated rows, a commit beyond all messages, and ranges without an end or a partition.
    log += log[:10]
    log += [(90, 0, 10**12, 10**12 + 5, start, "b"), (91, 1, 0, None, start, "b"), (92, None, 0, 9, start, "b")]
    found = appended_by_commit(
        spark.createDataFrame(messages + messages[:50], "partition_no int, msg_offset bigint, is_accepted boolean"),
        spark.createDataFrame(log, LOG),
    ).collect()
    assert {r.commit_id: (r.n_messages, r.n_accepted, r.n_rejected, r.n_repeated) for r in found} == plain_audit(messages, log)
    assert len(found) == 43


def test_first_appends_add_up_to_the_distinct_messages(spark, tiny):
    audit = audit_ingest_commits(spark, tiny)
    assert audit.where("n_accepted + n_rejected <> n_messages").isEmpty()
    # The log's first launch and its relaunch together cover the whole topic.
    total = audit.agg(F.sum(F.col("n_accepted") - F.col("n_repeated"))).first()[0]
    assert total == accepted(decoded_messages(spark, tiny)).count()


def test_the_log_is_not_broadcast(spark, tiny):
    covered = covered_by_commits(read_landed(spark, tiny, TOPIC), load(spark, tiny, COMMIT_LOG))
    plan = covered._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_small_messages_are_not_gathered_in_few_tasks(spark, tiny):
    covered = covered_by_commits(read_landed(spark, tiny, TOPIC), load(spark, tiny, COMMIT_LOG))
    assert covered.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
