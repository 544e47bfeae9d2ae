"""Expected-result SQL (DuckDB dialect) for topic queries that need no decoding, used to test them.

Each constant runs over a view named ``sensor_messages``.  Broker times are
returned as UTC wall-clock timestamps.
"""

PARTITION_OFFSET_SUMMARY = """
SELECT partition_no, count(*) AS n_rows, count(DISTINCT msg_offset) AS n_messages,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS missing_offsets,
       min(broker_ts) AT TIME ZONE 'UTC' AS first_broker_ts, max(broker_ts) AT TIME ZONE 'UTC' AS last_broker_ts
FROM sensor_messages GROUP BY partition_no
"""

MISSING_OFFSET_RUNS = """
WITH o AS (SELECT DISTINCT partition_no, msg_offset FROM sensor_messages),
     p AS (SELECT partition_no, lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS a,
                  msg_offset AS b FROM o)
SELECT partition_no, a + 1 AS gap_first, b - 1 AS gap_last, b - a - 1 AS gap_size
FROM p WHERE b > a + 1
"""

LOADER_COPIES = """
SELECT partition_no, msg_offset, min(broker_ts) AT TIME ZONE 'UTC' AS broker_ts, count(*) AS n_copies
FROM sensor_messages GROUP BY partition_no, msg_offset HAVING count(*) >= 2
"""

IDENTICAL_PAYLOAD_GROUPS = """
WITH m AS (SELECT DISTINCT partition_no, msg_offset, broker_ts, value FROM sensor_messages
           WHERE value IS NOT NULL AND octet_length(value) > 0),
     g AS (SELECT partition_no, msg_offset,
                  count(*) OVER (PARTITION BY value) AS n_messages,
                  epoch_ms(max(broker_ts) OVER (PARTITION BY value))
                    - epoch_ms(min(broker_ts) OVER (PARTITION BY value)) AS span_ms,
                  row_number() OVER (PARTITION BY value ORDER BY broker_ts, partition_no, msg_offset) AS rn
           FROM m)
SELECT partition_no AS first_partition_no, msg_offset AS first_offset, n_messages, CAST(span_ms AS BIGINT) AS span_ms
FROM g WHERE rn = 1 AND n_messages >= 2
"""


# The statements below run over a view ``decoded_messages``: one row per distinct
# message with partition_no, msg_offset, broker_ts (UTC), reason, the five reading
# columns, n_copies (landed rows), n_bytes, zone_suffix, kind_<key> per reading key
# and json_keys (the top-level keys of an object payload).

REJECTIONS_PER_REASON = """
SELECT reason, count(*) AS n_messages, count(*) / (SELECT count(*) FROM decoded_messages) AS share
FROM decoded_messages WHERE reason IS NOT NULL GROUP BY reason
"""

REJECTED_SHARE_PER_BROKER_HOUR = """
SELECT date_trunc('hour', broker_ts) AS hour_start, count(*) AS n_messages, count(reason) AS n_rejected,
       count(reason) / count(*) AS rejected_share
FROM decoded_messages GROUP BY 1
"""

VOLUME_PER_BROKER_HOUR = """
SELECT date_trunc('hour', broker_ts) AS hour_start, sum(n_copies) AS n_rows, count(*) AS n_messages,
       sum(n_bytes) AS n_bytes, count(*) FILTER (WHERE reason IS NULL) AS n_accepted, count(reason) AS n_rejected
FROM decoded_messages GROUP BY 1
"""

FIRST_ARRIVAL_PER_READING = """
SELECT device_id, event_ts, temperature, humidity, record_id, partition_no, msg_offset
FROM (SELECT *, row_number() OVER (PARTITION BY device_id, event_ts, record_id
                                   ORDER BY broker_ts, partition_no, msg_offset) AS rn
      FROM decoded_messages WHERE reason IS NULL)
WHERE rn = 1
"""

TOPIC_AGAINST_TABLE_PER_DEVICE_DAY = """
WITH t AS (SELECT device_id, CAST(event_ts AS DATE) AS event_date, count(*) AS n_topic
           FROM decoded_messages WHERE reason IS NULL GROUP BY 1, 2),
     s AS (SELECT device_id, CAST(event_ts AS DATE) AS event_date, count(*) AS n_table
           FROM device_readings WHERE device_id IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(t.device_id, s.device_id) AS device_id, coalesce(t.event_date, s.event_date) AS event_date,
       coalesce(n_topic, 0) AS n_topic, coalesce(n_table, 0) AS n_table,
       coalesce(n_table, 0) - coalesce(n_topic, 0) AS diff
FROM t FULL OUTER JOIN s ON t.device_id = s.device_id AND t.event_date = s.event_date
"""

_LAG = "(epoch_us(broker_ts) - epoch_us(event_ts)) / 1000000.0"

MESSAGES_LATER_THAN_SIX_HOURS = f"""
SELECT partition_no, msg_offset, device_id, event_ts, broker_ts, {_LAG} AS lag_seconds
FROM decoded_messages WHERE reason IS NULL AND {_LAG} > 21600
"""

ARRIVAL_LAG_PER_DEVICE = f"""
SELECT device_id, count(*) AS n_messages, min({_LAG}) AS min_lag, quantile_cont({_LAG}, 0.5) AS median_lag,
       max({_LAG}) AS max_lag
FROM decoded_messages WHERE reason IS NULL GROUP BY device_id
"""

OUT_OF_ORDER_PER_DEVICE = """
WITH a AS (SELECT device_id, event_ts,
                  max(event_ts) OVER (PARTITION BY device_id ORDER BY broker_ts, partition_no, msg_offset
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
           FROM decoded_messages WHERE reason IS NULL)
SELECT device_id, count(*) AS n_messages, count(*) FILTER (WHERE prior > event_ts) AS n_out_of_order,
       max(CASE WHEN prior > event_ts THEN (epoch_us(prior) - epoch_us(event_ts)) / 1000000.0 END)
         AS max_delay_seconds
FROM a GROUP BY device_id
"""

ZONE_SUFFIXES_PER_DEVICE = """
SELECT device_id, zone_suffix, count(*) AS n_messages
FROM decoded_messages WHERE reason IS NULL GROUP BY 1, 2
"""

JSON_KINDS_PER_FIELD = """
SELECT field, json_kind, count(*) AS n_messages FROM (
  UNPIVOT (SELECT kind_device_id AS device_id, kind_timestamp AS "timestamp", kind_temperature AS temperature,
                  kind_humidity AS humidity, kind_record_id AS record_id
           FROM decoded_messages WHERE reason IS NULL)
  ON device_id, "timestamp", temperature, humidity, record_id INTO NAME field VALUE json_kind)
GROUP BY 1, 2
"""

DEVICE_IDS_DIFFERING_IN_CASE_OR_SPACE = """
WITH r AS (SELECT device_id AS raw_id, count(*) AS n_messages FROM decoded_messages
           WHERE reason IS NULL GROUP BY 1),
     n AS (SELECT *, lower(trim(raw_id, ' ' || chr(9) || chr(13) || chr(10))) AS norm_id FROM r)
SELECT norm_id, raw_id, n_messages FROM n
WHERE norm_id IN (SELECT norm_id FROM n GROUP BY norm_id HAVING count(*) >= 2)
"""

PAYLOADS_OVER_1024_BYTES = """
SELECT partition_no, msg_offset, n_bytes, device_id, reason FROM decoded_messages WHERE n_bytes > 1024
"""

TOP_LEVEL_KEY_INVENTORY = """
SELECT json_key, count(*) AS n_messages, min(broker_ts) AS first_seen
FROM (SELECT broker_ts, unnest(json_keys) AS json_key FROM decoded_messages WHERE json_keys IS NOT NULL)
GROUP BY 1
"""

CLOCK_OFFSET_PER_DEVICE = f"""
SELECT device_id, count(*) AS n_messages, quantile_cont(-{_LAG}, 0.5) AS median_offset_seconds,
       CAST(round(quantile_cont(-{_LAG}, 0.5) / 3600.0) AS INTEGER) AS utc_offset_hours
FROM decoded_messages WHERE reason IS NULL GROUP BY device_id
"""
