"""Expected-result SQL (DuckDB dialect) for the readings-table queries, used to test them.

Each constant is a plain SQL statement over a view named ``device_readings``
and states what the query of the same purpose in :mod:`tidewater.plans.readings`
returns.
"""

MEAN_TEMPERATURE_PER_DEVICE = """
SELECT device_id, avg(temperature) AS avg_temperature
FROM device_readings GROUP BY device_id
"""

ROW_COUNT = "SELECT count(*) AS row_count FROM device_readings"

HUMIDITY_PROFILE_PER_DEVICE = """
SELECT device_id, count(*) AS n_rows, count(humidity) AS n_humidity,
       min(humidity) AS min_humidity, max(humidity) AS max_humidity,
       avg(humidity) AS avg_humidity, stddev_samp(humidity) AS sd_humidity
FROM device_readings GROUP BY device_id
"""

FIRST_LAST_SEEN_PER_DEVICE = """
SELECT device_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS n_rows
FROM device_readings GROUP BY device_id
"""

DEVICES_PER_DAY = """
SELECT CAST(event_ts AS DATE) AS event_date, count(DISTINCT device_id) AS n_devices, count(*) AS n_rows
FROM device_readings WHERE event_ts IS NOT NULL GROUP BY 1
"""

ROLLUP_DEVICE_DAY_TOTAL = """
SELECT CASE grouping(event_date, device_id) WHEN 0 THEN 'device_day' WHEN 1 THEN 'day' ELSE 'total' END AS level,
       event_date, device_id, count(*) AS n_rows, avg(temperature) AS avg_temperature
FROM (SELECT *, CAST(event_ts AS DATE) AS event_date FROM device_readings)
GROUP BY ROLLUP (event_date, device_id)
"""

TEN_BUSIEST_DEVICES = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, device_id) AS INTEGER) AS rank, device_id, n_rows
FROM (SELECT device_id, count(*) AS n_rows FROM device_readings
      WHERE device_id IS NOT NULL GROUP BY device_id ORDER BY n_rows DESC, device_id LIMIT 10)
"""

HUNDRED_HOTTEST_READINGS = """
SELECT CAST(row_number() OVER (ORDER BY temperature DESC, event_ts ASC NULLS LAST, device_id ASC NULLS LAST,
                               record_id ASC NULLS LAST, humidity ASC NULLS LAST) AS INTEGER) AS rank,
       device_id, event_ts, temperature, humidity, record_id
FROM device_readings WHERE temperature IS NOT NULL
ORDER BY rank LIMIT 100
"""

DEVICE_HOUR_STATS = """
SELECT device_id, date_trunc('hour', event_ts) AS window_start,
       date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS n_rows, avg(temperature) AS avg_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(humidity) AS avg_humidity
FROM device_readings WHERE event_ts IS NOT NULL GROUP BY 1, 2, 3
"""

SLIDING_HOUR_MEAN_EVERY_15_MINUTES = """
SELECT device_id, window_start, count(*) AS n_rows, avg(temperature) AS avg_temperature
FROM (SELECT device_id, temperature,
             time_bucket(INTERVAL 15 MINUTE, event_ts) - k * INTERVAL 15 MINUTE AS window_start
      FROM device_readings, range(4) AS t(k) WHERE event_ts IS NOT NULL)
GROUP BY 1, 2
"""

ONE_DEGREE_HISTOGRAM = """
SELECT CAST(floor(temperature) AS BIGINT) AS bin_low, count(*) AS n_rows, count(DISTINCT device_id) AS n_devices
FROM device_readings WHERE temperature IS NOT NULL GROUP BY 1
"""

FLEET_HOUR_SUMMARY = """
SELECT date_trunc('hour', event_ts) AS hour_start, count(DISTINCT device_id) AS n_devices, count(*) AS n_rows,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity
FROM device_readings WHERE event_ts IS NOT NULL GROUP BY 1
"""

DEVICES_BY_MEAN_TEMPERATURE_RANK = """
SELECT device_id, avg_temperature,
       CAST(dense_rank() OVER (ORDER BY round(avg_temperature, 6) DESC) AS INTEGER) AS temp_rank
FROM (SELECT device_id, avg(temperature) AS avg_temperature FROM device_readings
      WHERE device_id IS NOT NULL AND temperature IS NOT NULL GROUP BY device_id)
"""

TEMPERATURE_HUMIDITY_CORRELATION = """
SELECT device_id, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND var_pop(temperature) > 0 AND var_pop(humidity) > 0
            THEN corr(temperature, humidity) END AS corr
FROM device_readings
WHERE device_id IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL
GROUP BY device_id
"""

TEMPERATURE_FOUR_SIGMA_OUTLIERS = """
WITH r AS (SELECT * FROM device_readings WHERE device_id IS NOT NULL AND temperature IS NOT NULL),
     m AS (SELECT device_id, avg(temperature) AS mu, stddev_pop(temperature) AS sd FROM r GROUP BY device_id)
SELECT r.device_id, event_ts, temperature, humidity, record_id, (temperature - mu) / sd AS z
FROM r JOIN m ON r.device_id = m.device_id
WHERE sd > 0 AND abs(temperature - mu) > 4 * sd
"""

DAILY_TEMPERATURE_EXTREMES = """
WITH r AS (SELECT device_id, event_ts, CAST(event_ts AS DATE) AS event_date, temperature FROM device_readings
           WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND temperature IS NOT NULL),
     g AS (SELECT device_id, event_date, min(temperature) AS min_temperature, max(temperature) AS max_temperature
           FROM r GROUP BY 1, 2)
SELECT g.device_id, g.event_date, g.min_temperature, g.max_temperature, min(r.event_ts) AS max_ts
FROM g JOIN r ON r.device_id = g.device_id AND r.event_date = g.event_date AND r.temperature = g.max_temperature
GROUP BY 1, 2, 3, 4
"""

NEWEST_READING_PER_DEVICE = """
SELECT device_id, event_ts, temperature, humidity, record_id
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC, record_id DESC NULLS LAST,
                                   temperature DESC NULLS LAST, humidity DESC NULLS LAST) AS rn
      FROM device_readings WHERE device_id IS NOT NULL AND event_ts IS NOT NULL)
WHERE rn = 1
"""

DEVICES_SILENT_OVER_A_DAY = """
WITH r AS (SELECT * FROM device_readings WHERE device_id IS NOT NULL AND event_ts IS NOT NULL),
     ref AS (SELECT max(event_ts) AS m FROM r)
SELECT device_id, last_ts, hours_silent FROM (
  SELECT device_id, max(event_ts) AS last_ts,
         (epoch_us((SELECT m FROM ref)) - epoch_us(max(event_ts))) / 3600000000.0 AS hours_silent
  FROM r GROUP BY device_id)
WHERE hours_silent > 24
"""

_ORDER = "PARTITION BY device_id ORDER BY event_ts, record_id NULLS FIRST, temperature NULLS FIRST, humidity NULLS FIRST"

TEMPERATURE_CHANGE_SINCE_PREVIOUS = f"""
SELECT device_id, event_ts, record_id, temperature,
       lag(temperature) OVER w AS prev_temperature, temperature - lag(temperature) OVER w AS delta
FROM device_readings WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW w AS ({_ORDER})
"""

FIVE_READING_MOVING_MEAN = f"""
SELECT device_id, event_ts, record_id, temperature,
       avg(temperature) OVER ({_ORDER} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS moving_avg
FROM device_readings WHERE device_id IS NOT NULL AND event_ts IS NOT NULL
"""

_COUNTER_STEPS = f"""
SELECT device_id, event_ts, lag(record_id) OVER ({_ORDER}) AS prev_record_id, record_id
FROM device_readings WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND record_id IS NOT NULL
"""

COUNTER_FALLS = f"SELECT * FROM ({_COUNTER_STEPS}) WHERE record_id < prev_record_id"

COUNTER_JUMPS = f"""
SELECT *, record_id - prev_record_id - 1 AS n_missing FROM ({_COUNTER_STEPS})
WHERE record_id > prev_record_id + 1
"""

SILENCES_OVER_AN_HOUR = """
WITH t AS (SELECT DISTINCT device_id, event_ts FROM device_readings
           WHERE device_id IS NOT NULL AND event_ts IS NOT NULL),
     p AS (SELECT device_id, lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS gap_start,
                  event_ts AS gap_end FROM t)
SELECT device_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1000000.0 AS gap_seconds
FROM p WHERE epoch_us(gap_end) - epoch_us(gap_start) > 3600000000
"""

SESSIONS_SPLIT_BY_30_MINUTE_SILENCE = """
WITH r AS (SELECT device_id, event_ts, temperature FROM device_readings
           WHERE device_id IS NOT NULL AND event_ts IS NOT NULL),
     f AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                            OR epoch_us(event_ts) - epoch_us(lag(event_ts) OVER w) >= 1800000000
                          THEN 1 ELSE 0 END AS starts
           FROM r WINDOW w AS (PARTITION BY device_id ORDER BY event_ts)),
     g AS (SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY event_ts, starts DESC
                                      ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_rows,
       avg(temperature) AS avg_temperature
FROM g GROUP BY device_id, sid
"""

HOURLY_GRID = """
WITH points AS (
    SELECT device_id, event_ts, avg(temperature) AS t, avg(humidity) AS h
    FROM device_readings
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND isfinite(temperature) AND isfinite(humidity)
    GROUP BY ALL
), pairs AS (
    SELECT *, lead(event_ts) OVER w AS next_ts, lead(t) OVER w AS next_t, lead(h) OVER w AS next_h
    FROM points WINDOW w AS (PARTITION BY device_id ORDER BY event_ts)
), between_points AS (
    SELECT *, unnest(generate_series(date_trunc('hour', event_ts) + INTERVAL 1 HOUR, next_ts, INTERVAL 1 HOUR)) AS hour_ts
    FROM pairs WHERE next_ts <= event_ts + INTERVAL 6 HOUR
)
SELECT device_id, event_ts AS hour_ts, t AS temperature, h AS humidity
FROM points WHERE event_ts = date_trunc('hour', event_ts)
UNION ALL
SELECT device_id, hour_ts, t + (next_t - t) * share, h + (next_h - h) * share
FROM (
    SELECT *, (epoch_us(hour_ts) - epoch_us(event_ts)) / (epoch_us(next_ts) - epoch_us(event_ts)) AS share
    FROM between_points WHERE hour_ts < next_ts
)
"""

OUT_OF_RANGE_STRETCHES = """
WITH moments AS (
    SELECT device_id, event_ts, count(*) FILTER (temperature < 15 OR temperature > 35) AS n_outside,
        min(temperature) FILTER (temperature < 15 OR temperature > 35) AS low,
        max(temperature) FILTER (temperature < 15 OR temperature > 35) AS high
    FROM device_readings
    WHERE device_id IS NOT NULL AND event_ts IS NOT NULL AND temperature IS NOT NULL AND NOT isnan(temperature)
    GROUP BY ALL
), numbered AS (
    SELECT *, lead(event_ts) OVER w AS next_ts, count(*) FILTER (n_outside = 0) OVER w AS stretch
    FROM moments WINDOW w AS (PARTITION BY device_id ORDER BY event_ts)
)
SELECT device_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, arg_max_null(next_ts, event_ts) AS back_ts,
    sum(n_outside)::BIGINT AS n_rows, min(low) AS min_temperature, max(high) AS max_temperature
FROM numbered WHERE n_outside > 0 GROUP BY device_id, stretch
"""
