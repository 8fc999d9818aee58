"""DuckDB reference SQL for the queries in :mod:`sensorferry.plans.series`."""

from sensorferry.plans import shared_sql as sql

_PPM_SERIES = "(SELECT number, jptime, ppm FROM stored_readings WHERE isfinite(ppm))"
_BY_ROOM = "WINDOW by_room AS (PARTITION BY number ORDER BY jptime)"

_LATEST_VALUE = """arg_max(@, jptime) FILTER (isfinite(@)) AS @,
    max(jptime) FILTER (isfinite(@)) AS @_at"""

LATEST_READING_PER_ROOM = f"""
SELECT number, max(jptime) AS last_jptime, {sql.expand_template(_LATEST_VALUE, ["ppm", "temp", "rh"])}
FROM recent_readings GROUP BY number
"""

_ROLLUP_AT_GRAIN = """
SELECT number, '@' AS grain, date_trunc('@', jptime)::TIMESTAMP AS period_start,
    count(*) AS readings, count(*) FILTER (isfinite(ppm)) AS ppm_count,
    avg(ppm) FILTER (isfinite(ppm)) AS ppm_mean, min(ppm) FILTER (isfinite(ppm)) AS ppm_min,
    max(ppm) FILTER (isfinite(ppm)) AS ppm_max, avg(temp) FILTER (isfinite(temp)) AS temp_mean,
    avg(rh) FILTER (isfinite(rh)) AS rh_mean
FROM stored_readings GROUP BY 1, 2, 3
"""

ROOM_ROLLUPS = sql.expand_template(
    _ROLLUP_AT_GRAIN, ["hour", "day", "month"], "UNION ALL"
)

SENSOR_OUTAGES = f"""
SELECT *, epoch_us(gap_end) - epoch_us(gap_start) AS gap_us FROM (
    SELECT number, lag(jptime) OVER by_room AS gap_start, jptime AS gap_end
    FROM (SELECT number, jptime FROM stored_readings
        UNION SELECT number, jptime FROM recent_readings)
    {_BY_ROOM})
WHERE gap_end > gap_start + INTERVAL 30 MINUTE
"""

RESAMPLE_READINGS = f"""
WITH steps AS (
    SELECT *, lead(jptime) OVER by_room AS next_time, lead(ppm) OVER by_room AS next_ppm,
        time_bucket(INTERVAL 5 MINUTE, jptime) AS last_mark
    FROM {_PPM_SERIES} {_BY_ROOM})
SELECT number, jptime AS grid_time, ppm, false AS interpolated FROM steps WHERE jptime = last_mark
UNION ALL
SELECT number, mark, ppm + (next_ppm - ppm)
    * ((epoch_us(mark) - epoch_us(jptime)) / (epoch_us(next_time) - epoch_us(jptime))), true
FROM (
    SELECT *, unnest(range(last_mark + INTERVAL 5 MINUTE, next_time, INTERVAL 5 MINUTE)) AS mark
    FROM steps WHERE next_time <= jptime + INTERVAL 30 MINUTE)
"""

HIGH_CO2_EPISODES = f"""
WITH marked AS (
    SELECT *, CASE WHEN lag(ppm) OVER by_room > 1000
        AND jptime <= lag(jptime) OVER by_room + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
    FROM {_PPM_SERIES} {_BY_ROOM})
SELECT number, min(jptime) AS first_jptime, max(jptime) AS last_jptime, count(*) AS readings,
    max(ppm) AS peak_ppm, first(jptime ORDER BY ppm DESC, jptime) AS peak_at, avg(ppm) AS mean_ppm
FROM (SELECT *, sum(starts) OVER by_room AS episode FROM marked WHERE ppm > 1000 {_BY_ROOM})
GROUP BY number, episode
"""

FLAG_SENSOR_FAULTS = f"""
WITH placed AS (
    SELECT *, row_number() OVER by_room
            - row_number() OVER (PARTITION BY number, ppm ORDER BY jptime) AS run,
        list({{'at': jptime, 'value': ppm}})
            OVER (by_room ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS around
    FROM {_PPM_SERIES} {_BY_ROOM}),
examined AS (
    SELECT *, count(*) OVER (PARTITION BY number, ppm, run) >= 10 AS stuck,
        [n['value'] FOR n IN around
            IF abs(epoch_us(n['at']) - epoch_us(jptime)) BETWEEN 1 AND 3600000000] AS neighbours
    FROM placed)
SELECT * FROM (
    SELECT number, jptime, ppm,
        CASE WHEN len(neighbours) >= 3 THEN list_median(neighbours) END AS local_median,
        stuck, coalesce(abs(ppm - local_median) > 300, false) AS spike
    FROM examined)
WHERE stuck OR spike
"""

REPAIR_STALE_UTCTIME = """
WITH findings AS (
    SELECT number, jptime, utctime AS old_utctime, CASE
        WHEN utctime IS NULL THEN 'missing'
        WHEN utctime IN (
            SELECT utctime FROM stored_readings WHERE utctime = jptime - INTERVAL 9 HOUR)
        THEN 'borrowed' ELSE 'unexplained' END AS finding
    FROM stored_readings WHERE utctime IS DISTINCT FROM jptime - INTERVAL 9 HOUR)
SELECT *, if(finding = 'unexplained', old_utctime, jptime - INTERVAL 9 HOUR) AS new_utctime
FROM findings
"""

RECOVER_MISSING_ROOMS = f"""
WITH donors AS (
    SELECT ip, jptime, min(number) AS number FROM {sql.CLEANED_HITS}
    WHERE number <> '' AND ip <> '' GROUP BY ip, jptime),
roomless AS (SELECT * FROM {sql.with_reject_reason("sensor_hits")} WHERE reason = 'no_room' AND NOT malformed)
SELECT file_name, line_no, event_time AS jptime,
    arg_max(d.number, d.jptime) AS recovered_number, max(d.jptime) AS donor_jptime
FROM roomless r LEFT JOIN donors d
    ON d.ip = r.ip AND d.jptime BETWEEN event_time - INTERVAL 1 HOUR AND event_time
GROUP BY file_name, line_no, event_time
"""

MERGE_NEAR_DUPLICATES = f"""
WITH marked AS (
    SELECT *, if(jptime < lag(jptime) OVER by_room + INTERVAL 1 SECOND, 0, 1) AS starts
    FROM {sql.nan_to_null("stored_readings")} {_BY_ROOM})
SELECT number, min(jptime) AS jptime, {sql.first_non_null_aggregates("jptime")}, count(*) AS merged_rows
FROM (SELECT *, sum(starts) OVER by_room AS chain FROM marked {_BY_ROOM})
GROUP BY number, chain
"""

DEVICE_ROOM_HISTORY = """
WITH marked AS (
    SELECT ip, number, jptime,
        if(number = lag(number) OVER (PARTITION BY ip ORDER BY jptime, number), 0, 1) AS starts
    FROM stored_readings WHERE ip <> '' AND number <> '')
SELECT ip, span_no, number, min(jptime) AS valid_from, max(jptime) AS last_seen,
    lead(min(jptime)) OVER (PARTITION BY ip ORDER BY span_no) AS valid_to, count(*) AS readings
FROM (
    SELECT *, (sum(starts) OVER (PARTITION BY ip ORDER BY jptime, number))::BIGINT AS span_no
    FROM marked)
GROUP BY ip, span_no, number
"""

ROOM_DEVICE_GROUPS = """
WITH RECURSIVE seen AS (
    SELECT DISTINCT upper(number) AS number, nullif(ip, '') AS ip FROM sensor_hits
    WHERE number <> ''),
reachable(number, other) AS (
    SELECT number, number FROM seen
    UNION
    SELECT reachable.number, b.number
    FROM reachable JOIN seen a ON a.number = reachable.other JOIN seen b ON b.ip = a.ip)
SELECT reachable.number, min(other) AS group_id, count(DISTINCT other) AS group_rooms,
    count(DISTINCT ip) AS group_devices
FROM reachable JOIN seen ON seen.number = other GROUP BY reachable.number
"""
