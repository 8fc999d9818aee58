"""DuckDB reference SQL for the queries in :mod:`sensorferry.plans.cleaning`."""

from sensorferry.plans import shared_sql as sql

CLEAN_READINGS = f"SELECT * FROM {sql.merge_duplicates(sql.CLEANED_HITS)}"

RESUME_CLEANING = (
    f"SELECT * FROM {sql.upsert_into_stored(sql.merge_duplicates(sql.CLEANED_HITS))}"
)

UPSERT_FILL_NULLS = f"SELECT * FROM {sql.upsert_into_stored('recent_readings')}"

UNIFIED_HISTORY = f"""
WITH everything AS (
    SELECT {sql.FIELDS}, 1 AS source, 0 AS seq_no FROM stored_readings
    UNION ALL SELECT {sql.FIELDS}, 2, 0 FROM recent_readings
    UNION ALL SELECT {sql.FIELDS}, 3, seq_no FROM {sql.TARGET_DOCUMENTS})
SELECT number, jptime, {sql.first_non_null_aggregates("source, seq_no")},
    concat_ws(',', min('stored') FILTER (source = 1), min('recent') FILTER (source = 2),
        min('target') FILTER (source = 3)) AS origins
FROM {sql.nan_to_null("everything")} GROUP BY number, jptime
"""

NORMALIZE_TIMESTAMPS = f"""
SELECT *, {sql.format_iso("event_time")} AS event_text FROM (
    SELECT file_name, line_no, jp AS jptime, utc AS utctime, malformed,
        CASE WHEN NOT malformed THEN event_time END AS event_time
    FROM {sql.with_reject_reason("sensor_hits")})
"""

LOCALIZE_TIMESTAMPS = f"""
SELECT file_name, line_no,
    {sql.instant("jptime", 9)} AS jp_instant, {sql.instant("utctime", 0)} AS utc_instant
FROM sensor_hits
"""

COERCE_MEASUREMENTS = f"""
SELECT file_name, line_no, temp, rh, ppm, temperature,
    CASE WHEN temp IS NULL OR temp = 0 THEN temperature ELSE temp END AS reconciled_temp,
    coalesce(temp, temperature) AS temp_keeping_zero
FROM {sql.coerce_measurements("sensor_hits")}
"""

QUARANTINE_HITS = f"""
SELECT file_name, line_no, hit_id, number, jptime, utctime, reason
FROM {sql.with_reject_reason("sensor_hits")} WHERE reason IS NOT NULL
"""

_ORDERED_HITS = f"""(
    SELECT *, row_number() OVER so_far = 1 AS is_first,
        {sql.expand_template("@ IS NOT NULL AND count(@) OVER so_far = 1", separator=" OR ")} AS supplies
    FROM {sql.CLEANED_HITS}
    WINDOW so_far AS (PARTITION BY number, jptime ORDER BY file_name, line_no))"""

CLEANING_FUNNEL = f"""
WITH classes AS (
    SELECT file_name, CASE WHEN reason LIKE 'bad%' THEN 'bad_time' ELSE reason END AS class
    FROM {sql.with_reject_reason("sensor_hits")} WHERE reason IS NOT NULL
    UNION ALL
    SELECT file_name,
        CASE WHEN is_first THEN 'inserted' WHEN supplies THEN 'filled' ELSE 'redundant' END
    FROM {_ORDERED_HITS})
SELECT file_name, count(*) AS hits,
    count(*) FILTER (class = 'no_time') AS no_time,
    count(*) FILTER (class = 'no_room') AS no_room,
    count(*) FILTER (class = 'bad_time') AS bad_time,
    count(*) FILTER (class = 'inserted') AS inserted,
    count(*) FILTER (class = 'filled') AS filled,
    count(*) FILTER (class = 'redundant') AS redundant
FROM classes GROUP BY file_name
"""

_FIELD_CONFLICTS_TEMPLATE = """
SELECT number, jptime, '@' AS field_name, count(DISTINCT @) AS distinct_values,
    first(file_name ORDER BY file_name, line_no) AS winner_file,
    first(line_no ORDER BY file_name, line_no) AS winner_line,
    count(*) FILTER (@ <> winner) AS overruled
FROM (
    SELECT *, first(@) OVER (PARTITION BY number, jptime ORDER BY file_name, line_no) AS winner
    FROM hits WHERE @ IS NOT NULL)
GROUP BY number, jptime HAVING distinct_values > 1
"""

MERGE_CONFLICTS = f"""
WITH hits AS MATERIALIZED {sql.CLEANED_HITS}
{sql.expand_template(_FIELD_CONFLICTS_TEMPLATE, separator="UNION ALL")}
"""

MERGE_LINEAGE = f"""
SELECT number, jptime, count(*) AS hits, count(DISTINCT file_name) AS file_count,
    min(file_name) AS first_file, min(line_no) FILTER (is_first) AS first_line,
    {sql.expand_template("min(file_name) FILTER (@ IS NOT NULL) AS @_file", ["temp", "rh", "ppm"])},
    count(*) FILTER (supplies) AS suppliers
FROM {_ORDERED_HITS} GROUP BY number, jptime
"""

_FIELD_TEXTS_TEMPLATE = (
    "SELECT '@' AS field_name, @ AS raw_text, number FROM sensor_hits"
)

RANK_UNPARSED_MEASUREMENTS = f"""
SELECT field_name,
    (row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, raw_text))::INT AS place,
    raw_text, count(*) AS hits, count(DISTINCT upper(number)) AS rooms
FROM ({sql.expand_template(_FIELD_TEXTS_TEMPLATE, sql.MEASUREMENTS, " UNION ALL ")})
WHERE raw_text IS NOT NULL AND {sql.number("raw_text")} IS NULL
GROUP BY field_name, raw_text QUALIFY place <= 10
"""

DEVICE_CLOCK_AUDIT = f"""
WITH skews AS (
    SELECT ip, epoch_us({sql.instant("jptime", 9)}) - epoch_us({sql.instant("utctime", 0)}) AS skew
    FROM sensor_hits WHERE ip <> '')
SELECT ip, count(*) AS hits, count(*) FILTER (abs(skew) >= 1000000) AS hits_off,
    first(skew ORDER BY times DESC, skew) FILTER (abs(skew) >= 1000000) AS usual_skew_us,
    max(abs(skew)) AS max_abs_skew_us
FROM (SELECT *, count(*) OVER (PARTITION BY ip, skew) AS times FROM skews WHERE skew IS NOT NULL)
GROUP BY ip
"""
