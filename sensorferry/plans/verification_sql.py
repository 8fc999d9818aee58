"""DuckDB reference SQL for the queries in :mod:`sensorferry.plans.verification`."""

from sensorferry.plans import shared_sql as sql

CUTOVER_BOUNDS = f"""
WITH classes AS (
    SELECT CASE WHEN utctime IS NULL THEN 'none' WHEN utctime <= {sql.LOWER_BOUND} THEN 'before'
        WHEN utctime >= {sql.UPPER_BOUND} THEN 'after' WHEN {sql.IN_GAP} THEN 'gap' END AS class
    FROM recent_readings)
SELECT {sql.LOWER_BOUND} AS lower_bound, {sql.UPPER_BOUND} AS upper_bound,
    count(*) FILTER (class = 'none') AS no_utctime,
    count(*) FILTER (class = 'before') AS before_gap,
    count(*) FILTER (class = 'after') AS after_gap,
    count(*) FILTER (class = 'gap') AS gap_rows
FROM classes
"""

FIND_MISSED_READINGS = f"""
SELECT * FROM (
    SELECT number, jptime, utctime, CASE WHEN utctime IS NULL THEN 'no_utctime'
        WHEN utctime <= {sql.LOWER_BOUND} THEN 'late'
        WHEN utctime >= {sql.UPPER_BOUND} THEN 'after_cutover' END AS cause
    FROM recent_readings)
ANTI JOIN stored_readings USING (number, jptime)
ANTI JOIN {sql.TARGET_DOCUMENTS} USING (number, jptime)
WHERE cause IS NOT NULL
"""

_IN_OVERLAP_RANGE = """jptime BETWEEN (SELECT min(jptime) FROM recent_readings)
    AND (SELECT max(jptime) FROM stored_readings)"""

SNAPSHOT_DIFF = f"""
SELECT number, jptime, difference, CASE WHEN difference = 'changed' THEN names END AS changed_fields
FROM (
    SELECT number, jptime, CASE WHEN r.jptime IS NULL THEN 'only_stored'
            WHEN s.jptime IS NULL THEN 'only_recent' ELSE 'changed' END AS difference,
        concat_ws(',', {sql.expand_template("CASE WHEN s.@ IS DISTINCT FROM r.@ THEN '@' END")}) AS names
    FROM (SELECT * FROM {sql.nan_to_null("stored_readings")} WHERE {_IN_OVERLAP_RANGE}) s
    FULL JOIN (SELECT * FROM {sql.nan_to_null("recent_readings")} WHERE {_IN_OVERLAP_RANGE}) r
    USING (number, jptime))
WHERE difference <> 'changed' OR names <> ''
"""

RECONCILE_DAILY_COUNTS = f"""
WITH known AS (
    SELECT number, jptime FROM stored_readings UNION SELECT number, jptime FROM recent_readings),
held AS (SELECT number, jptime, count(*) AS copies FROM {sql.TARGET_DOCUMENTS} GROUP BY 1, 2)
SELECT number, jptime::DATE AS reading_day, count(known.jptime) AS expected,
    coalesce(sum(copies), 0)::BIGINT AS delivered,
    count(*) FILTER (held.jptime IS NULL) AS missing,
    count(*) FILTER (known.jptime IS NULL) AS unexpected,
    coalesce(sum(copies - 1), 0)::BIGINT AS repeats
FROM known FULL JOIN held USING (number, jptime) GROUP BY 1, 2
"""

_FIELD_DIFF_TEMPLATE = """
SELECT seq_no, '@' AS field_name, number, jptime,
    CASE WHEN sent.@ IS NULL THEN 'lost' WHEN kept.@ IS NULL THEN 'invented'
        ELSE 'altered' END AS difference
FROM sent JOIN kept USING (number, jptime) WHERE sent.@ IS DISTINCT FROM kept.@
"""
_COMPARED_FIELDS = ["temp", "utctime", "rh", "ip", "ppm", "temperature", "data", "ms"]

VERIFY_PUBLISHED_VALUES = f"""
WITH sent AS {sql.nan_to_null(sql.TARGET_DOCUMENTS)}, kept AS {sql.nan_to_null("stored_readings")}
{sql.expand_template(_FIELD_DIFF_TEMPLATE, _COMPARED_FIELDS, "UNION ALL")}
"""

AUDIT_SAMPLE = f"""
SELECT *, count(*) OVER stratum AS stratum_rows
FROM (SELECT number, jptime, sha256(number || '|' || {sql.format_iso("jptime")}) AS ticket
    FROM stored_readings)
WINDOW stratum AS (PARTITION BY number, date_trunc('month', jptime))
QUALIFY row_number() OVER (stratum ORDER BY ticket) <= 5
"""

SUMMARIZE_BULK_ERRORS = """
SELECT hit_index, status, failure.kind AS kind, count(*) AS entries,
    count(DISTINCT (upper(number), jptime))
        FILTER (number IS NOT NULL AND jptime IS NOT NULL) AS readings,
    count(DISTINCT upper(number)) AS rooms, min(jptime) AS first_jptime, max(jptime) AS last_jptime
FROM bulk_errors GROUP BY 1, 2, 3
"""

LATE_UPLOAD_REPORT = f"""
SELECT room AS number, count(*) AS uploads, count(*) FILTER (utctime < mark) AS late_uploads,
    greatest(max(epoch_us(mark) - epoch_us(utctime)), 0) AS max_lateness_us,
    max(utctime) AS high_water_mark
FROM (
    SELECT upper(number) AS room, utctime, max(utctime) OVER (PARTITION BY upper(number)
        ORDER BY seq_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM {sql.LIVE_UPLOADS} WHERE number IS NOT NULL)
GROUP BY room
"""
