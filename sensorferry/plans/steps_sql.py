"""DuckDB reference SQL for the queries in :mod:`sensorferry.plans.steps`."""

from sensorferry.plans import shared_sql as sql

SCAN_INDICES_MATCHING = "SELECT * FROM source_docs WHERE contains(hit_index, 'co2')"

WRITE_DUMPS = f"SELECT * FROM {sql.exported('')}"

EXPORT_INDICES = f"""
SELECT hit_index || '.json' AS file_name, count(*) AS documents
FROM {sql.exported("co2|leaf")} GROUP BY hit_index
"""

UNWRAP_SOURCE = f"""
SELECT hit_index, hit_id, {sql.extract_raw_fields("body", "$")} FROM ({SCAN_INDICES_MATCHING})
"""

REQUIRE_TIMESTAMP = "SELECT * FROM sensor_hits WHERE jptime <> '' OR utctime <> ''"

REQUIRE_ROOM = "SELECT * FROM sensor_hits WHERE number IS NOT NULL"

NORMALIZE_ROOM = f"""
SELECT upper(number) AS number, number AS spelling, count(*) AS hits
FROM ({REQUIRE_ROOM}) GROUP BY 1, 2
"""

UTC_TO_JST = """
SELECT number, jptime, utctime, utctime + INTERVAL 9 HOUR AS derived_jptime FROM stored_readings
"""

RESOLVE_EVENT_TIME = f"""
SELECT file_name, line_no, event_time, coalesce(jptime, '') = '' AS derived
FROM {sql.with_reject_reason("sensor_hits")} WHERE NOT malformed AND event_time IS NOT NULL
"""

RECONCILE_TEMPERATURE = f"""
SELECT file_name, line_no, coalesce(nullif(temp, 0), temperature) AS temp, temperature
FROM {sql.coerce_measurements("sensor_hits")}
"""

PROJECT_READINGS = f"SELECT file_name, line_no, {sql.FIELDS} FROM {sql.CLEANED_HITS}"

MERGE_DUPLICATES = f"SELECT * FROM {sql.merge_duplicates(sql.nan_to_null(sql.TARGET_DOCUMENTS), 'seq_no')}"

SCAN_READINGS = "SELECT * FROM stored_readings"

WRITE_READINGS = f"SELECT {sql.FIELDS} FROM {sql.upsert_into_stored('recent_readings')}"

FORMAT_TIMESTAMPS = f"""
SELECT number, jptime_text AS jptime, utctime_text AS utctime
FROM {sql.documents("stored_readings")}
"""

ROUTE_CONSTANT = "SELECT * REPLACE ('co2_modbus' AS index_name) FROM stored_readings"

SPARSE_DOCUMENTS = f"""
SELECT number, jptime, document AS body FROM {sql.documents("stored_readings", "index_name")}
"""

BULK_ACTIONS = f"""
SELECT op_type, target_index, sha256(number || '|' || {sql.format_iso("jptime")}) AS doc_id,
    number, jptime, document AS body
FROM {sql.documents("stored_readings")}
"""

BULK_WRITE = f"SELECT op_type, target_index, doc_id, body FROM ({BULK_ACTIONS})"

HIGH_WATER_MARK = f"SELECT {sql.LOWER_BOUND} AS utctime"

FILTER_SINCE = f"SELECT * FROM {sql.LIVE_UPLOADS}"

EARLIEST_SINCE = f"SELECT {sql.UPPER_BOUND} AS utctime"

FILTER_OPEN_INTERVAL = """
SELECT * FROM recent_readings
WHERE utctime > TIMESTAMP '2023-05-01' AND utctime < TIMESTAMP '2023-06-01'
"""

SELECT_GAP = f"SELECT * FROM recent_readings WHERE {sql.IN_GAP}"

COUNT_GAP = f"SELECT count(*) AS gap_rows FROM ({SELECT_GAP})"

ROUTE_BY_FILENAME = (
    f"SELECT file_name, line_no, hit_index, target_index FROM {sql.SENDABLE_LOGS}"
)

WRITE_VERBATIM = (
    f"SELECT 'index' AS op_type, target_index, body FROM {sql.SENDABLE_LOGS}"
)
