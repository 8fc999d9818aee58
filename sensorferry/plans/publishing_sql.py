"""DuckDB reference SQL for the queries in :mod:`sensorferry.plans.publishing`."""

from sensorferry.plans import shared_sql as sql


def _cleaned_export(documents: str) -> str:
    hits = f"(SELECT hit_index, hit_id, {sql.extract_raw_fields('body', '$')} FROM {documents})"
    return sql.merge_duplicates(sql.clean_hits(hits), order="hit_index, hit_id")


_UNPUBLISHED_READINGS = (
    f"stored_readings ANTI JOIN {sql.TARGET_DOCUMENTS} USING (number, jptime)"
)

PUBLISH_READINGS = sql.build_publish_query("stored_readings")

ROUTE_BY_YEAR = f"""
SELECT * EXCLUDE (jptime_text, utctime_text)
FROM {sql.documents("stored_readings", "if(year(jptime) < 2023, '2022_co2', '2023_co2')")}
"""

RESUME_PUBLISH = sql.build_publish_query(f"(SELECT * FROM {_UNPUBLISHED_READINGS})")

REPLAY_FAILED_DOCUMENTS = sql.build_publish_query(f"""(
    WITH errors AS (
        SELECT upper(number) AS number, jptime, status FROM bulk_errors
        WHERE hit_index = 'co2_modbus')
    SELECT * FROM {_UNPUBLISHED_READINGS}
    SEMI JOIN (SELECT * FROM errors WHERE status IN (429, 503)) USING (number, jptime)
    ANTI JOIN (SELECT * FROM errors WHERE status = 400) USING (number, jptime))""")

DEDUPE_TARGET = f"""
SELECT seq_no, 'delete' AS op_type, hit_index, hit_id, first(hit_id) OVER same AS kept_hit_id
FROM target_readings WHERE number IS NOT NULL AND jptime IS NOT NULL
WINDOW same AS (PARTITION BY hit_index, upper(number), jptime, {sql.expand_template("@")} ORDER BY seq_no)
QUALIFY row_number() OVER same > 1
"""

BACKFILL_GAP = sql.build_publish_query(
    f"(SELECT * FROM recent_readings WHERE {sql.IN_GAP})"
)

BACKFILL_GAP_PER_ROOM = sql.build_publish_query(f"""(
    SELECT * FROM recent_readings r
    WHERE utctime > coalesce(
            (SELECT max(s.utctime) FROM stored_readings s WHERE s.number = r.number), '-infinity')
        AND utctime < coalesce(
            (SELECT min(t.utctime) FROM {sql.LIVE_UPLOADS} t WHERE upper(t.number) = r.number),
            'infinity'))""")

MIGRATE_SENSOR_DATA = sql.build_publish_query(_cleaned_export(sql.exported("co2")))

CATCH_UP_AFTER_CUTOVER = sql.build_publish_query(
    f"(SELECT * FROM {_cleaned_export(sql.RECENT_EXPORT)} WHERE {sql.IN_GAP})"
)
