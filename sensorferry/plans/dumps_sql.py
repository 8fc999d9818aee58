"""DuckDB reference SQL for the queries in :mod:`sensorferry.plans.dumps`."""

from sensorferry.plans import shared_sql as sql

EXPORT_SENSOR_INDICES = f"SELECT * FROM {sql.exported('co2')}"

EXPORT_SENSOR_INDICES_SINCE = f"SELECT * FROM {sql.RECENT_EXPORT}"

EXPORT_DRIVING_LOGS = f"SELECT * FROM {sql.exported('leaf')}"

UNION_DUMPS = f"""
WITH stacked AS (
    SELECT 'hits' AS origin, file_name, {sql.FIELDS} FROM sensor_hits
    UNION ALL SELECT 'lines', file_name, {sql.FIELDS} FROM {sql.LINE_HITS}
    UNION ALL SELECT 'arrays', file_name, {sql.FIELDS} FROM {sql.ARRAY_HITS})
SELECT * FROM {sql.coerce_measurements("stacked")}
"""

COUNT_PER_FILE = rf"""
SELECT file_name, count(*) AS line_count,
    count(*) FILTER (regexp_full_match(line, '[ \t]*')) AS blank_lines,
    sum(strlen(line) + 1)::BIGINT AS byte_count, {sql.IS_DUMP} AS is_dump
FROM dump_lines GROUP BY file_name
"""

DUMP_OVERLAP = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY file_name) AS keys
    FROM (SELECT DISTINCT file_name, number, jptime FROM {sql.CLEANED_HITS}))
SELECT a.file_name AS file_a, b.file_name AS file_b, a.keys AS keys_a, b.keys AS keys_b,
    count(*) AS shared_keys, count(*) / (a.keys + b.keys - count(*)) AS jaccard,
    count(*) / least(a.keys, b.keys) AS containment
FROM held a JOIN held b USING (number, jptime) WHERE a.file_name < b.file_name
GROUP BY a.file_name, b.file_name, a.keys, b.keys
"""

PROFILE_DOCUMENT_FIELDS = f"""
WITH members AS (
    SELECT hit_index, m.key AS member_name, CASE m.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number' ELSE lower(m.type) END AS json_type
    FROM {sql.exported("")} d, json_each(d.body) m
    QUALIFY row_number() OVER (PARTITION BY hit_index, hit_id, m.key ORDER BY m.id DESC) = 1)
SELECT hit_index, member_name, json_type, count(*) AS doc_count, count(*) / size AS doc_share,
    list_contains(string_split('{sql.JSON_FIELDS}', ', '), member_name) AS known
FROM members JOIN (SELECT hit_index, count(*) AS size FROM source_docs GROUP BY 1) USING (hit_index)
GROUP BY hit_index, member_name, json_type, size
"""
