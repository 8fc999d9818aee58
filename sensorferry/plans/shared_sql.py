"""Shared DuckDB SQL fragments for the reference queries.

Each rule is implemented as simply as possible and shares nothing with the Spark code, including
constants, so the two implementations can be validated against each other.
"""

FIELDS = "number, jptime, temp, utctime, rh, ip, ppm, temperature, data, index_name, ms"
JSON_FIELDS = (
    "number, JPtime, TEMP, utctime, RH, ip, PPM, Temperature, data, index_name, ms"
)
JSON_FIELD_BY_COLUMN = dict(zip(FIELDS.split(", "), JSON_FIELDS.split(", ")))
VALUE_COLUMNS = FIELDS.split(", ")[2:]
MEASUREMENTS = ["temp", "rh", "ppm", "temperature"]

IS_DUMP = "(ends_with(file_name, '.json') AND NOT contains(file_name, '/'))"

UPLOADS = "(SELECT * FROM target_readings WHERE hit_index = 'co2_modbus')"
LIVE_UPLOADS = f"(SELECT * FROM {UPLOADS} WHERE utctime >= TIMESTAMP '2023-06-01')"
TARGET_DOCUMENTS = f"""(
    SELECT * REPLACE (upper(number) AS number) FROM {UPLOADS}
    WHERE number IS NOT NULL AND jptime IS NOT NULL)"""
LOWER_BOUND = "(SELECT max(utctime) FROM stored_readings)"
UPPER_BOUND = f"(SELECT min(utctime) FROM {LIVE_UPLOADS})"
IN_GAP = f"utctime > {LOWER_BOUND} AND utctime < {UPPER_BOUND}"

_TIME_PATTERN = (
    r"^(\d{4}-\d\d?-\d\d?)T([01]?\d|2[0-3]):([0-5]?\d):([0-5]?\d)(?:\.(\d{1,6}))?"
    r"(Z|([+-])([01]\d|2[0-3]):?([0-5]\d))?$"
)
_NUMBER_PATTERN = (
    r"(?i)^[\s\v]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[\s\v]*$"
)


def expand_template(
    template: str, names: list[str] = VALUE_COLUMNS, separator: str = ", "
) -> str:
    """Render the template once per name, replacing each ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def _extract_time_part(expr: str, group: int) -> str:
    return f"regexp_extract({expr}, '{_TIME_PATTERN}', {group})"


def parse_wall_clock(expr: str) -> str:
    """Build an expression that parses a valid timestamp string, ignoring its UTC offset."""
    day, hour, minute, second, fraction = (
        _extract_time_part(expr, group) for group in range(1, 6)
    )
    return f"""(try_cast({day} AS DATE) + to_hours(try_cast({hour} AS INT))
        + to_minutes(try_cast({minute} AS INT)) + to_seconds(try_cast({second} AS INT))
        + to_microseconds(rpad({fraction}, 6, '0')::INT))"""


def instant(expr: str, default_offset_hours: int) -> str:
    """Build an expression that parses a valid timestamp string and converts it to UTC."""
    offset, sign, hours, minutes = (
        _extract_time_part(expr, group) for group in range(6, 10)
    )
    return f"""({parse_wall_clock(expr)} - to_minutes(CASE {offset}
        WHEN '' THEN {default_offset_hours * 60} WHEN 'Z' THEN 0
        ELSE try_cast({sign} || '1' AS INT)
            * (try_cast({hours} AS INT) * 60 + try_cast({minutes} AS INT)) END))"""


def format_iso(timestamp: str) -> str:
    """Build an expression that formats a timestamp as ISO 8601 with microsecond precision."""
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%f')"


def number(expr: str) -> str:
    """Build an expression that parses a measurement string as a double."""
    return f"try_cast(regexp_extract({expr}, '{_NUMBER_PATTERN}', 1) AS DOUBLE)"


def json_type(expr: str, path: str = "$") -> str:
    """Build an expression for the JSON type at ``path``; null for invalid JSON or a missing path."""
    return f"json_type(CASE WHEN json_valid({expr}) THEN {expr} END, '{path}')"


def extract_raw_fields(expr: str, path: str) -> str:
    """Build a select list that extracts the eleven raw fields from the JSON object at ``path``.

    DuckDB reformats floating-point numbers, so the original literal is read from the raw JSON.
    """
    document = f"CASE WHEN json_valid({expr}) THEN {expr} END"

    def extract_field(field: str) -> str:
        value = f"json_extract_string({document}, '{path}.{field}')"
        numeric_literals = (
            rf"""regexp_extract_all({expr}, '"{field}"\s*:\s*([-+.0-9eE]+)', 1)"""
        )
        return f"""if(json_type({document}, '{path}.{field}') = 'DOUBLE',
            list_filter({numeric_literals}, lambda written: written::DOUBLE = {value}::DOUBLE)[1],
            {value})"""

    return ", ".join(
        f"{extract_field(field)} AS {name}"
        for name, field in JSON_FIELD_BY_COLUMN.items()
    )


def coerce_measurements(hits: str) -> str:
    """Build a subquery that casts the measurement columns of raw hits to doubles."""
    return f"(SELECT * REPLACE ({expand_template(number('@') + ' AS @', MEASUREMENTS)}) FROM {hits})"


def nan_to_null(readings: str) -> str:
    """Build a subquery that replaces NaN measurements with null."""
    replacements = expand_template(
        "CASE WHEN NOT isnan(@) THEN @ END AS @", MEASUREMENTS
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {readings})"


def with_reject_reason(hits: str) -> str:
    """Build a subquery that adds parsed timestamps and the reject reason, if any, to raw hits."""
    return f"""(
        SELECT *, coalesce(jp, utc + INTERVAL 9 HOUR) AS event_time, CASE
            WHEN coalesce(jptime, '') = '' AND coalesce(utctime, '') = '' THEN 'no_time'
            WHEN number IS NULL THEN 'no_room'
            WHEN utctime <> '' AND utc IS NULL THEN 'bad_utctime'
            WHEN jptime <> '' AND jp IS NULL THEN 'bad_jptime' END AS reason,
            (utctime <> '' AND utc IS NULL OR jptime <> '' AND jp IS NULL) IS TRUE AS malformed
        FROM (
            SELECT *, {parse_wall_clock("jptime")} AS jp, {parse_wall_clock("utctime")} AS utc FROM {hits}))"""


def clean_hits(hits: str) -> str:
    """Build a subquery that converts valid hits to typed readings."""
    return f"""(
        SELECT * REPLACE (upper(number) AS number, event_time AS jptime, utc AS utctime,
            coalesce(nullif(temp, 0), temperature) AS temp)
        FROM {coerce_measurements(with_reject_reason(hits))} WHERE reason IS NULL)"""


def first_non_null_aggregates(order: str) -> str:
    """Build a select list that takes the first non-null value of each value column per group."""
    return expand_template(
        f"first(@ ORDER BY {order}) FILTER (WHERE @ IS NOT NULL) AS @"
    )


def merge_duplicates(readings: str, order: str = "file_name, line_no") -> str:
    """Build a subquery that merges duplicates into one row per room and timestamp."""
    return f"(SELECT number, jptime, {first_non_null_aggregates(order)} FROM {readings} GROUP BY number, jptime)"


def upsert_into_stored(incoming: str) -> str:
    """Build a subquery for the stored table after upserting ``incoming``, with per-row outcomes."""
    return f"""(
        SELECT number, jptime, {expand_template("coalesce(s.@, i.@) AS @")}, CASE
            WHEN s.jptime IS NULL THEN 'inserted'
            WHEN {expand_template("s.@ IS NULL AND i.@ IS NOT NULL", separator=" OR ")} THEN 'filled'
            ELSE 'unchanged' END AS outcome
        FROM {nan_to_null("stored_readings")} s
        FULL JOIN {nan_to_null(incoming)} i USING (number, jptime))"""


def documents(readings: str, index_expr: str = "'co2_modbus'") -> str:
    """Build a subquery that converts readings to bulk actions, with all columns callers need."""
    values = {name: f"to_json({name})::VARCHAR" for name in JSON_FIELD_BY_COLUMN}
    values |= {"jptime": "to_json(jptime_text)", "utctime": "to_json(utctime_text)"}
    for name in MEASUREMENTS:
        values[name] = f"""CASE {name} WHEN 'inf' THEN '"Infinity"'
            WHEN '-inf' THEN '"-Infinity"' ELSE {name}::VARCHAR END"""
    field_names = (
        f"if({name} IS NULL, NULL, '{field}')"
        for name, field in JSON_FIELD_BY_COLUMN.items()
    )
    json_pairs = (
        f"""'"{field}":' || {values[name]}"""
        for name, field in JSON_FIELD_BY_COLUMN.items()
    )
    return f"""(
        SELECT 'create' AS op_type, index_name AS target_index, number, jptime,
            jptime_text, utctime_text, index_name, concat_ws(',', {", ".join(field_names)}) AS members,
            '{{' || concat_ws(',', {", ".join(json_pairs)}) || '}}' AS document
        FROM (
            SELECT * REPLACE ({index_expr} AS index_name), {format_iso("jptime")} || '+09:00' AS jptime_text,
                {format_iso("utctime")} || '+00:00' AS utctime_text
            FROM {nan_to_null(readings)}))"""


def build_publish_query(readings: str) -> str:
    """Build the full query for the bulk actions that publish the readings."""
    return f"SELECT * EXCLUDE (index_name) FROM {documents(readings)}"


def exported(index_pattern: str) -> str:
    """Build a subquery that selects the exportable documents from matching indices."""
    return f"""(
        SELECT hit_index, hit_id, body FROM source_docs
        WHERE regexp_matches(hit_index, '{index_pattern}') AND {json_type("body")} = 'OBJECT')"""


CLEANED_HITS = clean_hits("sensor_hits")
RECENT_EXPORT = f"""(
    SELECT hit_index, hit_id, body
    FROM (SELECT hit_index, hit_id, body, {extract_raw_fields("body", "$")} FROM {exported("co2")})
    WHERE {instant("utctime", 0)} >= TIMESTAMP '2023-05-01')"""
LINE_HITS = f"""(
    SELECT file_name, line_no, line, {extract_raw_fields("line", "$._source")} FROM dump_lines
    WHERE {IS_DUMP} AND {json_type("line", "$._source")} = 'OBJECT')"""
ARRAY_HITS = f"""(
    SELECT file_name, element ->> '$._id' AS hit_id, {extract_raw_fields("element", "$._source")}
    FROM (
        SELECT file_name, unnest(json_extract(content, '$[*]')) AS element FROM array_files
        WHERE {IS_DUMP} AND {json_type("content")} = 'ARRAY'))"""
SENDABLE_LOGS = f"""(
    SELECT *, file_name[:-6] AS target_index FROM drive_dump
    WHERE {IS_DUMP} AND {json_type("body")} = 'OBJECT')"""
