"""Column definitions for readings and schemas for the jobs' input tables."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()

# Maps each reading column to its JSON field name, in document order.
JSON_FIELD_BY_COLUMN = {
    "number": "number",
    "jptime": "JPtime",
    "temp": "TEMP",
    "utctime": "utctime",
    "rh": "RH",
    "ip": "ip",
    "ppm": "PPM",
    "temperature": "Temperature",
    "data": "data",
    "index_name": "index_name",
    "ms": "ms",
}

FIELDS = list(JSON_FIELD_BY_COLUMN)
KEY_COLUMNS = ["number", "jptime"]
VALUE_COLUMNS = [name for name in FIELDS if name not in KEY_COLUMNS]
TIME_COLUMNS = ["jptime", "utctime"]
MEASUREMENTS = ["temp", "rh", "ppm", "temperature"]

# Sort by timestamp first: its cardinality is far higher than the room's, so ties are rare.
TIME_FIRST_KEY = ["jptime", "number"]

# Columns that define the arrival order of hits in a dump.
ARRIVAL_ORDER = ["file_name", "line_no"]


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_RAW_FIELD_TYPES = dict.fromkeys(FIELDS, TEXT)
_PARSED_FIELD_TYPES = (
    _RAW_FIELD_TYPES
    | dict.fromkeys(TIME_COLUMNS, TIME)
    | dict.fromkeys(MEASUREMENTS, DOUBLE)
)

READING_SCHEMA = build_schema(**_PARSED_FIELD_TYPES)
# A reading with field-level lineage: the source file and line number of each value.
READING_WITH_LINEAGE_SCHEMA = build_schema(
    **_PARSED_FIELD_TYPES,
    **{
        f"{name}_from": build_schema(file_name=TEXT, line_no=LONG)
        for name in VALUE_COLUMNS
    },
)
SENSOR_BODY_SCHEMA = build_schema(**dict.fromkeys(JSON_FIELD_BY_COLUMN.values(), TEXT))
SENSOR_HIT_SCHEMA = build_schema(
    file_name=TEXT, line_no=LONG, hit_index=TEXT, hit_id=TEXT, **_RAW_FIELD_TYPES
)
TARGET_READING_SCHEMA = build_schema(
    seq_no=LONG, hit_id=TEXT, hit_index=TEXT, **_PARSED_FIELD_TYPES
)
DOCUMENT_SCHEMA = build_schema(hit_id=TEXT, hit_index=TEXT, body=TEXT)
DUMPED_DOCUMENT_SCHEMA = build_schema(
    file_name=TEXT, line_no=LONG, hit_index=TEXT, hit_id=TEXT, body=TEXT
)
DUMP_LINE_SCHEMA = build_schema(file_name=TEXT, line_no=LONG, line=TEXT)
ARRAY_FILE_SCHEMA = build_schema(file_name=TEXT, content=TEXT)
BULK_ERROR_SCHEMA = build_schema(
    hit_id=TEXT,
    hit_index=TEXT,
    op_type=TEXT,
    status=IntegerType(),
    failure=build_schema(kind=TEXT, reason=TEXT),
    number=TEXT,
    jptime=TIME,
)
