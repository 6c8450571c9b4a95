"""Declared layouts of the tables that jobs hand to each other. Timestamps have no zone and mean UTC."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def build_struct(**fields: DataType) -> StructType:
    """A struct type of nullable fields, in the order given."""
    return StructType([StructField(name, kind) for name, kind in fields.items()])


VISITS = build_struct(
    full_visitor_id=TEXT,
    visit_id=LONG,
    visit_date=TEXT,
    visit_start_time=LONG,
    device=build_struct(device_category=TEXT, operating_system=TEXT, browser=TEXT),
    totals=build_struct(transactions=LONG),
    hits=ArrayType(
        build_struct(
            hit_number=LONG,
            hit_type=TEXT,
            hit_time=LONG,
            page=build_struct(page_path=TEXT),
            event_info=build_struct(
                event_category=TEXT, event_action=TEXT, event_label=TEXT
            ),
        )
    ),
)

EXPORTED_HITS = build_struct(
    user_id=TEXT,
    source_session_id=TEXT,
    event_date=TEXT,
    session_start_epoch=LONG,
    hit_number=LONG,
    event_type=TEXT,
    page_path=TEXT,
    event_category=TEXT,
    event_action=TEXT,
    event_label=TEXT,
    hit_time_ms=LONG,
    device_type=TEXT,
    platform=TEXT,
    browser=TEXT,
    transactions=LONG,
)

RAW_COLUMNS = tuple(EXPORTED_HITS.names)
REQUIRED_RAW_COLUMNS = (
    "user_id",
    "source_session_id",
    "event_date",
    "session_start_epoch",
    "hit_number",
    "hit_time_ms",
    "event_type",
)
OPTIONAL_RAW_COLUMNS = tuple(
    name for name in RAW_COLUMNS if name not in REQUIRED_RAW_COLUMNS
)

RAW_HITS = build_struct(**dict.fromkeys(RAW_COLUMNS, TEXT))
LATE_HITS = build_struct(**dict.fromkeys(RAW_COLUMNS, TEXT), delivered_at=TIMESTAMP)
EXPORT_LINES = build_struct(file_name=TEXT, line_no=LONG, line_text=TEXT)

_CALENDAR_FIELDS = dict(
    hour=LONG,
    day_of_week=LONG,
    week=LONG,
    month=LONG,
    is_weekend=BOOLEAN,
    time_of_day=TEXT,
)

EVENTS = build_struct(
    **{
        field.name: field.dataType
        for field in EXPORTED_HITS
        if field.name != "session_start_epoch"
    },
    session_start_timestamp=TIMESTAMP,
    event_timestamp=TIMESTAMP,
    session_id=TEXT,
    source_event_date=TEXT,
    **_CALENDAR_FIELDS,
    event_name=TEXT,
)
EVENT_KEY = ("session_id", "hit_number")

SESSIONS = build_struct(
    session_id=TEXT,
    user_id=TEXT,
    source_session_id=TEXT,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    event_count=LONG,
    unique_event_count=LONG,
    unique_page_count=LONG,
    unique_action_count=LONG,
    navigation_depth=LONG,
    repeated_action_count=LONG,
    first_event=TEXT,
    last_event=TEXT,
    device_type=TEXT,
    platform=TEXT,
    browser=TEXT,
    transaction_count=LONG,
    entry_page=TEXT,
    exit_page=TEXT,
    converted=BOOLEAN,
    session_duration_seconds=DOUBLE,
    events_per_minute=DOUBLE,
    session_date=DATE,
    **_CALENDAR_FIELDS,
)

SCORES = build_struct(
    entity_id=TEXT, model=TEXT, split=TEXT, target=INT, predicted_probability=DOUBLE
)


def require_columns(frame: DataFrame, names: Iterable[str], subject: str) -> None:
    """Fail naming every absent column. Looks at the schema only, so no job runs."""
    absent = sorted(set(names) - set(frame.columns))
    if absent:
        raise ValueError(
            f"Missing columns in {subject}: {', '.join(absent)} (available: {', '.join(frame.columns)})"
        )


def require_rows(frame: DataFrame, subject: str) -> None:
    """Fail on a table without rows."""
    if frame.isEmpty():
        raise ValueError(f"No rows in {subject}: it is empty")
