"""Builders for small test tables. All visitors, pages and corrupt values are synthetic."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitloom import schemas
from hitloom.queries.inputs import TABLE_SCHEMAS

# Daylight saving time starts on this Sunday in the test session time zone (02:00 jumps to 03:00).
START = datetime(2024, 3, 10, 1, 59)
START_EPOCH = 1710035940


def arrow(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: Iterable[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(arrow(rows, schema), schema)


def write_rows(path: Path, rows: Iterable[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow(rows, schema), path)
    return str(path)


def write_data_dir(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def make_raw_hit(**changes: object) -> dict:
    return {
        "user_id": "007",
        "source_session_id": "1",
        "event_date": "20240309",
        "session_start_epoch": str(START_EPOCH),
        "hit_number": "1",
        "hit_time_ms": "0",
        "event_type": "PAGE",
        "page_path": "/home",
        "device_type": "desktop",
    } | changes


def event(
    session_key: str,
    hit_num: int,
    name: str = "PAGE",
    page: str | None = "/home",
    **changes: object,
) -> dict:
    timestamp = changes.get("event_timestamp", START + timedelta(seconds=hit_num))
    return {
        "session_id": session_key,
        "user_id": session_key.split(":")[0],
        "source_session_id": session_key.split(":")[-1],
        "hit_number": hit_num,
        "hit_time_ms": hit_num * 1000,
        "event_name": name,
        "event_type": "PAGE" if name == "PAGE" else "EVENT",
        "event_action": None if name == "PAGE" else name,
        "page_path": page,
        "session_start_timestamp": START,
        "event_timestamp": timestamp,
        "event_date": timestamp.date().isoformat(),
        "source_event_date": "2024-03-09",
        **_calendar_fields(timestamp),
    } | changes


def session(
    session_key: str,
    user: str,
    start: datetime = START,
    seconds: float = 0.0,
    **changes: object,
) -> dict:
    return {
        "session_id": session_key,
        "user_id": user,
        "source_session_id": session_key,
        "session_start": start,
        "session_end": start + timedelta(seconds=seconds),
        "session_duration_seconds": seconds,
        "session_date": start.date(),
        **dict.fromkeys(
            [
                "event_count",
                "unique_event_count",
                "unique_page_count",
                "navigation_depth",
            ],
            1,
        ),
        **dict.fromkeys(
            ["unique_action_count", "repeated_action_count", "transaction_count"], 0
        ),
        "first_event": "PAGE",
        "last_event": "PAGE",
        "converted": False,
        **_calendar_fields(start),
    } | changes


def _calendar_fields(timestamp: datetime) -> dict:
    return {
        "hour": timestamp.hour,
        "day_of_week": timestamp.weekday(),
        "week": timestamp.isocalendar().week,
        "month": timestamp.month,
        "is_weekend": timestamp.weekday() >= 5,
        "time_of_day": "night" if timestamp.hour < 6 else "morning",
    }


EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded\t",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "bare\rreturn",
    "#hash",
    "null",
    "\\N",
    "<missing>",
    "Größe/案内/\U0001f6d2",
    "x" * 5000,
]
_EVENT_NAMES = ["PAGE"] * 5 + [
    "Product Click",
    "Add to Cart",
    "add to cart",
    "a → b",
    "Größe wählen",
]
_PAGES = [
    None,
    "/home",
    "/home",
    "/BAGS/1",
    "/x/brand+redesign",
    "/basket.html",
    "/basket.html?a",
    "/signin.html",
]
_PAGES += ["/ordercompleted.html", "/案内", "/\U0001f6d2"]
_DEVICES = [None, "desktop", "desktop", "Desktop", "mobile"]
_NUMBERS = [
    None,
    "",
    " ",
    "3.0",
    "+3",
    "03",
    "3e0",
    "30e-1",
    "2.5",
    "-3",
    "0",
    "2d",
    "0x1f",
    "NaN",
    "1,200",
    "1e30",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all seven tables with many nulls, ties, duplicates and conflicting values, and one hot key each."""
    rng = random.Random(seed)
    pick = rng.choice

    events, raw_hits = [], []
    for index in range(90):
        user = "bot" if index < 3 else f"0{index % 40}"
        visit = str(index // 2)
        device = pick(_DEVICES)
        start_offset = rng.randrange(3) * 79_000
        hit_num = rng.randrange(3)
        millis = 0
        transactions = pick([None, None, None, 0, 2])
        for _ in range(150 if index == 2 else pick([1, 1, 2, 3, 5, 9])):
            hit_num = hit_num + pick([1, 1, 2, 9])
            millis = millis + pick([0, 1, 1500, 900_000])
            name, page = pick(_EVENT_NAMES), pick(_PAGES)
            overrides = {
                "device_type": device if rng.random() < 0.97 else pick(_DEVICES),
                "transactions": transactions,
            }
            overrides["event_label"] = pick([None, *EDGE_CASE_STRINGS])
            start = START + timedelta(seconds=start_offset)
            timestamps = {
                "session_start_timestamp": start,
                "event_timestamp": start + timedelta(milliseconds=millis),
            }
            if index != 1:
                events.append(
                    event(
                        f"{user}:{visit}",
                        hit_num,
                        name,
                        page,
                        **overrides,
                        **timestamps,
                    )
                )
            fields = event(
                f"{user}:{visit}", hit_num, name, page, hit_time_ms=millis, **overrides
            )
            fields |= {
                "event_date": "20240309",
                "session_start_epoch": START_EPOCH + start_offset,
            }
            raw_hits.append(
                {
                    key: None if fields.get(key) is None else str(fields[key])
                    for key in schemas.RAW_COLUMNS
                }
            )

    def corrupt_row(row: dict) -> dict:
        column = pick(schemas.RAW_COLUMNS)
        padded = f"\xa0{row[column] or ''}\t"
        return row | {
            column: pick(
                [padded, padded, "20240230", "15000101", "99999999999999", *_NUMBERS]
            )
        }

    raw_hits += (
        [corrupt_row(pick(raw_hits)) for _ in range(60)]
        + [pick(raw_hits) for _ in range(20)]
        + [{}, {}]
    )
    late_hits = [
        pick(raw_hits) | pick([{}, {}, {"hit_number": "500"}, {"user_id": "new"}])
        for _ in range(80)
    ]
    late_hits += [
        row | {"page_path": "/corrected"} for row in late_hits[:20]
    ] + late_hits[20:30]
    late_hits = [
        row | {"delivered_at": START + timedelta(days=rng.randrange(3), minutes=30)}
        for row in late_hits
    ]

    session_history = []
    for index in range(240):
        n_hits = pick([1, 1, 2, 4, 7, 31])
        seconds = pick([0.0, 0.0, 0.001, 60.0, 3600.0, rng.randrange(10**6) / 1000])
        session_history.append(
            session(
                f"s{index}",
                "bot" if index % 3 == 0 else f"0{rng.randrange(70)}",
                START + timedelta(hours=rng.randrange(60)),
                seconds,
                event_count=n_hits,
                navigation_depth=rng.randrange(n_hits + 1),
                repeated_action_count=pick([0, 0, 0, 5]),
                events_per_minute=n_hits / seconds * 60 if seconds else None,
                converted=rng.random() < (0.9 if n_hits > 5 else 0.02),
                device_type=pick(_DEVICES),
                first_event=pick(_EVENT_NAMES),
                entry_page=pick(_PAGES + EDGE_CASE_STRINGS),
                exit_page=pick(_PAGES + EDGE_CASE_STRINGS),
            )
        )

    splits = {
        "fine": "train validation test",
        "tied": "validation test",
        "untuned": "train test",
        "idle": "train",
    }
    scores = [
        {
            "entity_id": f"s{index}",
            "model": model,
            "split": pick(splits.get(model, "validation test").split()),
            "target": (
                0
                if model == "no positives"
                else 1 if model == "no negatives" else pick([0, 0, 1, 2])
            ),
            "predicted_probability": (
                rng.random() ** 9
                if model == "fine"
                else pick([0.0, 0.25, 0.5, 1 - 1e-12, 1.0])
            ),
        }
        for model in [*splits, "no positives", "no negatives"]
        for index in range(60)
    ]

    def make_nested_hit() -> dict | None:
        info = pick(
            [
                None,
                {
                    "event_label": pick(EDGE_CASE_STRINGS),
                    "event_action": pick(EDGE_CASE_STRINGS),
                },
            ]
        )
        return pick(
            [
                None,
                {},
                *[
                    {
                        "hit_number": 2**62,
                        "page": {"page_path": pick(_PAGES)},
                        "event_info": info,
                    }
                ]
                * 4,
            ]
        )

    visits = [
        {
            "full_visitor_id": pick(
                [None, "00018446744073709551616", *EDGE_CASE_STRINGS]
            ),
            "visit_id": pick([None, -1, 2**63 - 1]),
            "device": pick([None, {"browser": pick(EDGE_CASE_STRINGS)}]),
            "hits": pick(
                [None, [], [make_nested_hit() for _ in range(6)], [make_nested_hit()]]
            ),
        }
        for _ in range(80)
    ] + [{"hits": [None]}] * 2

    full_header = ",".join(schemas.RAW_COLUMNS)
    headers = {
        "plain.csv": full_header,
        "marked.csv": chr(0xFEFF)
        + '"'
        + '","'.join(reversed(schemas.RAW_COLUMNS))
        + '"',
        "narrow.csv": "extra,user_id," + ",".join(schemas.REQUIRED_RAW_COLUMNS),
        "lacking.csv": "user_id, hit_number",
        "torn.csv": full_header + ',"',
        "headless.csv": None,
        ".hidden.csv": full_header,
        "loud.CSV": full_header,
    }
    cells = ["", '""', "007", " x ", '"a,b"', '"13"""', "back\\", "案内"] * 8 + [
        '"open',
        'in"side',
        '"a"b',
    ]
    lines = [
        {"file_name": name, "line_no": 1, "line_text": text}
        for name, text in headers.items()
        if text
    ]
    lines += [
        {
            "file_name": name,
            "line_no": number,
            "line_text": ",".join(rng.choices(cells, k=pick([0, 3, 9, 15, 15, 16]))),
        }
        for name in headers
        for number in range(2, 40)
    ]
    return {
        "visits": visits,
        "export_lines": lines,
        "raw_hits": raw_hits,
        "late_hits": late_hits,
        "processed_events": events,
        "session_history": session_history,
        "score_log": scores,
    }
