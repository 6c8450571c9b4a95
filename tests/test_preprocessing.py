"""Test hit cleaning, session validation and the jobs that run them. Corrupt rows are synthetic."""

import csv
from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from hitloom import schemas
from hitloom.operators import cleaning, integrity, quality
from hitloom.plans import ingest, preprocess
from tests import builders
from tests.builders import START, event, make_raw_hit
from tests.compare import assert_same_rows

VALID_HITS = [
    make_raw_hit(),
    make_raw_hit(
        hit_number="2", hit_time_ms="1000", event_type=" event", event_action=" Add "
    ),
    make_raw_hit(user_id="008", transactions="1"),
]


def write_export(export_dir, rows, columns=schemas.RAW_COLUMNS):
    export_dir.mkdir()
    with open(export_dir / "hits.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(export_dir)


def test_each_validation_rule_reports_its_rejection_reason(spark):
    cases = {
        "missing_id": [{"user_id": "\xa0"}, {"source_session_id": None}],
        "bad_date": [
            {"event_date": "20240230"},
            {"event_date": "16771231"},
            {"event_date": "22620101"},
        ],
        "bad_start": [
            {"session_start_epoch": value}
            for value in ("1.5", "9214646400", "-9214560001", "9e18")
        ],
        "bad_hit_number": [
            {"hit_number": value} for value in ("0", "1.5", "2d", "9223372036854775808")
        ],
        "bad_offset": [{"hit_time_ms": "-1"}, {"hit_time_ms": ""}],
        "bad_event_time": [
            {"hit_time_ms": "9223372036854775807"},
            {"session_start_epoch": "9214646399", "hit_time_ms": "1000"},
        ],
        "missing_type": [{"event_type": " "}],
        "bad_transactions": [
            {"transactions": value} for value in ("-1", "0.5", "1e400")
        ],
        "missing_id,bad_date,bad_start,bad_hit_number,bad_offset,missing_type": [
            dict.fromkeys(schemas.RAW_COLUMNS)
        ],
        "": [
            {"transactions": "none"},
            {"hit_number": "9223372036854775807"},
            {"session_start_epoch": "-9214560000"},
            {"session_start_epoch": "9214646399", "hit_time_ms": "999"},
        ],
    }
    rows = [
        make_raw_hit(**override) | {"event_label": reason}
        for reason, overrides in cases.items()
        for override in overrides
    ]
    raw = builders.make_df(spark, rows, schemas.RAW_HITS)
    validated = cleaning.validate_hits(raw).collect()
    assert [row.reasons for row in validated] == [
        row.raw.event_label for row in validated
    ]
    timestamps = [row.event_timestamp for row in cleaning.clean_hits(raw).collect()]
    assert (min(timestamps), max(timestamps)) == (
        datetime(1678, 1, 1),
        datetime(2261, 12, 31, 23, 59, 59, 999_000),
    )


def test_cleaning_counts_reconcile_with_input_rows(spark):
    invalid = [
        make_raw_hit(event_type=None),
        make_raw_hit(hit_number="1.5"),
        make_raw_hit(transactions="1.5"),
    ]
    raw = builders.make_df(
        spark,
        [*VALID_HITS, make_raw_hit(hit_number="+1.0"), *invalid],
        schemas.RAW_HITS,
    )
    counts = cleaning.cleaning_counts(
        raw, cleaning.clean_and_deduplicate_hits(raw)
    ).first()
    assert counts.asDict() == {
        "raw_rows": 7,
        "invalid_rows": 3,
        "duplicates_removed": 1,
        "clean_rows": 3,
    }


def test_preprocess_csv_export_end_to_end(spark, tmp_path):
    conflicting_hits = [
        make_raw_hit(user_id="009"),
        make_raw_hit(user_id="009", hit_number="2", device_type="mobile"),
    ]
    columns = [name for name in reversed(schemas.RAW_COLUMNS) if name != "browser"] + [
        "campaign.name"
    ]
    export = write_export(
        tmp_path / "in",
        VALID_HITS + VALID_HITS[:1] + conflicting_hits + [make_raw_hit(hit_number="x")],
        columns,
    )
    original_bytes = (tmp_path / "in" / "hits.csv").read_bytes()

    outputs = preprocess.preprocess(spark, export, str(tmp_path / "out"))

    assert (tmp_path / "in" / "hits.csv").read_bytes() == original_bytes
    sessions = outputs["sessions"].select(
        "session_id", "event_count", "last_event", "converted", "browser"
    )
    assert sorted(sessions.collect()) == [
        ("007:1", 2, "Add", False, None),
        ("008:1", 1, "PAGE", True, None),
    ]
    assert outputs["events"].count() == 3
    assert outputs["rejected_hits"].select("hit_number", "reasons").collect() == [
        ("x", "bad_hit_number")
    ]
    assert (
        outputs["faulty_session_hits"].select("reasons").collect()
        == [("conflicting_device_type",)] * 2
    )
    summary = dict(quality.report_summary(outputs["quality_report"]).collect())
    dropped_row_metrics = ("invalid_rows", "duplicates_removed", "faulty_session_rows")
    assert [
        summary[name] for name in ("raw_rows", "shared_visit_ids", *dropped_row_metrics)
    ] == [7, 1, 1, 1, 2]
    report = (tmp_path / "out" / "quality_report.md").read_text()
    assert (
        "| raw_rows | 7 |" in report
        and "hits.csv" in report
        and "| parsed_timestamp_share | 1.0 |" in report
    )


def test_unclosed_quote_raises_with_file_and_line_number(spark, tmp_path):
    export = write_export(
        tmp_path / "in",
        [make_raw_hit(user_id=str(n), page_path=f"/p{n}/") for n in range(100)],
    )
    file = tmp_path / "in" / "hits.csv"
    file.write_text(file.read_text().replace("/p7/", '"/p7/'))
    with pytest.raises(PySparkException, match="Unclosed quote in line 9 of hits.csv"):
        preprocess.preprocess(spark, export, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_strict_mode_raises_before_writing(spark, tmp_path):
    export = write_export(
        tmp_path / "in",
        [make_raw_hit(), make_raw_hit(hit_number="2", device_type="mobile")],
    )
    with pytest.raises(
        integrity.IntegrityError, match=r"conflicting_device_type \(1\)"
    ):
        preprocess.preprocess(spark, export, str(tmp_path / "out"), strict=True)
    rows = [event("u:1", 1), event("u:1", 2, event_timestamp=START)]
    events_path = builders.write_rows(tmp_path / "events.parquet", rows, schemas.EVENTS)
    with pytest.raises(integrity.IntegrityError, match=r"decreasing_timestamp \(1\)"):
        preprocess.build_sessions(
            spark, events_path, str(tmp_path / "out"), strict=True
        )
    assert not (tmp_path / "out").exists()


def test_error_lists_missing_required_columns(spark, tmp_path):
    export = write_export(
        tmp_path / "in",
        VALID_HITS,
        ["user_id", "source_session_id", "event_date", "hit_number"],
    )
    with pytest.raises(
        ValueError, match="event_type, hit_time_ms, session_start_epoch"
    ):
        preprocess.preprocess(spark, export, str(tmp_path / "out"))


def test_ingests_and_cleans_landing_folder(spark, tmp_path):
    landing_dir = write_export(tmp_path / "in", VALID_HITS)
    (tmp_path / "in" / "other.csv").write_text("user_id\n1\n")
    outputs = ingest.load_exports(spark, landing_dir, str(tmp_path / "out"))
    assert dict(outputs["export_files"].select("file_name", "status").collect()) == {
        "hits.csv": "accepted",
        "other.csv": "refused",
    }
    cleaned = preprocess.clean_export(
        spark, str(tmp_path / "out" / "raw_hits"), str(tmp_path / "out")
    )
    assert cleaned["clean_hits"].count() == 3


def test_line_counts_reconcile_for_each_landing_file(spark, tmp_path):
    landing_dir = tmp_path / "in"
    write_export(landing_dir, VALID_HITS)
    header, first_line, *_ = (landing_dir / "hits.csv").read_text().splitlines()
    conflicting_line = first_line.replace("007", "008").replace("desktop", "mobile")
    (landing_dir / "_b.csv").write_text(
        "\n".join(
            [
                header,
                '"open',
                first_line,
                "",
                first_line.replace("PAGE", ""),
                conflicting_line,
            ]
        )
    )
    (landing_dir / ".c.csv").write_text(f"{header}\n{first_line}\n")
    (landing_dir / "empty.csv").touch()
    builders.write_rows(landing_dir / "stray.parquet", VALID_HITS, schemas.RAW_HITS)
    original_bytes = {file: file.read_bytes() for file in landing_dir.iterdir()}

    outputs = preprocess.load_landing_folder(
        spark, str(landing_dir), str(tmp_path / "out")
    )

    file_stats = {
        name: tuple(stats) for name, *stats in outputs["file_account"].collect()
    }
    assert file_stats.pop("stray.parquet")[0] == "ignored"
    assert file_stats == {
        "_b.csv": ("accepted", 4, 0, 1, 1, 0, 1, 1),
        "hits.csv": ("accepted", 3, 0, 0, 0, 1, 1, 1),
        ".c.csv": ("ignored", 1, 1, 0, 0, 0, 0, 0),
        "empty.csv": ("refused", 0, 0, 0, 0, 0, 0, 0),
    }
    assert outputs["sessions"].select("session_id", "event_count").collect() == [
        ("007:1", outputs["events"].count())
    ]
    rejected = outputs["rejected_hits"].select("file_name", "line_no", "reasons")
    assert rejected.collect() == [("_b.csv", 5, "missing_type")]
    assert outputs["malformed_lines"].collect() == [
        ("_b.csv", 2, '"open', "bad_quoting")
    ]
    assert {file: file.read_bytes() for file in landing_dir.iterdir()} == original_bytes


def test_republishing_overwrites_only_matching_date_partition(spark, tmp_path):
    def publish(rows):
        source = builders.write_rows(tmp_path / "events.parquet", rows, schemas.EVENTS)
        ingest.hand_over_events(spark, source, str(tmp_path))
        return ingest.publish_events(
            spark, str(tmp_path / "events.csv"), str(tmp_path / "out")
        )["events"]

    first_day = [
        event("007:1", hit, event_label=label)
        for hit, label in enumerate(builders.EDGE_CASE_STRINGS)
    ]
    second_day, corrected = (
        [event(session_id, 1, event_timestamp=START + timedelta(days=1))]
        for session_id in ("a:1", "b:1")
    )
    publish(first_day + second_day)
    assert_same_rows(
        publish(corrected), builders.arrow(first_day + corrected, schemas.EVENTS)
    )
