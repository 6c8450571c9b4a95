"""Test that streaming output matches the reference SQL regardless of arrival order or restarts."""

import random
from collections import defaultdict
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import PySparkException

from hitloom import schemas
from hitloom.concurrency import run_concurrently
from hitloom.queries import intake_sql, live_sql, navigation_sql, visitors_sql
from hitloom.queries.inputs import TABLE_SCHEMAS, table_path
from hitloom.skew import blocks
from hitloom.sources import delimited, files
from hitloom.sources.versioned import VersionedTable
from hitloom.streaming import jobs, profiles
from hitloom.streaming.feeds import FeedStream, Feed, replay
from tests import builders
from tests.builders import START, event
from tests.compare import assert_same_rows, connect_duckdb

STREAMS = {
    "live_events": (jobs.stream_clean_hits, "raw_hits", intake_sql.CLEAN_HITS),
    "live_sessions": (
        jobs.stream_sessions,
        "processed_events",
        intake_sql.BUILD_SESSIONS,
    ),
    "live_traffic": (
        jobs.stream_hourly_traffic,
        "processed_events",
        live_sql.STREAM_HOURLY_TRAFFIC,
    ),
    "live_funnel": (jobs.stream_funnel, "processed_events", live_sql.STREAM_FUNNEL),
    "live_transitions": (
        jobs.stream_transitions,
        "processed_events",
        navigation_sql.TRANSITION_COUNTS,
    ),
    "live_profiles": (
        jobs.stream_user_behavior,
        "session_history",
        visitors_sql.USER_BEHAVIOR,
    ),
}
LOOKBACK_STREAMS = ("live_funnel", "live_transitions", "live_profiles")


@pytest.mark.parametrize(
    ("name", "long_keys"),
    [*((n, False) for n in STREAMS), *((n, True) for n in LOOKBACK_STREAMS)],
)
def test_stream_matches_sql_after_out_of_order_input_and_crash(
    spark, tmp_path, monkeypatch, name, long_keys
):
    if long_keys:
        monkeypatch.setattr(blocks, "BLOCK_HITS", 4)
        monkeypatch.setattr(profiles, "BUSY_SESSIONS", 3)
    job, source, reference_sql = STREAMS[name]
    rows = builders.make_edge_case_tables()[source]
    random.Random(3).shuffle(rows)
    feed = Feed(str(tmp_path / "feed"), files_per_batch=1)
    output_dir = tmp_path / "out"

    for batch_id in (0, 1):
        builders.write_rows(
            tmp_path / "feed" / f"{batch_id}.parquet",
            rows[batch_id::3],
            TABLE_SCHEMAS[source],
        )
    job(spark, feed, str(output_dir))
    # Simulate a crash after the second batch is written to the tables but before its checkpoint commit.
    for commit_file in output_dir.glob("_checkpoints/*/commits/*1*"):
        commit_file.unlink()
    builders.write_rows(
        tmp_path / "feed" / "2.parquet", rows[2::3], TABLE_SCHEMAS[source]
    )
    outputs = job(spark, feed, str(output_dir))

    conn = connect_duckdb(builders.write_data_dir(tmp_path / "all", **{source: rows}))
    assert_same_rows(outputs[name], conn.sql(reference_sql).to_arrow_table())
    if name == "live_events":
        assert_same_rows(
            outputs["live_rejected_hits"],
            conn.sql(intake_sql.REJECTED_HITS).to_arrow_table(),
        )


def test_micro_batch_cost_does_not_grow_with_stream_history(
    spark, tmp_path, monkeypatch
):
    tables, rng = defaultdict(list), random.Random(1)
    for batch_id in range(20):
        ids = [f"{batch_id}-{i}:1" for i in range(20)] + [
            f"{rng.randint(0, batch_id)}-{batch_id}:1"
        ]
        rows_by_source = {
            "processed_events": [event(sid, hit) for sid in ids[:-1] for hit in (1, 3)]
            + [event(ids[-1], 2)],
            "session_history": [
                builders.session(f"{batch_id}/{n}", user, seconds=n / 7)
                for n, user in enumerate(ids)
            ],
        }
        for source, rows in rows_by_source.items():
            tables[source] += rows
            builders.write_rows(
                tmp_path / source / f"{batch_id}.parquet", rows, TABLE_SCHEMAS[source]
            )

    batch_sizes = []
    tables_read = set()
    original_run = FeedStream.run
    original_read = VersionedTable.read

    def run_and_count_rows(stream, changes, sink):
        original_run(
            stream,
            changes,
            lambda df, epoch: (
                batch_sizes.append(df.persist().count()),
                sink(df, epoch),
            ),
        )

    monkeypatch.setattr(FeedStream, "run", run_and_count_rows)
    monkeypatch.setattr(
        VersionedTable,
        "read",
        lambda t, before=None: tables_read.add(t) or original_read(t, before),
    )
    monkeypatch.setattr(VersionedTable, "_compact_if_due", lambda *_: None)
    feeds = {
        name: Feed(str(tmp_path / STREAMS[name][1]), 1, state_partitions=1)
        for name in LOOKBACK_STREAMS
    }
    tasks = {
        name: partial(STREAMS[name][0], spark, feed, str(tmp_path / "out"))
        for name, feed in feeds.items()
    }
    outputs = run_concurrently(spark, tasks)
    conn = connect_duckdb(builders.write_data_dir(tmp_path / "all", **tables))

    for name in LOOKBACK_STREAMS:
        assert_same_rows(
            outputs[name][name], conn.sql(STREAMS[name][2]).to_arrow_table()
        )
    assert len(batch_sizes) == 60 and max(batch_sizes) <= 2 * 21
    assert {table.path for table in tables_read} == {
        str(tmp_path / "out" / name) for name in LOOKBACK_STREAMS
    }
    assert len(list(tmp_path.glob("out/live_funnel/*-full"))) == 2


def test_approximate_median_is_exact_up_to_session_threshold(spark):
    sizes = [1, 2, 3, 1000, profiles.BUSY_SESSIONS - 1, profiles.BUSY_SESSIONS]
    rows = (
        builders.session("s", str(size), seconds=n * 7919 % size)
        for size in sizes
        for n in range(size)
    )
    sums_df = profiles.running_sums(
        builders.make_df(spark, rows, schemas.SESSIONS).repartition(9)
    ).filter("NOT is_count")
    assert dict(
        sums_df.select("user_id", "median_session_duration_seconds").collect()
    ) == {str(size): (size - 1) / 2 for size in sizes}


def test_alert_is_retracted_when_session_is_no_longer_an_outlier(spark, tmp_path):
    history_rows = [
        builders.session(f"s{rate}", "u", events_per_minute=float(rate))
        for rate in (1, 2, 3)
    ]
    history_path = builders.write_rows(
        tmp_path / "history.parquet", history_rows, schemas.SESSIONS
    )

    def ingest_and_collect_alerts(batch_name, rows):
        builders.write_rows(
            tmp_path / "feed" / f"{batch_name}.parquet", rows, schemas.EVENTS
        )
        outputs = jobs.stream_outlier_alerts(
            spark, history_path, Feed(str(tmp_path / "feed")), str(tmp_path / "out")
        )
        return sorted(
            outputs["live_alerts"].select("session_id", "event_count").collect()
        )

    burst_events = [
        event(session_id, hit) for session_id in ("calm:1", "wild:1") for hit in (1, 2)
    ]
    assert ingest_and_collect_alerts("first", burst_events) == [
        ("calm:1", 2),
        ("wild:1", 2),
    ]
    later_events = [
        event("calm:1", 3, event_timestamp=START + timedelta(seconds=90)),
        event("wild:1", 3),
    ]
    assert ingest_and_collect_alerts("second", later_events) == [("wild:1", 3)]


def test_replay_runs_multiple_batches_and_preserves_spark_conf(
    spark, tmp_path, small_data_dir
):
    original_conf = spark.conf.getAll
    feed = replay(spark, table_path(small_data_dir, "processed_events"), schemas.EVENTS)
    jobs.stream_hourly_traffic(spark, feed, str(tmp_path))
    assert len(list(tmp_path.glob("live_traffic/*-changes"))) == 3
    assert spark.conf.getAll == original_conf


def test_stream_accepts_csv_input(spark, tmp_path):
    raw_hits_df = builders.make_df(
        spark, [builders.make_raw_hit(event_label="two\nlines")] * 2, schemas.RAW_HITS
    )
    delimited.write_csv(raw_hits_df, str(tmp_path / "arriving.csv"))
    outputs = jobs.stream_clean_hits(
        spark, Feed(str(tmp_path / "arriving.csv")), str(tmp_path / "out")
    )
    assert outputs["live_events"].select("session_id", "event_label").collect() == [
        ("007:1", "two\nlines")
    ]


def hits_to_csv(*hit_numbers: int) -> str:
    rows = [schemas.RAW_COLUMNS]
    rows += [
        map(builders.make_raw_hit(hit_number=str(hit)).get, schemas.RAW_COLUMNS)
        for hit in hit_numbers
    ]
    return "".join(",".join(value or "" for value in row) + "\n" for row in rows)


@pytest.mark.parametrize("interval", [None, "1 second"])
def test_csv_stream_fails_on_unclosed_quote_and_recovers_after_fix(
    spark, tmp_path, interval
):
    input_dir = tmp_path / "arriving.csv"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    # The malformed record is synthetic.
    (input_dir / "a.csv").write_text(hits_to_csv(1, 2, 3).replace(",\n", ',"1\n', 1))
    with pytest.raises(PySparkException, match="Unclosed quote in line 2 of a.csv"):
        jobs.stream_clean_hits(
            spark, Feed(str(input_dir), interval=interval), output_dir
        )
    assert not spark.streams.active

    (input_dir / "a.csv").write_text(hits_to_csv(1, 2, 3))
    outputs = jobs.stream_clean_hits(spark, Feed(str(input_dir)), output_dir)
    assert sorted(outputs["live_events"].select("hit_number").collect()) == [
        (1,),
        (2,),
        (3,),
    ]


def test_csv_stream_writes_no_duplicates_after_crash(spark, tmp_path):
    input_dir = tmp_path / "arriving.csv"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "day 1.csv").write_text(hits_to_csv(0, 1))
    jobs.stream_clean_hits(spark, Feed(str(input_dir)), str(output_dir))
    for commit_file in output_dir.glob("_checkpoints/*/commits/*0*"):
        commit_file.unlink()
    (input_dir / "empty.csv").touch()
    (input_dir / "day 2.csv").write_text(hits_to_csv(1, 2))
    outputs = jobs.stream_clean_hits(
        spark, Feed(str(input_dir), files_per_batch=1), str(output_dir)
    )
    assert sorted(outputs["live_events"].select("hit_number").collect()) == [(1,), (2,)]
    assert outputs["live_rejected_hits"].select("reasons").collect() == [
        ("bad_hit_number",)
    ]


def test_replay_state_partitions_exceed_cores_only_for_large_inputs(
    spark, tmp_path, monkeypatch, configure
):
    num_cores = max(spark.sparkContext.defaultParallelism, 4)
    input_path = str(tmp_path / "table")
    df = spark.range(100 * num_cores, numPartitions=3)
    df.write.parquet(input_path)
    configure("spark.sql.shuffle.partitions", 100 * num_cores)
    monkeypatch.setattr("hitloom.streaming.feeds._ROWS_WORTH_A_TASK", 1)
    assert replay(spark, input_path, df.schema).state_partitions == num_cores
    monkeypatch.setattr("hitloom.streaming.feeds._ROWS_PER_STATE_PARTITION", 50)
    assert replay(spark, input_path, df.schema).state_partitions == 2 * num_cores


@pytest.mark.parametrize("name", ["live_funnel", "live_transitions"])
def test_totals_are_updated_from_temporary_copy_of_batch(
    spark, tmp_path, monkeypatch, name
):
    job, source, reference_sql = STREAMS[name]
    rows = [event("long:1", hit) for hit in (1, 2, 5000)]
    batch_files = []
    original_replace = VersionedTable.replace
    builders.write_rows(tmp_path / "feed" / "0.parquet", rows, schemas.EVENTS)

    def replace_and_capture_files(table, totals_df, version):
        batch_files.extend(path for path in totals_df.inputFiles() if "/batch-" in path)
        return original_replace(table, totals_df, version)

    monkeypatch.setattr(VersionedTable, "replace", replace_and_capture_files)
    outputs = job(spark, Feed(str(tmp_path / "feed")), str(tmp_path / "out"))
    conn = connect_duckdb(builders.write_data_dir(tmp_path / "all", **{source: rows}))
    assert_same_rows(outputs[name], conn.sql(reference_sql).to_arrow_table())
    assert batch_files and not any(files.exists(spark, path) for path in batch_files)


def test_long_session_transitions_avoid_broadcast_join(spark, tmp_path, monkeypatch):
    job, source, reference_sql = STREAMS["live_transitions"]
    batches = [
        [event(f"long:{n}", hit) for n in range(20) for hit in hits]
        for hits in ((1, 5000), (2, 3000))
    ]
    for batch_id, rows in enumerate(batches):
        builders.write_rows(
            tmp_path / "feed" / f"{batch_id}.parquet", rows, schemas.EVENTS
        )
    plans = []
    original_replace = VersionedTable.replace

    def replace_and_capture_plan(table, totals_df, version):
        plans.append(totals_df._jdf.queryExecution().executedPlan().toString())
        return original_replace(table, totals_df, version)

    monkeypatch.setattr(VersionedTable, "replace", replace_and_capture_plan)
    outputs = job(
        spark,
        Feed(str(tmp_path / "feed"), 1, state_partitions=1),
        str(tmp_path / "out"),
    )
    conn = connect_duckdb(
        builders.write_data_dir(tmp_path / "all", **{source: batches[0] + batches[1]})
    )
    assert_same_rows(
        outputs["live_transitions"], conn.sql(reference_sql).to_arrow_table()
    )
    # Expect one semi join per version of the block summaries; the first batch has no previous version.
    assert [(plan.count("LeftSemi"), plan.count("Broadcast")) for plan in plans] == [
        (1, 0),
        (2, 0),
    ]
