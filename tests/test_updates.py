from datetime import timedelta

import pytest

from hitloom import schemas
from hitloom.operators.late import with_refresh_status
from hitloom.plans import updates
from hitloom.sources.versioned import VersionedTable
from tests import builders
from tests.builders import START, event, make_raw_hit
from tests.compare import assert_same_rows


def make_delivered_hit(day, user, hit, page, **overrides):
    fields = {
        "hit_number": str(hit),
        "hit_time_ms": str(hit * 1000),
        "page_path": page,
        "device_type": None,
    }
    return make_raw_hit(
        user_id=user, delivered_at=START + timedelta(days=day), **fields | overrides
    )


EXISTING_EVENTS = [
    event(f"{user}:1", 1) for user in ("fixed", "torn", "idle", "unclear")
]
FIRST_BATCH = [
    make_delivered_hit(1, "fixed", 1, "/first"),
    make_delivered_hit(1, "new", 1, "/new"),
    make_delivered_hit(1, "idle", 0, "/invalid"),
]
SECOND_BATCH = [
    *[make_delivered_hit(2, "fixed", 1, "/second")] * 2,
    make_delivered_hit(2, "torn", 2, "/other-device", device_type="mobile"),
    *(
        make_delivered_hit(2, user, 1, page)
        for user in ("new", "unclear")
        for page in ("/either", "/or")
    ),
]


@pytest.fixture
def run(spark, tmp_path):
    events_path = builders.write_rows(
        tmp_path / "events.parquet", EXISTING_EVENTS, schemas.EVENTS
    )

    def run_job(job, rows, output_dir="out"):
        late_hits_path = builders.write_rows(
            tmp_path / "late.parquet", rows, schemas.LATE_HITS
        )
        return job(spark, events_path, late_hits_path, str(tmp_path / output_dir))

    return run_job


def test_incremental_merge_matches_single_batch_merge(run):
    single_batch = run(updates.merge_late_hits, FIRST_BATCH + SECOND_BATCH, "together")
    pages_df = (
        single_batch["merged_events"]
        .filter("page_path != '/home'")
        .select("user_id", "page_path")
    )
    assert sorted(pages_df.collect()) == [
        ("fixed", "/second"),
        ("new", "/new"),
        ("torn", "/other-device"),
    ]
    rejection_counts_df = single_batch["refused_late_hits"].groupBy("reasons").count()
    assert dict(rejection_counts_df.collect()) == {
        "bad_hit_number": 1,
        "ambiguous_version": 4,
    }

    run(updates.merge_late_hits, FIRST_BATCH)
    incremental = run(updates.merge_late_hits, SECOND_BATCH)
    for table in ("merged_events", "refused_late_hits"):
        assert_same_rows(incremental[table], single_batch[table])


def test_reprocessing_old_batch_preserves_newer_updates(run):
    run(updates.refresh_sessions, FIRST_BATCH)
    expected = run(updates.refresh_sessions, SECOND_BATCH)[
        "refreshed_sessions"
    ].toArrow()
    assert_same_rows(
        run(updates.refresh_sessions, FIRST_BATCH)["refreshed_sessions"], expected
    )
    merged_df = run(updates.merge_late_hits, FIRST_BATCH)["merged_events"]
    assert merged_df.filter("user_id = 'fixed'").select("page_path").collect() == [
        ("/second",)
    ]


def test_interrupted_refresh_can_be_retried_idempotently(run, monkeypatch):
    original_upsert = VersionedTable.upsert

    def fail_on_session_upsert(table, *args):
        if table.keys == ["session_id"]:
            raise InterruptedError
        return original_upsert(table, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "upsert", fail_on_session_upsert)
        run(updates.refresh_sessions, FIRST_BATCH + SECOND_BATCH)

    outputs = run(updates.refresh_sessions, FIRST_BATCH + SECOND_BATCH)
    sessions_df = with_refresh_status(
        outputs["refreshed_sessions"], outputs["refresh_log"]
    )
    assert sorted(
        sessions_df.select("user_id", "exit_page", "refresh_status").collect()
    ) == [
        ("fixed", "/second", "updated"),
        ("idle", "/home", "untouched"),
        ("new", "/new", "inserted"),
        ("torn", "/home", "held"),
        ("unclear", "/home", "untouched"),
    ]
    assert outputs["changed_sessions"].count() == 2
    assert outputs["held_sessions"].select("reasons").collect() == [
        ("conflicting_device_type",)
    ]
    expected = outputs["refreshed_sessions"].toArrow()
    assert_same_rows(
        run(updates.refresh_sessions, FIRST_BATCH + SECOND_BATCH)["refreshed_sessions"],
        expected,
    )
