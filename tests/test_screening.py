"""Test that partition sizes in session validation stay bounded as the export grows."""

import pytest
from pyspark.sql.functions import spark_partition_id

from hitloom import schemas
from hitloom.operators import audit, quality, screening
from hitloom.plans import preprocess
from tests import builders
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job", [preprocess.preprocess, preprocess.report_quality])
def test_validation_bounds_partition_size_for_large_export(
    spark, tmp_path, monkeypatch, job
):
    hits = [
        builders.make_raw_hit(user_id=str(user), hit_number=str(hit))
        for user in range(1000)
        for hit in (1, 2)
    ]
    export = builders.write_rows(tmp_path / "hits.parquet", hits, schemas.RAW_HITS)
    partition_sizes = []

    def record_partition_sizes(*args):
        validated = screening.judged_hits(*args)
        partition_sizes.extend(
            count
            for _, count in validated.groupBy(spark_partition_id()).count().collect()
        )
        return validated

    monkeypatch.setattr(screening, "HITS_PER_TASK", 200)
    monkeypatch.setattr(preprocess, "judged_hits", record_partition_sizes)
    summary = dict(
        quality.report_summary(
            job(spark, export, str(tmp_path / "out"))["quality_report"]
        ).collect()
    )
    assert (
        sum(partition_sizes) == summary["clean_rows"] == 2000
        and summary["clean_sessions"] == 1000
    )
    assert max(partition_sizes) <= 300


def test_session_audit_bounds_partition_size_for_single_large_file(
    spark, tmp_path, monkeypatch
):
    hits = [
        builders.make_raw_hit(user_id=str(user), hit_number=str(hit))
        for user in range(700)
        for hit in (1, 2, 2)
    ]
    hits += [builders.make_raw_hit(user_id=None)] * 2
    raw = spark.read.parquet(
        builders.write_rows(tmp_path / "hits.parquet", hits, schemas.RAW_HITS)
    )
    expected = audit.visit_details(raw)
    monkeypatch.setattr(audit, "ROWS_PER_TASK", 200, raising=False)
    visits = audit.visit_details(raw)
    partition_sizes = [
        count
        for _, count in visits.groupBy(spark_partition_id())
        .sum("event_count")
        .collect()
    ]
    assert sum(partition_sizes) == 2102 and max(partition_sizes) <= 300
    assert_same_rows(visits, expected)
