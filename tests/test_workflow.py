import inspect
from dataclasses import replace

import pytest

from hitloom import cli, schemas
from hitloom.plans.workflow import MissingInput, Stage, Workflow
from hitloom.sources.tables import write_tables
from tests import builders


def test_stages_rerun_only_when_input_changes(spark, tmp_path):
    written_tables = []

    def make_job(table):
        def job(spark, _, output_dir):
            written_tables.append(table)
            return write_tables(spark, {table: spark.range(1)}, output_dir)

        return job

    export_path = tmp_path / "hits.csv"
    export_path.write_text("one")
    stages = {
        "first": Stage(make_job("a"), ("a",)),
        "second": Stage(make_job("b"), ("b",), reads="a"),
    }
    workflow = Workflow(spark, str(export_path), str(tmp_path / "out"), stages)
    with pytest.raises(MissingInput, match="run stage first first"):
        workflow.run_stage("second")
    workflow.run_unfinished()
    workflow.run_unfinished()
    assert written_tables == ["a", "b"]
    workflow.run_stage("first")
    workflow.run_unfinished()
    assert written_tables == ["a", "b"] * 2
    export_path.write_text("another")
    workflow.run_unfinished()
    assert written_tables == ["a", "b"] * 3


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_job_has_cli_subcommand(job):
    required_args = [
        p.name
        for p in inspect.signature(job).parameters.values()
        if p.default is p.empty
    ][1:]
    assert (
        cli.build_parser()
        .parse_args([job.__name__.replace("_", "-"), *required_args])
        .job
        is job
    )


def test_cli_runs_batch_and_streaming_jobs(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    builders.write_rows(
        tmp_path / "in" / "0.parquet",
        [builders.event("u:1", 1), builders.event("v:1", 1)],
        schemas.EVENTS,
    )
    paths = [str(tmp_path / "in"), str(tmp_path / "out")]
    cli.main(["analyze-journeys", *paths, "--min-sessions", "2"])
    assert spark.read.parquet(str(tmp_path / "out" / "patterns")).collect() == [
        ("PAGE", 1, 2, 0.0)
    ]
    cli.main(["--show", "5", "stream-funnel", *paths, "--files-per-batch", "1"])
    assert "2024-03-09" in capsys.readouterr().out
    cli.main(["export-csv", str(tmp_path / "out" / "journeys"), str(tmp_path / "out")])
    assert '"[""PAGE""]"' in "".join(
        part.read_text() for part in tmp_path.glob("out/journeys.csv/*.csv")
    )


def test_named_query_output_persists_after_scratch_cleanup(
    spark, tmp_path, monkeypatch, small_data_dir
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["run-query", "feature_distributions", small_data_dir, str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "feature_distributions")).count() == 6
