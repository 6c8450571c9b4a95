"""Resumable pipeline that runs every stage from raw export to conversion model in one output directory.

Each stage keeps a checkpoint file in ``_stages``. The checkpoint is cleared before the stage writes anything and
saved once all its tables are committed, so no stage reads a partially written table. It also records the input
version, so a stage is rerun when its input changes.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from hitloom import schemas
from hitloom.concurrency import run_concurrently
from hitloom.operators.reshape import union_by_name
from hitloom.plans import analysis, modeling, preprocess
from hitloom.sources import files
from hitloom.sources.tables import read_stored, write_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage with its job, main output tables and input table.

    ``job`` takes (spark, input path, output directory). If ``reads`` is None, the input is the raw export.
    """

    job: Callable[[SparkSession, str, str], dict[str, DataFrame]]
    tables: tuple[str, ...]
    reads: str | None = None


def _train_on_profiles(
    spark: SparkSession, profiles: str, output: str
) -> dict[str, DataFrame]:
    return modeling.train_models(
        spark, files.join(output, "sessions"), output, profiles=profiles
    )


STAGES = {
    "preprocess": Stage(preprocess.preprocess, ("events", "sessions")),
    "journeys": Stage(
        analysis.analyze_journeys,
        ("journeys", "transitions", "patterns", "funnel"),
        "events",
    ),
    "segments": Stage(analysis.segment_users, ("user_features",), "sessions"),
    "anomalies": Stage(analysis.detect_anomalies, ("anomaly_scores",), "sessions"),
    "models": Stage(
        _train_on_profiles, ("modeling_table", "model_comparison"), "user_features"
    ),
}


class MissingInput(FileNotFoundError):
    """Raised when a stage is started before an upstream stage has finished."""


@dataclass(frozen=True)
class Workflow:
    """Orchestrates the pipeline stages for one export and one output directory."""

    spark: SparkSession
    export: str
    output: str
    stages: Mapping[str, Stage]

    def is_finished(self, name: str) -> bool:
        """Return whether a stage's last run completed and its output tables still exist."""
        tables_complete = (
            files.is_complete(self.spark, self._path(table))
            for table in self.stages[name].tables
        )
        return bool(self._record(name)) and all(tables_complete)

    def run_stage(self, name: str) -> dict[str, DataFrame]:
        """Run one stage, even if it has already finished."""
        if name not in self.stages:
            raise ValueError(
                f"Unknown stage {name!r}; choose from {', '.join(self.stages)}"
            )
        stage = self.stages[name]
        upstream = self._supplier(name)
        self._require_input(name)
        checkpoint = {"input": self._input_version(name), "run": uuid.uuid4().hex}
        files.write_json(self.spark, self._record_path(name), {})
        written = stage.job(
            self.spark,
            self._path(stage.reads) if upstream else self.export,
            self.output,
        )
        files.write_json(self.spark, self._record_path(name), checkpoint)
        return written

    def run_unfinished(self, after: str | None = None) -> None:
        """Run unfinished or stale stages. Stages that share an upstream stage run concurrently."""

        def run_with_downstream(name: str) -> None:
            if self.is_finished(name) and self._record(name)[
                "input"
            ] == self._input_version(name):
                log.info("Stage %s is finished already", name)
            else:
                self.run_stage(name)
            self.run_unfinished(after=name)

        ready_stages = (name for name in self.stages if self._supplier(name) == after)
        run_concurrently(
            self.spark,
            {name: partial(run_with_downstream, name) for name in ready_stages},
        )

    def table_counts(self) -> DataFrame:
        """Return the ``row_count`` of each stage's main output tables."""
        return union_by_name(
            read_stored(
                self.spark, self._path(table), layout_if_empty=schemas.build_struct()
            ).agg(lit(table).alias("table_name"), count("*").alias("row_count"))
            for stage in self.stages.values()
            for table in stage.tables
        )

    def _path(self, table: str) -> str:
        return files.join(self.output, table)

    def _record_path(self, name: str) -> str:
        return files.join(self.output, "_stages", f"{name}.json")

    def _record(self, name: str) -> dict:
        return files.read_json(self.spark, self._record_path(name)) or {}

    def _supplier(self, name: str) -> str | None:
        return next(
            (
                candidate
                for candidate, stage in self.stages.items()
                if self.stages[name].reads in stage.tables
            ),
            None,
        )

    def _require_input(self, name: str) -> None:
        if upstream := self._supplier(name):
            self._require_input(upstream)
            if not self.is_finished(upstream):
                raise MissingInput(
                    f"Stage {name} reads {self.stages[name].reads}; run stage {upstream} first"
                )

    def _input_version(self, name: str) -> str | None:
        upstream = self._supplier(name)
        return (
            self._record(upstream).get("run")
            if upstream
            else files.get_fingerprint(self.spark, self.export)
        )


def run_all(
    spark: SparkSession, export: str, output: str, stages: Mapping[str, Stage] = STAGES
) -> dict[str, DataFrame]:
    """Run every unfinished stage from raw export to conversion model, and write the ``table_counts``."""
    workflow = Workflow(spark, export, output, stages)
    workflow.run_unfinished()
    return write_tables(spark, {"table_counts": workflow.table_counts()}, output)


def run_stage(
    spark: SparkSession, stage: str, export: str, output: str
) -> dict[str, DataFrame]:
    """Run a single stage: preprocess, journeys, segments, anomalies or models."""
    return Workflow(spark, export, output, STAGES).run_stage(stage)
