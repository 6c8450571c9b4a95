"""Streaming jobs. Each writes its tables and checkpoint under ``output`` and resumes from there.

No job uses a watermark, so batch boundaries, arrival order and restarts do not affect the final tables.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hitloom import schemas
from hitloom.functions.stages import SHOP_FUNNEL
from hitloom.operators import cleaning, outliers
from hitloom.operators.funnel import Stages
from hitloom.sources import files
from hitloom.sources.tables import read_table
from hitloom.sources.versioned import VersionedTable
from hitloom.streaming import corrections, profiles, state
from hitloom.streaming.feeds import FeedStream, Feed


def stream_clean_hits(
    spark: SparkSession, raw_hits: Feed, output: str
) -> dict[str, DataFrame]:
    """Append deduplicated valid hits to ``live_events`` and all invalid rows to ``live_rejected_hits``."""
    source = FeedStream(spark, raw_hits, schemas.RAW_HITS, output, "live_events")
    validated = cleaning.validate_hits(source.rows)
    streams = {
        "live_events": state.deduplicate_valid_events(validated),
        "live_rejected_hits": cleaning.invalid_rows(validated),
    }
    writers = {
        name: df.writeStream.format("parquet").option("path", files.join(output, name))
        for name, df in streams.items()
    }
    source.write(writers)
    return {
        name: spark.read.schema(df.schema).parquet(files.join(output, name))
        for name, df in streams.items()
    }


def stream_sessions(
    spark: SparkSession, events: Feed, output: str
) -> dict[str, DataFrame]:
    """Maintain ``live_sessions`` by upserting the sessions changed in each batch."""
    table = VersionedTable(spark, files.join(output, "live_sessions"), ["session_id"])
    source = FeedStream(spark, events, schemas.EVENTS, output, "live_sessions")
    source.run(state.running_sessions(source.rows), table.upsert)
    return {"live_sessions": table.read()}


def stream_hourly_traffic(
    spark: SparkSession, events: Feed, output: str
) -> dict[str, DataFrame]:
    """Maintain ``live_traffic``: hit, session and visitor counts by UTC hour and device category."""
    table = VersionedTable(
        spark, files.join(output, "live_traffic"), ["hour_start", "device_type"]
    )
    source = FeedStream(spark, events, schemas.EVENTS, output, "live_traffic")
    source.run(state.running_hourly_traffic(source.rows), table.upsert)
    return {"live_traffic": table.read()}


def _maintain_totals(
    spark: SparkSession,
    events: Feed,
    output: str,
    name: str,
    spec: corrections.CountSpec,
) -> dict[str, DataFrame]:
    block_summaries = VersionedTable(
        spark, files.join(output, f"{name}_outlines"), ["session_id", "block"]
    )
    sink = corrections.CorrectedTotalsSink(
        spec, block_summaries, VersionedTable(spark, files.join(output, name))
    )
    source = FeedStream(spark, events, schemas.EVENTS, output, name)
    source.run(corrections.running_blocks(source.rows, spec), sink)
    return {name: sink.totals.read()}


def stream_funnel(
    spark: SparkSession, events: Feed, output: str, stages: Stages = SHOP_FUNNEL
) -> dict[str, DataFrame]:
    """Maintain ``live_funnel``: gated funnel counts by the source date of each session's earliest hit."""
    return _maintain_totals(
        spark, events, output, "live_funnel", corrections.funnel_count_spec(stages)
    )


def stream_transitions(
    spark: SparkSession, events: Feed, output: str
) -> dict[str, DataFrame]:
    """Maintain ``live_transitions``. A late hit between two others replaces their transition with two new ones."""
    return _maintain_totals(
        spark, events, output, "live_transitions", corrections.transition_count_spec()
    )


def stream_user_behavior(
    spark: SparkSession, sessions: Feed, output: str
) -> dict[str, DataFrame]:
    """Maintain ``live_profiles`` with exact medians, upserting only the visitors in each batch."""
    sink = profiles.ProfileUpsertSink(
        durations=VersionedTable(
            spark, files.join(output, "profile_durations"), order=["user_id"]
        ),
        profiles=VersionedTable(
            spark, files.join(output, "live_profiles"), ["user_id"]
        ),
    )
    source = FeedStream(spark, sessions, schemas.SESSIONS, output, "live_profiles")
    source.run(profiles.running_sums(source.rows), sink)
    return {"live_profiles": sink.profiles.read()}


def _load_or_fit_baseline(
    spark: SparkSession, history: str, path: str
) -> outliers.Baseline:
    """Load the saved baseline, or fit and save it on the first run, so scoring is consistent across restarts."""
    baseline = files.read_json(spark, path)
    if baseline is None:
        baseline = outliers.fit_baseline(read_table(spark, history, schemas.SESSIONS))
        files.write_json(spark, path, baseline)
    return {
        feature: outliers.FeatureStats(*stats) for feature, stats in baseline.items()
    }


def stream_outlier_alerts(
    spark: SparkSession, history: str, events: Feed, output: str
) -> dict[str, DataFrame]:
    """Maintain ``live_alerts``: sessions that are outliers relative to ``history``, deleted once no longer flagged."""
    baseline = _load_or_fit_baseline(
        spark, history, files.join(output, "alert_baseline.json")
    )
    table = VersionedTable(spark, files.join(output, "live_alerts"), ["session_id"])
    source = FeedStream(spark, events, schemas.EVENTS, output, "live_alerts")
    scored = outliers.with_robust_z(state.running_sessions(source.rows), baseline)
    alert_updates = scored.select(
        "session_id", "user_id", "event_count", "robust_z_max", "feature_count_flagged"
    )
    sink = partial(table.upsert, delete_if=col("feature_count_flagged") == 0)
    source.run(alert_updates, sink)
    return {"live_alerts": table.read()}
