"""Maintain visitor profiles as keyed state, so the cost of a batch scales with the visitors it contains.

A quantile sketch is exact while it holds far fewer values than its accuracy parameter, so typical visitors get an exact
median from bounded state. Medians for the few high-volume visitors are computed from a log of duration counts.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, percentile_approx

from hitloom.operators import users
from hitloom.skew.joins import lookup_join
from hitloom.skew.quantiles import quantiles_of_counts
from hitloom.sources.versioned import VersionedTable
from hitloom.streaming.feeds import evaluated_once

BUSY_SESSIONS = 10_000
_SKETCH_ACCURACY = 100_000
# Up to this many high-volume visitors are selected with an IN filter, so Parquet pushdown can skip the rest of the log.
_NAMED_VISITORS = 10


def _approx_median() -> Column:
    lower, negated_upper = (
        percentile_approx(sign * col(users.DURATION), 0.5, _SKETCH_ACCURACY)
        for sign in (1, -1)
    )
    return (lower - negated_upper) / 2


def running_sums(sessions: DataFrame) -> DataFrame:
    """Return one aggregate row per visitor, plus one count row per visitor and distinct duration ``value``."""
    exploded = sessions.withColumn("is_count", explode(lit([False, True])))
    keyed = exploded.selectExpr(
        "user_id",
        "is_count",
        f"if(is_count, {users.DURATION}, NULL) AS value",
        *(
            f"if(is_count, NULL, {name}) AS {name}"
            for name in users.INPUT_COLUMNS
            if name != "user_id"
        ),
    )
    return keyed.groupBy("user_id", "is_count", "value").agg(
        *users.profile_aggregates(_approx_median())
    )


@dataclass(frozen=True)
class ProfileUpsertSink:
    """Idempotent sink for :func:`running_sums`. Replaying a batch overwrites its earlier output."""

    durations: VersionedTable
    profiles: VersionedTable

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        with evaluated_once(batch_df) as updates:
            duration_counts = updates.filter("value IS NOT NULL").selectExpr(
                "user_id", "value", "session_count AS rows"
            )
            self.durations.upsert(duration_counts, batch_id)
            stats, is_hot_key = (
                updates.filter("NOT is_count AND user_id IS NOT NULL"),
                col("session_count") > BUSY_SESSIONS,
            )
            if hot_key_count := stats.filter(is_hot_key).count():
                medians = self._logged_medians(
                    stats.filter(is_hot_key).select("user_id"), hot_key_count, batch_id
                )
                stats = stats.filter(~is_hot_key).unionByName(
                    stats.filter(is_hot_key).drop(users.MEDIAN).join(medians, "user_id")
                )
            self.profiles.upsert(users.to_profiles(stats), batch_id)

    def _logged_medians(
        self, visitors: DataFrame, visitor_count: int, batch_id: int
    ) -> DataFrame:
        duration_log = self.durations.read(before=batch_id + 1)
        if visitor_count <= _NAMED_VISITORS:
            visitor_durations = duration_log.filter(
                col("user_id").isin([user_id for user_id, in visitors.collect()])
            )
        else:
            visitor_durations = lookup_join(
                duration_log, visitors, "user_id", "left_semi", "value"
            )
        latest_counts = visitor_durations.groupBy("user_id", "value").agg(
            F.max("rows").alias("rows")
        )
        return quantiles_of_counts(latest_counts, "user_id", {users.MEDIAN: 0.5}).drop(
            "rows"
        )
