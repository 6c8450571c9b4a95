"""Funnels over cleaned hits, with configurable stages and three definitions of reaching a stage.

* touched: at least one hit matches the stage, regardless of other stages;
* gated: the session touched this stage and all earlier ones, in any order;
* ordered: the session touched this stage and all earlier ones, in stage order.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    row_number,
    size,
    struct,
    try_divide,
    when,
)

from hitloom.functions.aggregates import (
    REPORT_DECIMALS,
    first_in_session,
    last_in_session,
    ratio_or_zero,
)
from hitloom.functions.stages import REPORT_FUNNEL, SHOP_FUNNEL, Stage
from hitloom.operators.reshape import explode_rows
from hitloom.skew.blocks import collect_in_order, hit_block
from hitloom.skew.heavy import apply_by_key_skew

Stages = Sequence[Stage]


def touch_aggregates(stages: Stages) -> list[Column]:
    """Build one aggregate flag per stage, true if any hit in the group matches it."""
    return [F.max(stage.matches()).alias(stage.name) for stage in stages]


def stages_passed(stages: Stages) -> Column:
    """Count a session's true stage flags before the first false one."""
    when_clauses = " ".join(
        f"WHEN NOT `{stage.name}` THEN {index}" for index, stage in enumerate(stages)
    )
    return expr(f"CASE {when_clauses} ELSE {len(stages)} END")


def gated_counts(stages: Stages, num_passed: Column | None = None) -> list[Column]:
    """Count all sessions and those passing each stage. ``num_passed`` is derived from the stage flags by default."""
    num_passed = stages_passed(stages) if num_passed is None else num_passed
    counts = (
        count_if(num_passed > index).alias(stage.name)
        for index, stage in enumerate(stages)
    )
    return [F.count("*").alias("sessions"), *counts]


def stage_flags(
    events: DataFrame, stages: Stages = SHOP_FUNNEL, also: Sequence[Column] = ()
) -> DataFrame:
    """Return each session's stage flags and ``stages_passed``, plus any extra aggregates in ``also``."""
    flags = events.groupBy("session_id").agg(*touch_aggregates(stages), *also)
    return flags.withColumn("stages_passed", stages_passed(stages))


def _unpivot_stage_counts(
    counts: DataFrame,
    stages: Stages,
    metrics: Callable[[Stage, Column, Column], Mapping[str, Column]],
) -> DataFrame:
    """Unpivot one row of counts into a row per stage. ``metrics`` takes the stage, its count and the previous count."""
    bases = ["sessions", *(stage.name for stage in stages)]
    return explode_rows(
        counts,
        (
            {
                "stage": lit(stage.name),
                "stage_order": lit(order),
                **metrics(stage, col(stage.name), col(base)),
            }
            for order, (stage, base) in enumerate(zip(stages, bases), start=1)
        ),
    )


def gated_funnel(events: DataFrame, stages: Stages = SHOP_FUNNEL) -> DataFrame:
    """Compute the gated funnel with rounded conversion and drop-off rates. Stage counts are non-increasing."""

    def rounded_ratio(numerator: Column, denominator: Column | str) -> Column:
        return F.round(ratio_or_zero(numerator, denominator), REPORT_DECIMALS)

    def build_metrics(_: Stage, count: Column, prev_count: Column) -> dict[str, Column]:
        return {
            "stage_count": count,
            "stage_conversion": rounded_ratio(count, prev_count),
            "cumulative_conversion": rounded_ratio(count, "sessions"),
            "drop_off_count": prev_count - count,
            "drop_off_percent": rounded_ratio(prev_count - count, prev_count),
        }

    return _unpivot_stage_counts(
        stage_flags(events, stages).agg(*gated_counts(stages)), stages, build_metrics
    )


def touched_funnel(events: DataFrame, stages: Stages = REPORT_FUNNEL) -> DataFrame:
    """Compute the ungated funnel. Sessions can skip stages, so conversion may exceed 1 and drop-off be negative."""

    def build_metrics(_: Stage, count: Column, prev_count: Column) -> dict[str, Column]:
        return {
            "stage_count": count,
            "stage_conversion": try_divide(count, prev_count),
            "cumulative_conversion": try_divide(count, "sessions"),
            "drop_off_count": prev_count - count,
            "drop_off_pct": try_divide(prev_count - count, prev_count),
        }

    counts = stage_flags(events, stages).agg(
        F.count("*").alias("sessions"),
        *(count_if(stage.name).alias(stage.name) for stage in stages),
    )
    return _unpivot_stage_counts(counts, stages, build_metrics)


def _stage_hit_aggregates(stages: Stages) -> list[Column]:
    hit = col("hit_number")
    return [
        F.min(hit).alias("first_hit"),
        *(collect_list(when(s.matches(), hit)).alias(s.name) for s in stages),
    ]


def _advance_stages(stages: Stages, reached: int) -> Column:
    """Count the stages reached in order, resuming from ``reached``, over the :func:`_stage_hit_aggregates` columns."""

    def advance(acc: Column, hit_numbers: Column) -> Column:
        next_hit = array_min(F.filter(hit_numbers, lambda number: number >= acc["at"]))
        return struct(
            next_hit.alias("at"),
            (acc["reached"] + next_hit.isNotNull().cast("int")).alias("reached"),
        )

    initial_state = struct(col("first_hit").alias("at"), lit(reached).alias("reached"))
    return aggregate(
        array(*(stage.name for stage in stages[reached:])), initial_state, advance
    )["reached"]


def _progress_direct(events: DataFrame, stages: Stages) -> DataFrame:
    sessions = events.groupBy("session_id").agg(*_stage_hit_aggregates(stages))
    touched_flags = ((size(stage.name) > 0).alias(stage.name) for stage in stages)
    return sessions.select(_advance_stages(stages, 0).alias("in_order"), *touched_flags)


def _progress_by_block(events: DataFrame, stages: Stages) -> DataFrame:
    """Compute funnel progress by folding small lookup tables that map stages reached before each block to after it."""
    lookup = array(
        *(_advance_stages(stages, reached) for reached in range(len(stages))),
        lit(len(stages)),
    )
    in_order = aggregate(
        collect_in_order("block", lookup), lit(0), lambda acc, table: get(table, acc)
    )
    touched_flags = (F.max(size(stage.name) > 0).alias(stage.name) for stage in stages)
    blocks = events.groupBy("session_id", hit_block()).agg(
        *_stage_hit_aggregates(stages)
    )
    return (
        blocks.groupBy("session_id")
        .agg(in_order.alias("in_order"), *touched_flags)
        .drop("session_id")
    )


def ordered_funnel(events: DataFrame, stages: Stages = SHOP_FUNNEL) -> DataFrame:
    """Compute the funnel with hit order enforced, alongside gated counts. One hit may satisfy several stages."""
    plans = (
        partial(plan, stages=stages) for plan in (_progress_direct, _progress_by_block)
    )
    counts = apply_by_key_skew(events, ["session_id"], *plans).agg(
        *gated_counts(stages, col("in_order")),
        struct(*gated_counts(stages)).alias("gated"),
    )

    def build_metrics(
        stage: Stage, count: Column, prev_count: Column
    ) -> dict[str, Column]:
        return {
            "ordered_count": count,
            "gated_count": col("gated")[stage.name],
            "stage_conversion": ratio_or_zero(count, prev_count),
        }

    return _unpivot_stage_counts(counts, stages, build_metrics)


def funnel_by_date_device(events: DataFrame, stages: Stages = SHOP_FUNNEL) -> DataFrame:
    """Compute gated counts for each UTC start date and device category."""
    dimensions = [
        F.min("event_timestamp").cast("date").alias("session_date"),
        first_in_session("device_type").alias("device_type"),
    ]
    return (
        stage_flags(events, stages, dimensions)
        .groupBy("session_date", "device_type")
        .agg(*gated_counts(stages))
    )


def dropoff_exit_pages(
    events: DataFrame, stages: Stages = SHOP_FUNNEL, limit: int = 10
) -> DataFrame:
    """Return the top exit pages of sessions that dropped off, grouped by the first stage they missed."""
    missed_stage = get(lit([stage.name for stage in stages]), "stages_passed")
    exits = (
        stage_flags(events, stages, [last_in_session("page_path").alias("exit_page")])
        .filter(col("stages_passed") < len(stages))
        .groupBy("stages_passed", "exit_page")
        .agg(F.count("*").alias("sessions"))
    )
    # Safe to broadcast: one row per stage.
    dropoffs = broadcast(
        exits.groupBy("stages_passed").agg(F.sum("sessions").alias("dropoffs"))
    )
    rank = row_number().over(
        Window.partitionBy("stages_passed").orderBy(desc("sessions"), "exit_page")
    )
    top_pages = (
        exits.filter(isnotnull("exit_page"))
        .withColumn("page_rank", rank)
        .filter(col("page_rank") <= limit)
    )
    return top_pages.join(dropoffs, "stages_passed").select(
        missed_stage.alias("missed_stage"),
        "exit_page",
        "sessions",
        "page_rank",
        (col("sessions") / col("dropoffs")).alias("share_of_dropoffs"),
    )
