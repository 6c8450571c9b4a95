"""Incrementally maintain totals over sessions, which late hits can decrease as well as increase.

The state store holds a compact record of each hit, keyed by session and block of hit numbers and tagged with its batch
timestamp. Each batch therefore sees the previous and current state of every block it updates, and applies the delta to
the totals, at a cost that does not depend on the age of the stream.

Nearly all sessions fit in their first block. For the rest, a table stores a summary of each block, which is used to
correct the totals across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    collect_list,
    current_timestamp,
    explode,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
)

from hitloom.operators import funnel
from hitloom.operators.reshape import union_by_name
from hitloom.skew.blocks import collect_in_order, hit_block
from hitloom.sources.versioned import VersionedTable
from hitloom.streaming.feeds import evaluated_once


@dataclass(frozen=True)
class CountSpec:
    """Specification of an incrementally maintained count.

    ``note`` lists the columns kept in state for each hit. ``yields`` maps ``notes`` arrays, sorted by hit number, to
    rows of ``keys`` and counts. ``outline`` reduces such an array to a summary used when combining it with others.
    """

    keys: Sequence[str]
    note: Sequence[Column | str]
    yields: Callable[[DataFrame], DataFrame]
    outline: Column


def transition_count_spec() -> CountSpec:
    """Build the spec for counting transitions between consecutive hits.

    A block's summary is its first and last hit, since only those are adjacent to hits in other blocks.
    """

    def compute_deltas(signed_blocks: DataFrame) -> DataFrame:
        steps = signed_blocks.filter("size(notes) > 1").selectExpr(
            "*", "explode(sequence(1, size(notes) - 1)) AS step"
        )
        return steps.selectExpr(
            "notes[step - 1].event_name AS from_event",
            "notes[step].event_name AS to_event",
            "sign AS transition_count",
        )

    block_summary = expr("array_distinct(array(notes[0], element_at(notes, -1)))")
    return CountSpec(
        ["from_event", "to_event"], ["event_name"], compute_deltas, block_summary
    )


def funnel_count_spec(stages: funnel.Stages) -> CountSpec:
    """Build the spec for gated funnel counts by the date of each session's first hit.

    A block's summary is its first hit plus the first hit matching each stage.
    """

    def compute_deltas(signed_blocks: DataFrame) -> DataFrame:
        stage_flags = {
            stage.name: array_contains(col("notes")[stage.name], True)
            for stage in stages
        }
        num_passed = funnel.stages_passed(stages)
        return (
            signed_blocks.filter("size(notes) > 0")
            .withColumns(stage_flags)
            .select(
                expr("notes[0].source_event_date AS source_event_date"),
                col("sign").alias("sessions"),
                *(
                    (col("sign") * (num_passed > i).cast("int")).alias(stage.name)
                    for i, stage in enumerate(stages)
                ),
            )
        )

    first_matches = (
        f"slice(filter(notes, note -> note.`{stage.name}`), 1, 1)" for stage in stages
    )
    state_cols = [
        "source_event_date",
        *(stage.matches().alias(stage.name) for stage in stages),
    ]
    return CountSpec(
        ["source_event_date"],
        state_cols,
        compute_deltas,
        expr(f"concat(slice(notes, 1, 1), {', '.join(first_matches)})"),
    )


def running_blocks(hits: DataFrame, spec: CountSpec) -> DataFrame:
    """Aggregate hits by session and block.

    Each updated block has its current hits (``notes``), its hits before this batch (``earlier``), and a flag for
    whether its session extends beyond the first block (``is_long``).
    """
    batch_time = current_timestamp()
    hit_record = struct("hit_number", *spec.note, batch_time.alias("batch_time"))
    keyed_hits = hits.select(
        "session_id", hit_block(), hit_record.alias("note")
    ).withColumn("is_long", col("block") != 0)
    # Hits beyond the first block are also routed to block 0, to set its is_long flag without adding to its records.
    routed_hits = keyed_hits.withColumn(
        "to", explode(array_distinct(array("block", lit(0))))
    )
    blocks = routed_hits.groupBy("session_id", "to").agg(
        sort_array(collect_list(expr("if(block = to, note, NULL)"))).alias("notes"),
        F.max("is_long").alias("is_long"),
    )
    previous_hits = F.filter("notes", lambda hit: hit["batch_time"] != batch_time)
    return (
        blocks.filter("size(notes) > 0")
        .withColumnRenamed("to", "block")
        .withColumn("earlier", previous_hits)
    )


@dataclass(frozen=True)
class CorrectedTotalsSink:
    """Sink for :func:`running_blocks`. Each batch builds only on earlier table versions, so replays are idempotent."""

    tally: CountSpec
    outlines: VersionedTable
    totals: VersionedTable

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        with evaluated_once(batch_df) as blocks:
            signed_blocks = blocks.selectExpr(
                "stack(2, notes, 1L, earlier, -1L) AS (notes, sign)"
            )
            if blocks.filter("is_long").count():
                signed_blocks = signed_blocks.unionByName(
                    self._seam_changes(blocks.filter("is_long"), batch_id)
                )
            deltas = self.tally.yields(signed_blocks)
            previous_totals = self.totals.read(before=batch_id)
            count_cols = [
                name for name in deltas.columns if name not in self.tally.keys
            ]
            combined = (
                deltas
                if previous_totals is None
                else deltas.unionByName(previous_totals)
            )
            updated_totals = combined.groupBy(*self.tally.keys).agg(
                *(F.sum(name).alias(name) for name in count_cols)
            )
            self.totals.replace(
                updated_totals.filter(greatest(*count_cols, lit(0)) > 0), batch_id
            )

    def _seam_changes(self, blocks: DataFrame, batch_id: int) -> DataFrame:
        """Upsert block summaries and return signed boundary corrections for the updated multi-block sessions.

        A correction adds a session's concatenated summaries and subtracts the individual ones. The current correction
        is applied and the previous one retracted. Grouping summaries by session needs a shuffle anyway, so sessions
        are filtered with a sort-merge join instead of a broadcast.
        """
        upserted = self.outlines.upsert(
            blocks.select("session_id", "block", self.tally.outline.alias("notes")),
            batch_id,
        )
        versions = {
            1: self.outlines.read(before=batch_id + 1),
            -1: self.outlines.read(before=batch_id),
        }
        summaries = union_by_name(
            df.withColumn("sign", lit(sign))
            for sign, df in versions.items()
            if df is not None
        )
        affected = summaries.join(
            upserted.select("session_id").hint("merge"), "session_id", "left_semi"
        )
        by_session = affected.groupBy("session_id", "sign").agg(
            collect_in_order("block", "notes").alias("parts")
        )
        exploded = by_session.selectExpr(
            "sign", "posexplode(concat(array(flatten(parts)), parts)) AS (place, notes)"
        )
        return exploded.selectExpr("notes", "if(place = 0, sign, -sign) AS sign")
