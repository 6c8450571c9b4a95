from collections import Counter

import pytest

from hitloom.llm import queries
from hitloom.llm.sharding import assign_shards, assign_slots, write_shards
from tests.llm.corpus import (
    create_docs_df,
    in_order,
    make_edge_case_docs,
    read_table_rows,
)


def test_slot_counts_per_shard_differ_by_at_most_one():
    assert set(Counter(assign_slots(100)).values()) == {655, 656}


def test_removing_shard_reassigns_few_other_slots():
    before = assign_slots(50)
    after = assign_slots([shard for shard in range(50) if shard != 7])
    assert 7 not in after
    assert sum(old not in (new, 7) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(("shards", "slots"), [(0, 7), (8, 7), (3, 9), (3, 2**31 - 1)])
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError, match="prime"):
        assign_slots(shards, slots)


def test_document_shards_assigns_all_docs_without_shuffle_or_python_udfs(
    spark, data_dir
):
    sharded_df = queries.document_shards(spark, data_dir)
    slot_to_shard = assign_slots(queries.SHARDS)
    rows = sharded_df.collect()
    assert in_order((row.doc_id,) for row in rows) == in_order(
        read_table_rows(data_dir, "documents", "doc_id")
    )
    assert all(row.shard == slot_to_shard[row.slot] for row in rows)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in ("hashpartitioning", "Python", "Arrow", "ExistingRDD")
    )


def test_edge_case_docs_round_trip_through_sharded_parquet(spark, tmp_path):
    sharded_df = assign_shards(
        create_docs_df(spark, make_edge_case_docs()), 3, slots=13
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert in_order((row.doc_id, row.text) for row in rows) == in_order(
        make_edge_case_docs()
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    assert all(row.shard == assign_slots(3, 13)[row.slot] for row in rows)


def test_handles_empty_input(spark):
    assert assign_shards(create_docs_df(spark, []), 3).collect() == []
