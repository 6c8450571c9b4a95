"""Small synthetic corpora for tests."""

import os
from collections.abc import Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Doc = tuple[int | None, str | None]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "id",
    "node",
    "_key",
    "_computed",
    "_lines",
    "_cut_text",
    "_redacted",
    "whole",
    "rest",
    "score",
    "n_words",
    "removed_lines",
    "removed_spans",
    "hit_spans",
    "item_ids",
    "statistics",
    "pii_spans",
    "slot",
    "shard",
    "kept",
    "rejected",
    "contaminated",
    "length",
    "offset",
)


def generate_words(seed: int, count: int) -> list[str]:
    """Generate random words of 1 to 20 characters. Different seeds produce unrelated sequences."""
    rng = Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return [
        "".join(rng.choices(letters, k=rng.choice((1, 3, 5, 8, 9, 20))))
        for _ in range(count)
    ]


def replace_random_words(words: Sequence[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    edited = list(words)
    for index in Random(seed).sample(range(len(words)), n_edits):
        edited[index] = f"edit{seed}x{index}"
    return edited


def make_edge_case_docs() -> list[Doc]:
    """Build documents with null, empty, blank and very long texts; null, negative and duplicate ids; duplicate rows."""
    multiline_text = "\n".join(
        " ".join(generate_words(900 + line, 12)) for line in range(5)
    )
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\n\n\n\r"),
        (None, None),
        (None, multiline_text),
        (9004, multiline_text),
        (9004, multiline_text),
        (9004, "Same id, other words"),
        (-5, "same ID,\tother  words\n"),
        (9005, " ".join(generate_words(901, 150_000))),
        (9006, "x" * 300_000),
        (9007, "again " * 500),
        (9008, "😀 零 one word \x00 İ"),
    ]


def create_docs_df(
    spark: SparkSession, docs: Sequence[Doc], with_conflicts: bool = True
) -> DataFrame:
    """Create a documents DataFrame, by default with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    df = spark.createDataFrame(docs, "doc_id long, text string").coalesce(3)
    return (
        df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        if with_conflicts
        else df
    )


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    arrow_table = pq.read_table(
        os.path.join(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def in_order(rows: Sequence[Sequence]) -> list[tuple]:
    """Return the rows as tuples, sorted with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)
