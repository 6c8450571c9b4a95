"""Pipeline from raw documents to packed training sequences. Each stage's output is materialized as a table.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``, where ``TABLES`` contains ``documents`` and ``benchmark``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length

from hitloom.llm.decontamination import decontaminate
from hitloom.llm.frames import stored
from hitloom.llm.jaccard import ShingleJoin
from hitloom.llm.language import fit_language_model, identify_language
from hitloom.llm.lines import remove_repeated_lines
from hitloom.llm.packing import pack_pieces
from hitloom.llm.queries import SEQUENCE_TOKENS, read, training_pieces
from hitloom.session import build_session
from hitloom.sources.scratch import removed_afterwards


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, and nest all non-text columns in a struct to avoid name collisions."""
    return docs.select("doc_id", "text", expr("struct(* EXCEPT (text)) AS rest"))


def _restore_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs``, using the updated text and recomputing ``n_chars``."""
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    return result_df.select(
        *(
            updated_columns.get(name, col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identification model on the corpus labels and drop the documents it rejects.

    Null texts and texts without letters are rejected. If no document has a label, all documents are rejected.
    """
    return _restore_columns(
        identify_language(_pack_extra_columns(docs), fit_language_model(docs)).filter(
            "NOT rejected"
        ),
        docs,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents with no lines left.

    Null and empty texts pass through. Among identical rows, the first keeps its lines.
    """
    deduped_df = remove_repeated_lines(_pack_extra_columns(docs))
    return _restore_columns(
        deduped_df.filter(
            (col("n_removed_lines") == 0) | (col("n_removed_lines") < col("n_lines"))
        ),
        docs,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id. Texts without words pass through."""
    return ShingleJoin(docs).deduplicated()


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest. Null and empty texts pass through."""
    return _restore_columns(
        decontaminate(
            _pack_extra_columns(docs), read(spark, sf_dir, "benchmark")
        ).filter("NOT contaminated"),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token pieces with their ids and sequence positions. Null text is treated as empty."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Every stage processes texts in full, accepts null and duplicate ids, and returns empty output for empty input.
    Extra columns are preserved until the packing stage, regardless of their names.
    """
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Write the packed pieces to a new Parquet table and clean up the intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a text corpus."
    )
    parser.add_argument("tables")
    parser.add_argument("output")
    args, spark = parser.parse_args(), build_session()
    with removed_afterwards(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
