"""Corpus queries that run each operator with production settings on a directory of tables and return a summary."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    transform,
    translate,
    trim,
    when,
)

from hitloom.llm.decontamination import decontaminate
from hitloom.llm.jaccard import ShingleJoin
from hitloom.llm.language import fit_language_model, identify_language
from hitloom.llm.lines import remove_repeated_lines
from hitloom.llm.neighbours import find_near_duplicates
from hitloom.llm.packing import pack_pieces
from hitloom.llm.pii import fit_span_model, redact_personal_data
from hitloom.llm.pii_candidates import BASE_KINDS
from hitloom.llm.quality import fit_quality_rules, score_quality
from hitloom.llm.sharding import assign_shards
from hitloom.llm.substrings import remove_repeated_passages
from hitloom.llm.tokens import tokenize_into_pieces
from hitloom.sources import files

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 4096
SHARDS = 256
QUALITY_THRESHOLD = 0.7


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{table}.parquet"))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces, loading the tokenizer from the directory in ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    ).withColumn("ids_crc32", crc32("ids"))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Flag the rows in ``fold``. A null id yields null, excluding the row from both the training and held-out sets."""
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences and a checksum of its token ids."""
    return pack_pieces(
        training_pieces(read(spark, data_dir, "documents")).drop("ids"), SEQUENCE_TOKENS
    ).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return ShingleJoin(read(spark, data_dir, "documents")).components()


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and cluster, linking pairs with a cosine similarity of at least 0.9."""
    return find_near_duplicates(read(spark, data_dir, "embeddings")).vectors


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and return each document's line counts and text hash."""
    return remove_repeated_lines(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        sha2(coalesce("text", lit("")), 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's word counts and a hash of the remaining words."""
    spaced_text = translate(coalesce("text", lit("")), "\t\n\v\f\r", " " * 5)
    normalized_text = trim(
        when(
            spaced_text.contains("  "), regexp_replace(spaced_text, "  +", " ")
        ).otherwise(spaced_text)
    )
    return remove_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot, shard and text size in bytes."""
    return assign_shards(read(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "slot",
        "shard",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = fit_language_model(docs.filter(~held_out))
    return identify_language(docs, model).select(
        "doc_id", held_out, "lang_pred", "score", "rejected"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding the labels of one of four folds out of training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    rules = fit_quality_rules(docs, read(spark, data_dir, "labels").filter(~held_out))
    return score_quality(docs, rules, QUALITY_THRESHOLD).select(
        "doc_id", held_out, "score", "predicted"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarize the matching items."""
    return decontaminate(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: base span counts by kind, a hash of the base spans, and a list of all spans."""
    docs = read(spark, data_dir, "documents")
    count_exprs = (
        f"bigint(size(filter(pii_spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
        for kind in BASE_KINDS
    )
    return redact_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *map(expr, count_exprs),
        sha2(_format_spans(F.filter("pii_spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("pii_spans")).alias("spans"),
    )
