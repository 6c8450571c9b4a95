import zlib

import pytest
from pyspark.sql.functions import col, expr, lit

from hitloom.llm import queries
from hitloom.llm.language import LanguageModel, fit_language_model, identify_language
from hitloom.llm.sampling import bounded_sample
from tests.llm.corpus import (
    create_docs_df,
    in_order,
    make_edge_case_docs,
    read_table_rows,
)


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_language_model(queries.read(spark, data_dir, "documents"))


def test_held_out_documents_are_classified_correctly_and_not_rejected(spark, data_dir):
    labels = dict(read_table_rows(data_dir, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, data_dir).collect()
    assert in_order(row[:2] for row in rows) == in_order(
        (doc, zlib.crc32(b"%d" % doc) % 5 == 0) for doc in labels
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(
        row.lang_pred == labels[row.doc_id] and not row.rejected for row in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_and_sources_do_not_leak_into_predictions(
    spark, small_data_dir, tmp_path
):
    masked = {
        "lang": expr("if(crc32(string(doc_id)) % 5 = 0, 'xx', lang)"),
        "source": lit("elsewhere"),
    }
    queries.read(spark, small_data_dir, "documents").withColumns(masked).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected, actual = (
        queries.document_languages(spark, path).collect()
        for path in (small_data_dir, str(tmp_path))
    )
    assert in_order(expected) == in_order(actual)


def test_edge_case_docs_and_unknown_scripts(spark, model):
    docs = [
        *make_edge_case_docs(),
        (1, "12 + 3 = 15!"),
        (2, "Совсем другой язык и другие буквы " * 20),
        (3, "́"),
    ]
    rows = identify_language(create_docs_df(spark, docs), model).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score, row.rejected) for row in rows}
    assert len(rows) == len(docs)
    assert {predictions[doc_id] for doc_id in (1, 3, 9001, 9002, 9003)} == {
        ("und", 0.0, True)
    }
    assert all(
        predictions[doc_id][0] in model.languages for doc_id in (2, 9005, 9006, 9008)
    )
    assert predictions[2][2]
    assert len({(row.text, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )


def test_prediction_uses_full_text(spark, model, data_dir):
    texts = read_table_rows(data_dir, "documents", "lang", "text")
    english, german = (
        " ".join(text for lang, text in texts if lang == target_lang)
        for target_lang in ("en", "de")
    )
    assert (
        identify_language(
            create_docs_df(spark, [(1, english[:20_000] + german)]), model
        )
        .first()
        .lang_pred
        == "de"
    )


def create_two_alphabet_df(spark):
    # Both languages are synthetic. Every text occurs twice.
    words = {"aa": "abc bca", "zz": "xyz zyx"}
    rows = [
        (lang, " ".join([pair] * repeats))
        for lang, pair in words.items()
        for repeats in range(200, 210)
    ]
    return spark.createDataFrame(rows * 2, "lang string, text string")


def test_rejection_is_calibrated_on_full_text_scores(spark, monkeypatch):
    captured = []
    calibrate = LanguageModel.calibrated
    docs_df = create_two_alphabet_df(spark)
    with monkeypatch.context() as patch:
        patch.setattr(
            LanguageModel,
            "calibrated",
            lambda self, *args: captured.extend(args) or calibrate(self, *args),
        )
        fitted = fit_language_model(docs_df)
    logits, sizes, labels, _ = captured
    assert sizes.min() > 1600
    assert labels.tolist() == [0, 0, 1, 1]
    scores = {
        (row.lang, len(row.text) + 2): row.score
        for row in identify_language(docs_df, fitted).collect()
    }
    expected = [
        scores[fitted.languages[label], size] for label, size in zip(labels, sizes)
    ]
    assert fitted.chances(logits, sizes).max(axis=1) == pytest.approx(expected)


def test_excerpt_length_limits_training_text(spark):
    docs_df = create_two_alphabet_df(spark)
    short_model, long_model = (
        fit_language_model(docs_df, excerpts=1, excerpt_characters=size)
        for size in (2, 2000)
    )
    assert (
        short_model.embeddings.any(axis=1).sum()
        < long_model.embeddings.any(axis=1).sum()
    )
    with pytest.raises(ValueError, match="at least 1"):
        fit_language_model(docs_df, excerpt_characters=0)


def test_model_without_labels_predicts_undetermined_and_handles_empty_table(spark):
    unlabelled = create_docs_df(spark, [(1, "some words")]).withColumn(
        "lang", lit(None)
    )
    model = fit_language_model(unlabelled)
    assert identify_language(unlabelled, model).select(
        "lang_pred", "score", "rejected"
    ).first() == ("und", 0, True)
    assert identify_language(create_docs_df(spark, []), model).collect() == []


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n_parts), col("id"), 0.1, 100).collect()
        for n_parts in (1, 7)
    ]
    assert samples[0] == samples[1]
    assert len(samples[0]) == 100
