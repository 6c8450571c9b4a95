"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017)."""

import unicodedata
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, create_map, lit, xxhash64

from hitloom.llm.arrays import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
    to_lists,
)
from hitloom.llm.frames import share, with_computed_columns
from hitloom.llm.sampling import bounded_sample

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 17
EMBEDDING_DIM = 16
MAX_LANGUAGES = 1000

_SPACE = ord(" ")
_BATCH_DOCUMENTS = 32
_BATCH_CHARACTERS = 16
_STEPS = 1500
_RATE = 4.0


def _normalize_characters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowercase and space-pad each text, collapsing runs of anything but letters and marks into one space.
    Return the code points, their offsets, and whether each text contains a letter."""
    padded = [f" {text} ".lower() for text in texts.fill_null("").to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    offsets = sizes_to_offsets(list(map(len, padded)))
    counts = np.bincount(code_points)
    categories = np.zeros(len(counts), np.uint8)
    categories[counts > 0] = [
        ord(unicodedata.category(chr(code_point))[0])
        for code_point in np.flatnonzero(counts)
    ]
    categories = categories[code_points]
    is_letter = categories == ord("L")
    in_word = is_letter | (categories == ord("M"))
    mask = in_word | np.roll(in_word, 1)
    mask[offsets[:-1]] = True
    return (
        np.where(in_word, code_points, _SPACE)[mask],
        sizes_to_offsets(sum_segments(mask, offsets)),
        sum_segments(is_letter, offsets) > 0,
    )


def _hash_ngrams(characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the hash bucket for each n-gram length and start position, or 0 if the n-gram overruns the text."""
    buckets = np.empty((MAX_NGRAM_LENGTH, len(characters)), np.uint32)
    hashes = np.zeros(len(characters), np.uint32)
    for length, row in enumerate(buckets, 1):
        hashes = (hashes ^ hashes >> 15 ^ np.roll(characters, 1 - length)) * np.uint32(
            0x9E3779B1
        )
        np.maximum(hashes >> 32 - BUCKET_BITS, 1, out=row)
        for from_end in range(1, length):
            row[np.maximum(offsets[1:] - from_end, offsets[:-1])] = 0
    return buckets


def _extract_excerpts(
    excerpts: int, excerpt_characters: int, chunk: pa.RecordBatch
) -> dict:
    characters, offsets, has_letter = _normalize_characters(chunk["text"])
    sizes = np.diff(offsets)
    n_chars = np.minimum(sizes, excerpts * excerpt_characters) * has_letter
    doc_idx = offsets_to_segment_ids(sizes_to_offsets(n_chars))
    pos = concat_ranges(np.zeros_like(n_chars), n_chars)
    n_skipped = (
        (sizes - n_chars)[doc_idx] * (pos // excerpt_characters + 1) // (excerpts + 1)
    )
    parts = np.split(
        characters[offsets[doc_idx] + pos + n_skipped].astype("<u4"),
        sizes_to_offsets(n_chars)[1:-1],
    )
    return {"text": pa.array([part.tobytes().decode("utf-32-le") for part in parts])}


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _descend(
    subwords: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    seed: int,
) -> tuple:
    """Train embeddings and output weights with mini-batch SGD, sampling a few subwords per document at each step.

    Embeddings are initialized to zero, so subwords unseen in training do not favour any language.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    weights = rng.normal(
        0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, labels.max() + 1)
    ).astype(np.float32)
    for lr in np.linspace(
        _RATE, 0, max(_STEPS, 5 * len(labels) // _BATCH_DOCUMENTS), dtype=np.float32
    ):
        batch = rng.integers(len(labels), size=_BATCH_DOCUMENTS)
        positions = starts[batch, None] + rng.integers(
            sizes[batch, None], size=(len(batch), _BATCH_CHARACTERS)
        )
        buckets = subwords[positions].reshape(len(batch), -1)
        hidden = embeddings[buckets].mean(axis=1)
        errors = _softmax(hidden @ weights)
        errors[np.arange(len(batch)), labels[batch]] -= 1
        active, inverse = np.unique(buckets, return_inverse=True)
        counts = np.bincount(
            (inverse * len(batch) + np.arange(len(batch))[:, None]).ravel(),
            minlength=len(active) * len(batch),
        )
        embeddings[active] -= (
            lr
            / buckets.shape[1]
            * counts.reshape(len(active), -1)
            @ (errors @ weights.T)
        )
        embeddings[0] = 0
        weights -= lr / buckets.size * hidden.T @ errors
    return embeddings, weights


@dataclass(frozen=True)
class LanguageModel:
    """Softmax language classifier. Logits are scaled by ``sharpness``, halved at a text length of ``half_length``."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0
    threshold: float = 0.5

    def chances(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities for all languages, given mean logits and text lengths."""
        return _softmax(
            logits * (self.sharpness * sizes / (sizes + self.half_length))[:, None]
        )

    def scaled(self, logits: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> Self:
        """Return a copy with the temperature scaling that minimizes cross-entropy on held-out examples."""

        def loss(model: Self) -> float:
            # Apply label smoothing, since separable examples would otherwise push probabilities to 0 and 1.
            log_probs = np.log(model.chances(logits, sizes) + 1e-12)
            smoothing = 1 / (len(labels) + 2)
            return (
                -(1 - smoothing) * log_probs[np.arange(len(labels)), labels].mean()
                - smoothing * log_probs.mean()
            )

        param_grid = product(2.0 ** np.arange(-2, 5, 0.5), 2.0 ** np.arange(9))
        return min(
            (
                replace(self, sharpness=scale, half_length=length)
                for scale, length in param_grid
            ),
            key=loss,
        )

    def calibrated(
        self,
        logits: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        error_cost: float,
    ) -> Self:
        """Return a copy with the rejection threshold that minimizes cost on held-out examples."""
        probs = self.chances(logits, sizes)
        scores = probs.max(axis=1)
        misclassified = probs.argmax(axis=1) != labels
        thresholds = np.linspace(0.5, max(0.5, 1 - 1 / error_cost), 11)
        costs = [
            np.where(scores < threshold, 1, error_cost * misclassified).sum()
            for threshold in thresholds
        ]
        return replace(self, threshold=float(thresholds[np.argmin(costs)]))


def _sample_training_docs(
    labelled: DataFrame, max_train_docs: int, excerpts: int, excerpt_characters: int
) -> pa.Table:
    """Sample up to ``max_train_docs`` rows with an equal quota per ``lang``, replacing ``text`` with excerpts."""
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    fractions = [
        lit(value)
        for lang, count in counts
        for value in (lang, max_train_docs / len(counts) / count)
    ]
    sample_fraction = create_map(*fractions).cast("map<string, double>")[col("lang")]

    def with_excerpts(sampled: DataFrame) -> DataFrame:
        kernel = partial(_extract_excerpts, excerpts, excerpt_characters)
        return with_computed_columns(
            sampled, kernel, "text string", text="text"
        ).filter("text != ''")

    return bounded_sample(
        labelled, col("text"), sample_fraction, max_train_docs, with_excerpts
    ).toArrow()


def _compute_chunk_logits(shared: Broadcast, chunk: pa.RecordBatch) -> dict:
    characters, offsets, _ = _normalize_characters(chunk["text"])
    logits = _mean_logits(shared.value, _hash_ngrams(characters, offsets), offsets)
    return {
        "logits": to_lists(logits.ravel(), np.arange(len(offsets)) * logits.shape[1]),
        "size": np.diff(offsets),
    }


def _collect_full_text_logits(
    labelled: DataFrame, holdout_keys: pa.Table, bucket_logits: np.ndarray
) -> tuple:
    """Collect full-text mean logits, lengths and labels for ``holdout_keys``, joined on ``lang`` and ``digest``."""
    spark = labelled.sparkSession
    texts = labelled.join(
        broadcast(spark.createDataFrame(holdout_keys)), ["lang", "digest"]
    )
    kernel = partial(
        _compute_chunk_logits, share(spark, np.asfortranarray(bucket_logits))
    )
    scored = with_computed_columns(
        texts, kernel, "logits array<double>, size long", text="text"
    ).drop("lang", "text")
    rows = scored.dropDuplicates(["label", "digest"]).toArrow()
    rows = rows.sort_by([("label", "ascending"), ("digest", "ascending")])
    logits = (
        rows["logits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), bucket_logits.shape[1])
    )
    return logits, rows["size"].to_numpy(), rows["label"].to_numpy()


def fit_language_model(
    docs: DataFrame,
    max_train_docs: int = 8000,
    error_cost: float = 3.0,
    seed: int = 0,
    label_column: str = "lang",
    text_column: str = "text",
    excerpts: int = 8,
    excerpt_characters: int = 32,
) -> LanguageModel:
    """Train on at most ``max_train_docs`` distinct labelled texts, holding out a fifth for calibration.

    Training uses ``excerpts`` evenly spaced excerpts of ``excerpt_characters`` characters from each text, or the full
    text if it fits within their combined length. The rejection threshold is tuned on full texts to match inference.

    ``error_cost`` is the cost of a misclassification relative to a rejection. Rows with a null label or no letters
    are skipped; if no rows remain, the model only predicts ``und``.
    """
    if min(excerpts, excerpt_characters) < 1:
        raise ValueError("excerpts and excerpt_characters must be at least 1")
    labelled = docs.select(
        col(label_column).cast("string").alias("lang"), col(text_column).alias("text")
    )
    labelled = labelled.filter("lang IS NOT NULL").withColumn(
        "digest", xxhash64("text")
    )
    sample = _sample_training_docs(
        labelled, max_train_docs, excerpts, excerpt_characters
    ).sort_by("lang")
    if not len(sample):
        return LanguageModel(
            (UNDETERMINED,),
            np.zeros((1 << BUCKET_BITS, 1), np.float32),
            np.zeros((1, 1), np.float32),
        )
    languages, first_idx, labels = np.unique(
        sample["lang"].to_numpy(), return_index=True, return_inverse=True
    )
    characters, offsets, _ = _normalize_characters(sample["text"].combine_chunks())
    subwords = _hash_ngrams(characters, offsets).T
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    holdout = (np.arange(len(labels)) - first_idx[labels]) % 5 == 4
    model = LanguageModel(
        tuple(languages),
        *_descend(subwords, starts[~holdout], sizes[~holdout], labels[~holdout], seed),
    )
    if not holdout.any():
        return model

    bucket_logits = model.embeddings @ model.weights
    holdout_keys = (
        sample.select(["lang", "digest"])
        .append_column("label", pa.array(labels))
        .filter(holdout)
    )
    full_examples = _collect_full_text_logits(labelled, holdout_keys, bucket_logits)
    # Also score short prefixes of each held-out sample to calibrate confidence on short texts.
    lengths = np.minimum(sizes[holdout, None], 4 ** np.arange(1, 5))
    positions = concat_ranges(
        np.repeat(starts[holdout], lengths.shape[1]), lengths.ravel()
    )
    logits = _mean_logits(
        bucket_logits, subwords[positions].T, sizes_to_offsets(lengths.ravel())
    )
    short_examples = (
        logits,
        lengths.ravel(),
        np.repeat(labels[holdout], lengths.shape[1]),
    )
    return model.scaled(
        *map(np.concatenate, zip(full_examples, short_examples))
    ).calibrated(*full_examples, error_cost)


def _mean_logits(
    bucket_logits: np.ndarray, subwords: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Average ``bucket_logits`` per text. The output layer is linear, so this equals averaging the embeddings first."""
    sums = np.zeros((bucket_logits.shape[1], len(offsets) - 1))
    for buckets in subwords:
        buckets = buckets.astype(np.intp)
        for total, language_logits in zip(sums, bucket_logits.T):
            total += sum_segments(language_logits.take(buckets), offsets, np.float32)
    return (sums / (MAX_NGRAM_LENGTH * np.diff(offsets))).T


def _predict(shared: Broadcast, chunk: pa.RecordBatch) -> dict:
    model, bucket_logits = shared.value
    characters, offsets, has_letter = _normalize_characters(chunk["text"])
    probs = model.chances(
        _mean_logits(bucket_logits, _hash_ngrams(characters, offsets), offsets),
        np.diff(offsets),
    )
    language = np.where(
        has_letter,
        np.array(model.languages, object)[probs.argmax(axis=1)],
        UNDETERMINED,
    )
    score = probs.max(axis=1) * (language != UNDETERMINED)
    return {
        "lang_pred": pa.array(language, pa.string()),
        "score": score,
        "rejected": score < model.threshold,
    }


def identify_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected`` (score below the model's threshold).

    These replace input columns with the same names and depend only on the row's full text, so duplicate rows get the
    same result and nulls in other columns have no effect. Null texts and texts with no letters are rejected as
    ``und`` with score 0. Ties go to the language that sorts first. Empty input produces empty output. No shuffle is
    required.
    """
    shared = share(
        docs.sparkSession, (model, np.asfortranarray(model.embeddings @ model.weights))
    )
    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(
        docs, partial(_predict, shared), schema, text=text_column
    )
