"""Language identification using averaged hashed subword embeddings and a linear softmax classifier.

Executors draw a bounded sample and convert it to bags of subwords. A small model is trained on
these with stochastic gradient descent, calibrated on held-out documents, and then applied to full
texts in every task. The model follows Joulin et al., "Bag of tricks for
efficient text classification" (2016).
"""

import sys
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.llm.expressions import deterministic_uniform
from wardhouse.llm.frames import expand_struct
from wardhouse.workers import prepare_workers

UNDETERMINED = "und"
MAX_SUBWORD_LENGTH = 4

# Lengths, in words, of the excerpts used for training in addition to each full text.
EXCERPT_WORDS = (2, 6, 20)

_BOUNDARY = ord(" ")
_SUBWORD_BATCH_SIZE = 1 << 16
_CALIBRATION_INTERVAL = 5
_MIN_STEPS = 4000


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    Training uses at most ``documents_per_language`` distinct texts per language and
    ``max_documents`` in total. Predictions are rejected below the confidence threshold that
    achieves the target ``precision`` on the calibration set.
    """

    documents_per_language: int = 500
    max_documents: int = 20_000
    bucket_bits: int = 16
    dimensions: int = 16
    epochs: int = 3
    learning_rate: float = 0.5
    precision: float = 0.995
    seed: int = 0


class Example(NamedTuple):
    """A labelled bag of subwords: hash buckets, their relative frequencies and a language index."""

    buckets: np.ndarray
    shares: np.ndarray
    language: int


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Its size depends on its hyperparameters and languages, not on corpus size."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    classifier: np.ndarray
    temperature: float = 1.0
    min_confidence: float = 2 / 3

    def identify(self, text: str) -> tuple[str, float]:
        """Return the most probable language of the full text and its calibrated probability."""
        buckets = subword_buckets(text, len(self.embeddings).bit_length() - 1)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0
        embedding_sum = np.zeros(self.embeddings.shape[1])
        for start in range(0, len(buckets), _SUBWORD_BATCH_SIZE):
            vectors = self.embeddings.take(
                buckets[start : start + _SUBWORD_BATCH_SIZE], axis=0
            )
            embedding_sum += np.ones(len(vectors), vectors.dtype) @ vectors
        probabilities = _softmax(
            embedding_sum / len(buckets) @ self.classifier / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    labelled: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a model on a sample of the labelled rows whose text contains at least one letter.

    Sampling is deterministic on text content, and texts are deduplicated. If there are no valid
    rows, the model has no languages and classifies every text as undetermined.
    """
    prepare_workers(labelled.sparkSession)
    valid_rows = labelled.select(
        F.col(label).alias("lang"), F.col(text).alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts_df = valid_rows.groupBy("lang").agg(F.approx_count_distinct("text"))
    counts = dict(counts_df.limit(config.max_documents + 1).collect())
    if len(counts) > config.max_documents:
        raise ValueError(f"{label} has more values than the sample may have documents")
    languages = tuple(sorted(counts))
    train_set, calibration_set = _build_examples(
        _sample_per_language(valid_rows, counts, config), languages, config
    )
    return _calibrate_model(
        _fit_model(train_set, languages, config), calibration_set, config.precision
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and a ``rejected`` flag for low confidence.

    Predictions depend only on the full text, so identical texts get identical results. Null texts
    and texts without letters get ``und`` with score 0. Ties are broken by language name.
    """
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        decoded_texts = (
            (raw or b"").decode(errors="replace") for raw in texts.to_pylist()
        )
        predictions = [
            broadcast_model.value.identify(decoded) for decoded in decoded_texts
        ]
        languages = pa.array([language for language, _ in predictions], pa.string())
        scores = np.array([score for _, score in predictions], np.float64)
        columns = [
            languages,
            pa.array(scores),
            pa.array(scores < broadcast_model.value.min_confidence),
        ]
        return pa.StructArray.from_arrays(
            columns, names=["lang_pred", "score", "rejected"]
        )

    return expand_struct(documents, identify(F.col(text).cast("binary")))


def subword_buckets(text: str, bits: int) -> np.ndarray:
    """Hash the character n-grams of each lowercased word, including its boundaries, to buckets."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = _letter_mask().take(code_points)
    code_points = np.where(is_letter, code_points, np.uint32(_BOUNDARY))
    hashes = code_points
    subword_hashes = [code_points[is_letter]]
    within_word = is_letter[:-1] | is_letter[1:]
    for length in range(2, MAX_SUBWORD_LENGTH + 1):
        hashes = hashes[:-1] * np.uint32(1_000_003) + code_points[length - 1 :]
        subword_hashes.append(hashes[within_word])
        within_word = within_word[:-1] & is_letter[length - 1 : -1]
    return (np.concatenate(subword_hashes) * np.uint32(0x9E3779B1)) >> np.uint32(
        32 - bits
    )


@cache
def _letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _sample_per_language(
    documents: DataFrame, counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Select and rank the lowest-hash texts per language, pre-filtering to reduce the shuffle."""
    quota = min(
        config.documents_per_language, config.max_documents // max(len(counts), 1)
    )
    rates = [
        1.25 * quota / max(count, 1) + 10 / max(count, 1) for count in counts.values()
    ]
    rate_by_language = F.map_from_arrays(
        F.lit(list(counts)).cast("array<string>"), F.lit(rates).cast("array<double>")
    )
    sample_key = deterministic_uniform("text", F.lit(config.seed))
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    candidates = documents.filter(
        sample_key < rate_by_language[F.col("lang")]
    ).distinct()
    return candidates.withColumn("number", row_number).filter(F.col("number") <= quota)


def _build_examples(
    sample: DataFrame, languages: Sequence[str], config: TrainingConfig
) -> tuple[list[Example], list[Example]]:
    """Build training and calibration examples, holding out every fifth document for calibration."""

    def extract_features(text: str) -> Iterator[dict]:
        words = text.split()
        rng = np.random.default_rng(zlib.crc32(text.encode()))
        starts = {
            size: rng.integers(max(len(words) - size, 0) + 1) for size in EXCERPT_WORDS
        }
        for segment in (
            text,
            *(" ".join(words[start : start + size]) for size, start in starts.items()),
        ):
            buckets = subword_buckets(segment, config.bucket_bits).astype(np.int32)
            buckets, counts = np.unique(buckets, return_counts=True)
            if len(buckets):
                yield {
                    "buckets": buckets,
                    "shares": (counts / counts.sum()).astype(np.float32),
                }

    @F.arrow_udf("array<struct<buckets: array<int>, shares: array<float>>>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        feature_type = pa.struct(
            {"buckets": pa.list_(pa.int32()), "shares": pa.list_(pa.float32())}
        )
        decoded_texts = (text.decode(errors="replace") for text in texts.to_pylist())
        return pa.array(
            [list(extract_features(text)) for text in decoded_texts],
            pa.list_(feature_type),
        )

    feature_rows = sample.select(
        "lang",
        "number",
        F.posexplode(extract_features_udf(F.col("text").cast("binary"))),
    )
    sort_keys = [(column, "ascending") for column in ("lang", "number", "pos")]
    table = (
        feature_rows.select("lang", "number", "pos", "col.*")
        .toArrow()
        .sort_by(sort_keys)
        .drop("pos")
    )
    language_ids = {language: i for i, language in enumerate(languages)}
    train_set, calibration_set = [], []
    for language, row_number, *features in zip(*table.columns):
        example = Example(
            *(field.values.to_numpy() for field in features),
            language_ids[language.as_py()],
        )
        (
            train_set if row_number.as_py() % _CALIBRATION_INTERVAL else calibration_set
        ).append(example)
    return train_set, calibration_set


def _fit_model(
    examples: Sequence[Example], languages: tuple[str, ...], config: TrainingConfig
) -> LanguageModel:
    """Minimise cross-entropy with SGD, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(config.seed)
    # Initialise embeddings to zero so that unseen subwords do not favour any language.
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    shape = (config.dimensions, len(languages))
    classifier = rng.normal(0, config.dimensions**-0.5, shape).astype(np.float32)
    steps = max(config.epochs * len(examples), _MIN_STEPS) if examples else 0
    for step, shuffled_index in enumerate(rng.permutation(steps)):
        buckets, frequencies, language = examples[shuffled_index % len(examples)]
        learning_rate = config.learning_rate * (1 - step / steps)
        vectors = embeddings[buckets]
        mean = frequencies @ vectors
        error = _softmax(mean @ classifier)
        error[language] -= 1
        # Normalise the update so that the mean embedding's step size is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            learning_rate * frequencies / (frequencies @ frequencies),
            classifier @ error,
        )
        classifier -= np.outer(
            learning_rate * mean / (1 + mean @ mean) / config.dimensions, error
        )
    return LanguageModel(languages, embeddings, classifier)


def _calibrate_model(
    model: LanguageModel, examples: Sequence[Example], precision: float
) -> LanguageModel:
    """Fit the temperature by maximum likelihood, then select the confidence threshold."""
    if not examples:
        return model
    means = np.array(
        [example.shares @ model.embeddings[example.buckets] for example in examples],
        np.float64,
    )
    logits = means @ model.classifier
    labels = np.array([example.language for example in examples])
    # As in Platt scaling, smooth the targets by assuming one unseen error, so no score reaches 1.
    smoothing = 1 / (len(examples) + 2)
    targets = (1 - smoothing) * np.eye(len(model.languages))[labels] + smoothing / len(
        model.languages
    )

    def loss(temperature: float) -> float:
        return -(targets * np.log(_softmax(logits / temperature) + 1e-300)).sum()

    temperature = float(min(np.geomspace(0.1, 20, 64), key=loss))
    confidence = _softmax(logits / temperature).max(axis=1)
    descending_order = np.argsort(-confidence, kind="stable")
    cumulative_correct = np.cumsum((logits.argmax(axis=1) == labels)[descending_order])
    meets_precision = cumulative_correct >= precision * np.arange(
        1, len(cumulative_correct) + 1
    )
    threshold = confidence[descending_order][meets_precision].min(initial=1.0)
    # If the full calibration set meets the target, there is no evidence for a higher threshold.
    threshold = (
        model.min_confidence
        if meets_precision[-1]
        else max(float(threshold), model.min_confidence)
    )
    return replace(model, temperature=temperature, min_confidence=threshold)
