"""Language identification: fit a subword classifier on a bounded sample, then score each document's full text."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterloom.llm.documents import text_of
from meterloom.llm.language_model import (
    Example,
    LanguageModel,
    Subwords,
    calibrate,
    fit_sgd,
    generate_noise_examples,
)
from meterloom.llm.tasks import (
    Columns,
    WorkerCachedObject,
    arrow_schema,
    map_texts,
    configure_arrow_batch_size,
    iter_text_slices,
)
from meterloom.llm.words import list_rows

# Maximum excerpt lengths in words. Training on excerpts as well as full texts captures the uncertainty of short inputs.
_EXCERPT_WORDS = (2, 8, 32)
_CALIBRATION_FOLDS = 5
# Smaller samples are too small for a holdout set, so the model is calibrated on its training set.
_MIN_EXAMPLES_TO_SPLIT = 400
_SAMPLE_HASH_RANGE = 1 << 40
_EXAMPLE_SCHEMA = (
    "draw bigint, part int, lang string, buckets array<int>, counts array<int>"
)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the language classifier.

    Attributes:
        max_documents: maximum sample size, split equally across languages. Only subword counts, at most
            ``buckets`` per text, are collected to the driver.
        max_languages: maximum number of distinct labels allowed.
        buckets: number of subword hash buckets, each with its own embedding.
        dimensions: embedding size.
        epochs: number of SGD passes over the training set.
        learning_rate: initial SGD step size.
        min_score: calibrated probability below which a prediction is rejected.
        seed: random seed for reproducible sampling and training.
    """

    max_documents: int = 2000
    max_languages: int = 500
    buckets: int = 1 << 17
    dimensions: int = 16
    epochs: int = 4
    learning_rate: float = 0.1
    min_score: float = 0.65
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, holding out a fifth of the sample to calibrate scores.

    Rows with a null label or no letters are ignored, and the rest are deduplicated. The result is independent of
    row order and partitioning. If no usable rows remain, the model has no languages.
    """
    df = labelled_df.select(
        F.col("lang").cast("string"),
        F.make_valid_utf8(text_of(labelled_df)).alias("text"),
    )
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts_df = df.groupBy("lang").agg(F.approx_count_distinct("text"))
    lang_counts = dict(counts_df.limit(config.max_languages + 1).collect())
    if len(lang_counts) > config.max_languages:
        raise ValueError(f"lang has more than {config.max_languages} distinct values")
    if not lang_counts:
        return LanguageModel(
            (), np.zeros((0, 0)), np.zeros((0, 0)), (1.0, 0.0), config.min_score
        )

    languages = sorted(lang_counts)
    sample = _sample_examples(df, lang_counts, config)
    labels = map(languages.index, sample["lang"].to_pylist())
    bags = (
        [row for chunk in sample[name].chunks for row in list_rows(chunk)]
        for name in ("buckets", "counts")
    )
    examples, train_set, holdout_set = list(map(Example, labels, *bags)), [], []
    examples = [examples[row] for row in np.lexsort([sample["part"], sample["draw"]])]
    n_seen = [0] * len(languages)
    for example in examples:
        doc_idx = n_seen[example.label] // (1 + len(_EXCERPT_WORDS))
        is_holdout = (doc_idx + 1) % _CALIBRATION_FOLDS == 0 and len(
            examples
        ) >= _MIN_EXAMPLES_TO_SPLIT
        (holdout_set if is_holdout else train_set).append(example)
        n_seen[example.label] += 1

    rng = np.random.default_rng(config.seed)
    for split in (train_set, holdout_set):
        split += generate_noise_examples(
            len(languages), len(split) // (4 * len(languages)), config.buckets, rng
        )
    shape = (len(languages) + 1, config.dimensions, config.buckets)
    embeddings, weights = fit_sgd(
        train_set, shape, config.epochs, config.learning_rate, rng
    )
    sharpness = calibrate(holdout_set or train_set, embeddings, weights)
    return LanguageModel(
        tuple(languages), embeddings, weights, sharpness, config.min_score
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, a calibrated ``score`` and a ``rejected`` flag for each row of ``docs``.

    Predictions use only ``text``, which is never truncated. Texts that are null or have no letters are labelled
    ``und`` with score 0 and rejected. Ties go to the first language in sort order. A model with no languages labels
    every text ``und`` and does not reject those that contain letters.
    """
    return docs.select(
        "doc_id", _predict_language(docs, model).alias("prediction")
    ).select("doc_id", "prediction.*")


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows of ``docs`` that ``identify_languages`` rejects, keeping all columns."""
    return docs.filter(~_predict_language(docs, model)["rejected"])


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    configure_arrow_batch_size(docs.sparkSession)
    cached_model = WorkerCachedObject(docs.sparkSession, model)
    schema = arrow_schema(_PREDICTION_SCHEMA)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = (
                cached_model.value.predict(texts[row_slice])
                for row_slice in iter_text_slices(texts)
            )
            yield pa.concat_batches(
                [pa.RecordBatch.from_pydict(chunk, schema) for chunk in chunks]
            ).to_struct_array()

    return predict(F.make_valid_utf8(text_of(docs)))


def _sample_examples(
    df: DataFrame, lang_counts: dict[str, int], config: TrainingConfig
) -> pa.Table:
    """Build examples from a stratified sample: the texts with the lowest hashes (``draw``) in each language."""
    quota = max(config.max_documents // len(lang_counts), 1)
    # Pre-filter to about twice the quota per language to keep the ranking shuffle small.
    fractions = F.create_map(
        *[
            F.lit(x)
            for lang, n in lang_counts.items()
            for x in (lang, (2 * quota + 20) / n)
        ]
    )
    hashed_df = df.withColumn(
        "draw",
        F.pmod(
            F.xxhash64(F.lit(config.seed), "lang", "text"), F.lit(_SAMPLE_HASH_RANGE)
        ),
    )
    hashed_df = hashed_df.filter(
        F.col("draw") < fractions[F.col("lang")] * _SAMPLE_HASH_RANGE
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sample_df = hashed_df.withColumn("place", rank).filter(F.col("place") <= quota)
    return map_texts(
        sample_df, lambda batch: _build_examples(batch, config.buckets), _EXAMPLE_SCHEMA
    ).toArrow()


def _build_examples(batch: pa.RecordBatch, n_buckets: int) -> Columns:
    subwords = Subwords(batch["text"], n_buckets)
    bags = []
    for seed, (first, end) in zip(
        batch["draw"].to_pylist(), pairwise(subwords.words.first.tolist()), strict=True
    ):
        rng = np.random.default_rng(seed)
        bags.append(subwords.bag(first, end))
        for max_words in _EXCERPT_WORDS:
            length = rng.integers(1, min(max_words, end - first), endpoint=True)
            start = rng.integers(first, end - length, endpoint=True)
            bags.append(subwords.bag(start, start + length))
    row_indices, part_indices = np.divmod(np.arange(len(bags)), 1 + len(_EXCERPT_WORDS))
    return {
        "draw": batch["draw"].take(row_indices),
        "part": part_indices,
        "lang": batch["lang"].take(row_indices),
        "buckets": [buckets.astype(np.int32) for buckets, _ in bags],
        "counts": [counts.astype(np.int32) for _, counts in bags],
    }
