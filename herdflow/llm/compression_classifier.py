"""Compression-based text quality classifier, trained on good and bad examples.

A Zstandard dictionary is trained on each class. Each text is compressed with both, and Platt
scaling converts the normalised size difference into a probability. Highly repetitive text
compresses well without either dictionary and shows no difference, so the calibration also uses the
overall compression ratio as a feature.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from herdflow.llm import sampling
from herdflow.llm.frames import with_struct_fields
from herdflow.llm.tasks import map_blocks, share, text_bytes
from herdflow.operators.layout import broadcast_if_small

BAD, GOOD = 0, 1
# Compress in chunks: in a long frame, back-references into the text would outweigh the dictionary.
CHUNK_BYTES = 1024
_LEVEL = 3
_NUM_FOLDS = 3
_RIDGE = 0.1
_NEWTON_STEPS = 50


def _chunks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + CHUNK_BYTES] for start in range(0, len(text), CHUNK_BYTES)
    )


def _train_dictionary(texts: Sequence[bytes], dict_size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _chunks(text)]
    # Under twice the dictionary size there is too little to select from, so use the raw examples.
    if sum(map(len, chunks)) < max(2 * dict_size, 16 * CHUNK_BYTES):
        return b"".join(chunks)
    return zstandard.train_dictionary(
        dict_size, chunks, k=256, d=6, level=_LEVEL
    ).as_bytes()


def _compressed_sizes(dictionary: bytes, texts: Sequence[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        level=_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None,
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(len(compress(chunk)) for chunk in _chunks(text)) for text in texts]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def _platt_scaling(
    features: dict[int, np.ndarray], counts: dict[int, int]
) -> tuple[tuple, float]:
    """Fit slopes and an intercept that map features to probabilities, adjusted for class priors."""
    prior_logit = float(np.log((counts.get(GOOD, 0) + 1) / (counts.get(BAD, 0) + 1)))
    sizes = np.array([len(features[BAD]), len(features[GOOD])])
    if not sizes.all():
        return (0.0, 0.0), prior_logit
    pooled = np.concatenate([features[BAD], features[GOOD]])
    mean = pooled.mean(axis=0)
    std = pooled.std(axis=0) + 1e-9
    design = np.column_stack([(pooled - mean) / std, np.ones(len(pooled))])
    # Weight both classes equally. The ridge penalty keeps the fit finite when they are separable.
    weights = np.repeat(sizes.mean() / sizes, sizes)
    targets = np.repeat([BAD, GOOD], sizes)
    coefs = np.zeros(3)
    for _ in range(_NEWTON_STEPS):
        probs = _logistic(design @ coefs)
        hessian = (design.T * weights * probs * (1 - probs)) @ design + _RIDGE * np.eye(
            3
        )
        gradient = design.T @ (weights * (targets - probs)) - _RIDGE * coefs
        coefs += np.linalg.solve(hessian, gradient)
    slopes = coefs[:2] / std
    return tuple(slopes.tolist()), float(coefs[2] - slopes @ mean) + prior_logit


@dataclass(frozen=True)
class CompressionModel:
    """Per-class compression dictionaries and calibration parameters."""

    bad: bytes
    good: bytes
    slopes: tuple[float, float] = (0.0, 0.0)
    intercept: float = 0.0

    def measure(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the difference (bad - good) and mean of each text's compressed sizes, per byte."""
        bad = _compressed_sizes(self.bad, texts)
        good = _compressed_sizes(self.good, texts)
        lengths = np.maximum([len(text) for text in texts], 1)
        return np.column_stack([(bad - good) / lengths, (bad + good) / 2 / lengths])

    def predict(self, texts: Sequence[bytes]) -> tuple:
        """Return each text's advantage under the good dictionary and probability of being good."""
        features = self.measure(texts)
        return features[:, 0], _logistic(
            (features * self.slopes).sum(axis=1) + self.intercept
        )


def _train(
    examples: dict[int, list[bytes]], counts: dict[int, int], dict_size: int
) -> CompressionModel:
    """Train dictionaries on all examples, and calibrate on out-of-fold features."""

    def train_excluding(fold: int | None) -> CompressionModel:
        train_sets = (
            [
                text
                for index, text in enumerate(examples[label])
                if index % _NUM_FOLDS != fold
            ]
            for label in (BAD, GOOD)
        )
        return CompressionModel(
            *(_train_dictionary(texts, dict_size) for texts in train_sets)
        )

    models = [train_excluding(fold) for fold in range(_NUM_FOLDS)]
    features = {
        label: np.concatenate(
            [
                models[fold].measure(class_texts[fold::_NUM_FOLDS])
                for fold in range(_NUM_FOLDS)
            ]
        )
        for label, class_texts in examples.items()
    }
    slopes, intercept = _platt_scaling(features, counts)
    return replace(train_excluding(None), slopes=slopes, intercept=intercept)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 2_000,
    bytes_per_class: int = 4 * 2**20,
    dictionary_bytes: int = 64 * 2**10,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> CompressionModel:
    """Fit a model on a sample of the documents labelled 1 (good) or 0 (bad) in ``labels``.

    The sample is drawn from about ``rows_per_class`` labels and holds distinct, untruncated texts
    up to ``bytes_per_class``. Null or other label values, null ids and labels with no matching
    document are ignored. If either class has no examples, every score is the smoothed fraction of
    good labels.
    """
    valid_labels = labels.select(
        col(label_col).cast("int").alias("label"), col(id_col).alias("id")
    )
    valid_labels = valid_labels.filter(col("label").isin(BAD, GOOD)).dropna()
    counts = sampling.count_labels(valid_labels)
    sampled_labels = broadcast_if_small(
        sampling.downsample_by_label(valid_labels, counts, rows_per_class)
    )
    texts = docs.select(col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    sample = sampling.limit_bytes_per_label(
        texts.join(sampled_labels, "id"), bytes_per_class
    )
    table = sample.withColumn("turn", xxhash64("text")).toArrow().sort_by("turn")
    examples = {
        label: table["text"].filter(table["label"].to_numpy() == label).to_pylist()
        for label in (BAD, GOOD)
    }
    return _train(examples, counts, dictionary_bytes)


def score(
    docs: DataFrame, model: CompressionModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``advantage`` and ``score`` (the probability of being good), based only on the full text.

    The advantage is 0 when both dictionaries compress a text equally. It is also 0 for null or
    empty text, which is scored as if it compressed to zero bytes. Duplicate rows get identical
    results, empty input produces empty output, and existing columns with these names are replaced.
    """
    shared_model = share(docs.sparkSession, model)
    schema = "advantage double, score double"
    scored = map_blocks(
        lambda texts: shared_model.value.predict(texts), schema, text_bytes(text_col)
    )
    return with_struct_fields(docs, scored)
