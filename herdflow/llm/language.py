"""Language identification: a passage's language is the one whose PPM model compresses it best.

Each text is assigned the majority language of its passages. Scoring the whole text at once would
let a short foreign quotation dominate, because unseen bytes have very long code lengths.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, when

from herdflow.llm import sampling
from herdflow.llm.context_tree import MAX_ORDER, ContextTree, extract_ngrams
from herdflow.llm.frames import with_struct_fields
from herdflow.llm.tasks import map_blocks, share, valid_text
from herdflow.llm.words import expand_ranges, factorize, segment_sums

UNDETERMINED = "und"
PASSAGE_BYTES = 128
_RESULT_SCHEMA = "lang_pred string, score double, bits_per_byte double"
# Map ASCII digits and punctuation (except apostrophes) to spaces; they carry little language signal.
_NORMALIZATION_TABLE = re.sub(rb"[^a-z'\x80-\xff]", b" ", bytes(range(256)))


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text and collapse each run of ignored characters into a single space."""
    return b" ".join(
        text.decode().lower().encode().translate(_NORMALIZATION_TABLE).split()
    )


def _bytes_if_has_letters(text_col: str) -> Column:
    """Return the text as binary, or empty bytes if it contains no letters."""
    text = valid_text(text_col)
    return when(text.rlike(r"\p{L}"), text).otherwise("").cast("binary")


@dataclass(frozen=True)
class LanguageModel:
    """A PPM classifier with one context tree per language, in alphabetical order."""

    trees: dict[str, ContextTree]
    order: int

    def code_lengths(
        self, texts: Sequence[bytes], segment_sizes: np.ndarray
    ) -> np.ndarray:
        """Return code lengths in bits per language (rows) and consecutive text segment (columns)."""
        ngram_idx, ngrams = factorize(extract_ngrams(texts, self.order))
        costs = (
            tree.code_lengths(ngrams.to_numpy())[ngram_idx]
            for tree in self.trees.values()
        )
        return np.array([segment_sums(bits, segment_sizes) for bits in costs])

    def predict(self, texts: Sequence[bytes]) -> tuple:
        """Return each text's dominant language, the fraction in that language, and bits per byte."""
        if not self.trees:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts), [None] * len(texts)
        normalized_texts = [_normalize_text(text) for text in texts]
        lengths = np.array([len(normalized) for normalized in normalized_texts])
        n_passages = (lengths + PASSAGE_BYTES - 1) // PASSAGE_BYTES
        text_idx, passage_idx = expand_ranges(np.zeros_like(n_passages), n_passages)
        passage_sizes = np.minimum(
            lengths[text_idx] - passage_idx * PASSAGE_BYTES, PASSAGE_BYTES
        )
        bits = self.code_lengths(normalized_texts, passage_sizes)
        # Use the uncompressed size (8 bits per byte) as the "unknown language" baseline.
        probs = np.exp2(
            -bits - np.logaddexp2(np.logaddexp2.reduce(-bits), -8 * passage_sizes)
        )

        def mean_per_byte(values: np.ndarray) -> np.ndarray:
            return np.array(
                [segment_sums(row, n_passages) for row in values]
            ) / np.maximum(lengths, 1)

        scores = mean_per_byte(probs * passage_sizes)
        is_empty = lengths == 0
        best_idx = scores.argmax(axis=0)
        return (
            np.where(is_empty, UNDETERMINED, np.array(list(self.trees))[best_idx]),
            np.minimum(scores.max(axis=0), 1),
            pa.array(
                mean_per_byte(bits)[best_idx, np.arange(len(texts))], mask=is_empty
            ),
        )


def fit(
    labelled_df: DataFrame,
    *,
    order: int = 4,
    rows_per_language: int = 2_000,
    bytes_per_language: int = 2 * 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model by counting contexts of up to ``order`` bytes in a sample of each language.

    Samples about ``rows_per_language`` rows, then keeps whole, deduplicated texts up to
    ``bytes_per_language``. This bounds the model size: a tree has at most ``order + 1`` n-grams
    per sampled byte. Rows with a null language or no letters are ignored. ``id_col`` is only
    used for sampling.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")

    def count_ngrams(sample: pa.Table) -> pa.Table:
        normalized_texts = [
            _normalize_text(text) for text in sample["text"].to_pylist()
        ]
        ngrams, counts = np.unique(
            extract_ngrams(normalized_texts, order), return_counts=True
        )
        return pa.table(
            {"label": sample["label"][:1], "grams": [ngrams], "counts": [counts]}
        )

    rows = labelled_df.select(
        col(lang_col).cast("string").alias("label"),
        col(id_col).alias("id"),
        col(text_col).alias("text"),
    )
    sampled_df = sampling.downsample_by_label(
        rows, sampling.count_labels(rows), rows_per_language
    )
    examples = sampled_df.withColumn("text", _bytes_if_has_letters("text")).where(
        length("text") > 0
    )
    ngram_counts = (
        sampling.limit_bytes_per_label(examples, bytes_per_language)
        .groupBy("label")
        .applyInArrow(
            count_ngrams, "label string, grams array<long>, counts array<long>"
        )
    )
    trees = {
        label: ContextTree.from_counts(ngrams, counts, order)
        for label, ngrams, counts in ngram_counts.toArrow()
        .sort_by("label")
        .to_pandas()
        .to_numpy()
    }
    return LanguageModel(trees, order)


def identify(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, scoring each row's full text independently.

    ``score`` is the expected fraction of the text written in ``lang_pred``. It is lower for
    mixed-language texts, and near 0 for an unknown script. Ties are broken alphabetically.
    Null texts and texts with no letters get ``und``, a score of 0 and null ``bits_per_byte``, as
    do all texts if the model had no training examples. Duplicate rows get identical results, empty
    input gives empty output, and existing columns with the output names are overwritten.
    """
    broadcast_model = share(docs.sparkSession, model)
    prediction = map_blocks(
        lambda texts: broadcast_model.value.predict(texts),
        _RESULT_SCHEMA,
        _bytes_if_has_letters(text_col),
    )
    return with_struct_fields(docs, prediction)
