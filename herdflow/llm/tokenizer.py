"""SentencePiece encoding (using streaming Viterbi) and decoding.

If two characters are never adjacent in any piece, every segmentation has a boundary between them.
Texts are pre-split into segments at these boundaries, so each distinct segment (usually a word) is
encoded only once. The ``sentencepiece`` package is used only for the model's normalisation rules.
"""

import os
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from herdflow.llm.frames import with_struct_fields
from herdflow.llm.piece_model import SPACE_MARK, PieceType, Piece, PieceModel
from herdflow.llm.tasks import map_blocks, share, text_bytes
from herdflow.llm.viterbi import StreamingViterbi
from herdflow.llm.words import split_at_offsets, factorize, sizes_to_offsets
from herdflow.sources import storage

DEFAULT_MODEL = "piece_bpe_32k.model"
_UNKNOWN_SURFACE = " ⁇ "
_REMEMBERED_STRETCHES = 2**18
_REMEMBERED_BYTES = 48
_CHARACTER_CLASSES = 1024
_IDS = pa.list_(pa.int32())
_SEARCHED = pa.schema({"stretch": pa.large_binary(), "ids": _IDS})


def _surface_form(piece: Piece) -> bytes:
    if piece.kind is PieceType.BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    text = {PieceType.CONTROL: "", PieceType.UNKNOWN: _UNKNOWN_SURFACE}.get(
        piece.kind, piece.text
    )
    return text.replace(SPACE_MARK, " ").encode()


class _Encoder:
    """Per-worker encoder with lookup tables and an LRU cache of encoded segments."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._ids = {
            piece.text: piece_id for piece_id, piece in enumerate(model.pieces)
        }
        self._unknown = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._viterbi = StreamingViterbi(model)
        # LRU cache, most recently used first. Arrow uses far less memory than Python objects.
        self._recent = pa.record_batch([[], []], schema=_SEARCHED)
        # Hash known characters into classes starting at 1. Collisions only make segments longer.
        self._class_of = np.zeros(0x110000, np.int32)
        code_points = sorted(ord(piece) for piece in model.scores if len(piece) == 1)
        self._class_of[code_points] = (
            np.arange(len(code_points)) % (_CHARACTER_CLASSES - 1) + 1
        )
        bigrams = {pair for piece in model.scores for pair in pairwise(map(ord, piece))}
        left, right = self._class_of[np.array(list(bigrams), int).reshape(-1, 2)].T
        self._apart = np.ones(_CHARACTER_CLASSES**2, bool)
        self._apart[left * _CHARACTER_CLASSES + right] = False

    def _stretch_ids(self, stretch: bytes) -> tuple[int, ...]:
        text = stretch.decode()
        if text[0] in self._model.scores:
            return tuple(
                [
                    self._ids[piece]
                    for run in self._viterbi.commits(text)
                    for piece in run
                ]
            )
        if self._model.has_byte_fallback:
            return tuple(self._ids[f"<0x{byte:02X}>"] for byte in stretch)
        return (self._unknown,)

    def _recall_or_search(self, segments: pa.Array) -> pa.ListArray:
        """Return token ids for distinct segments, encoding cache misses and updating the cache."""
        indices = pc.index_in(self._recent["stretch"], segments)
        hits = indices.drop_null().to_numpy()
        misses = np.setdiff1d(np.arange(len(segments)), hits, assume_unique=True)
        encoded = pa.array(
            [self._stretch_ids(seg.as_py()) for seg in segments.take(misses)], _IDS
        )
        ids = pa.concat_arrays(
            [self._recent["ids"].filter(indices.is_valid()), encoded]
        )
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))

        is_cacheable = pc.less_equal(pc.binary_length(segments), _REMEMBERED_BYTES)
        used = pa.record_batch([segments, ids], schema=_SEARCHED).filter(is_cacheable)
        unused = self._recent.filter(indices.is_null())
        self._recent = pa.concat_batches([used, unused])[:_REMEMBERED_STRETCHES]
        return ids

    def _cuts(self, joined: bytes, text_starts: np.ndarray) -> np.ndarray:
        """Return the start byte offset of each segment, followed by the end offset."""
        classes = self._class_of.take(
            np.frombuffer(joined.decode().encode("utf-32-le"), "<u4")
        )
        can_split = self._apart.take(np.roll(classes, 1) * _CHARACTER_CLASSES + classes)
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[:-1][np.frombuffer(joined, np.uint8) >> 6 != 0b10] = can_split
        is_boundary[text_starts] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        normalized = [self._normalize(text) for text in texts]
        joined = b"".join(normalized)
        text_starts = sizes_to_offsets([len(text) for text in normalized])
        boundaries = self._cuts(joined, text_starts)
        segment_indices, segments = factorize(split_at_offsets(joined, boundaries))
        encoded = self._recall_or_search(segments).take(segment_indices)
        ids = encoded.values.to_numpy()
        starts = encoded.offsets.to_numpy()[np.searchsorted(boundaries, text_starts)]
        # Collapse consecutive unknown characters within a text into a single unknown piece.
        unknown = np.flatnonzero(ids == self._unknown)
        repeats = np.setdiff1d(unknown[1:][np.diff(unknown) == 1], starts)
        starts = starts - np.searchsorted(repeats, starts)
        return pa.ListArray.from_arrays(starts, np.delete(ids, repeats))


class Tokenizer:
    """Encodes and decodes blocks of UTF-8 texts with a SentencePiece model."""

    def __init__(self, serialized: bytes):
        self._model = model = PieceModel.parse(serialized)
        # Store all mid-text surface forms, followed by the forms used at the start of a text.
        leading = model.pieces
        if model.adds_leading_space:
            leading = (
                p._replace(text=p.text.removeprefix(SPACE_MARK)) for p in leading
            )
        self._surfaces = pa.array(
            map(_surface_form, [*model.pieces, *leading]), pa.binary()
        )
        self._is_control = np.array(
            [piece.kind is PieceType.CONTROL for piece in model.pieces]
        )
        self._encoder = None

    def __reduce__(self):
        return Tokenizer, (self._model.serialized,)

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each text, without BOS or EOS tokens."""
        self._encoder = self._encoder or _Encoder(self._model)
        return self._encoder.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each id list to text, skipping control ids, nulls and out-of-vocabulary ids."""
        vocab_size = len(self._model.pieces)
        ids = id_lists.values.fill_null(-1).to_numpy()
        is_control = self._is_control.take(ids, mode="clip")
        valid = np.flatnonzero((ids >= 0) & (ids < vocab_size) & ~is_control)
        ids = ids[valid]
        starts = np.searchsorted(valid, id_lists.offsets.to_numpy())
        ids[starts[:-1][np.diff(starts) > 0]] += vocab_size
        texts = pc.binary_join(
            pa.ListArray.from_arrays(starts, self._surfaces.take(ids)), b""
        )
        return [text.decode(errors="replace") for text in texts.to_pylist()]


def load(spark: SparkSession, path: str | None = None) -> Tokenizer:
    """Load a model from any Spark-readable path, or the default model from ``$TOKENIZER_DIR``."""
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    return Tokenizer(storage.read_bytes(spark, path))


def encode(
    docs: DataFrame, tokenizer: Tokenizer, *, text_col: str = "text"
) -> DataFrame:
    """Add untruncated token ``ids`` and ``round_trip``, true if they decode to the original text.

    The round trip fails if normalisation changes the text, if a character is unknown and the model
    has no byte fallback, or if the text contains the space marker U+2581. Ties between paths are
    broken in favour of the longer last piece. Null text is treated as empty and yields no ids.

    Duplicate rows get identical results, empty input gives empty output, and existing columns with
    the same names are overwritten.
    """
    tokenizer_bc = share(docs.sparkSession, tokenizer)

    def encode_and_verify(texts: Sequence[bytes]) -> tuple:
        ids = tokenizer_bc.value.encode(texts)
        pairs = zip(texts, tokenizer_bc.value.decode(ids), strict=True)
        return ids, [text == decoded.encode() for text, decoded in pairs]

    fields = "ids array<int>, round_trip boolean"
    return with_struct_fields(
        docs, map_blocks(encode_and_verify, fields, text_bytes(text_col))
    )


def decode(df: DataFrame, tokenizer: Tokenizer, *, ids_col: str = "ids") -> DataFrame:
    """Decode each row's token ids into a ``text`` column, overwriting it if it exists.

    A null or empty list yields an empty string. Byte pieces that aren't valid UTF-8 yield U+FFFD.
    """
    tokenizer_bc = share(df.sparkSession, tokenizer)

    def decode_ids(id_lists: Sequence[list | None]) -> tuple:
        return (tokenizer_bc.value.decode(pa.array(id_lists, _IDS)),)

    return with_struct_fields(
        df, map_blocks(decode_ids, "text string", col(ids_col).cast("array<int>"))
    )
