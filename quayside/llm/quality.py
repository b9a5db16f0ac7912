"""Compression-based text quality scoring.

One Zstandard dictionary is trained on good texts and another on bad ones. A text compresses better
with the dictionary of the class it resembles, and the size difference per byte of text is its raw
score. Logistic calibration converts that to a probability. The calibration is fitted on out-of-fold
scores and also accounts for overall compressibility: a highly repetitive text benefits from neither
dictionary, so its size difference is near zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import TextFunction, as_binary, map_texts
from quayside.llm.training import Calibration, SampleLimits, sample_by_table

_COMPRESSION_LEVEL = 3
# Texts are compressed in chunks of about this size. In a single frame, a long text would soon
# back-reference only itself, so the dictionaries would affect only its beginning.
_SAMPLE_CHUNK_BYTES = 2048
# Smoothing term added to the text length, so one byte can't dominate a very short text's score.
_DAMPING_BYTES = 32
_NUM_FOLDS = 4


def _pieces(text: bytes) -> list[bytes]:
    num_chunks = len(text) // _SAMPLE_CHUNK_BYTES + 1
    return [
        text[len(text) * i // num_chunks : len(text) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def _build_dictionary(texts: Sequence[bytes], max_bytes: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _pieces(text)]
    if sum(map(len, chunks)) <= max_bytes:
        return b"".join(chunks)
    return zstandard.train_dictionary(
        max_bytes, chunks, k=128, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


class _CompressionScorer:
    """Scores texts by comparing their compressed sizes under the good and bad dictionaries."""

    def __init__(self, good_dictionary: bytes, bad_dictionary: bytes) -> None:
        self._compressors = [
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(dictionary),
                write_content_size=False,
                write_dict_id=False,
            )
            for dictionary in (good_dictionary, bad_dictionary)
        ]

    def _sizes(self, text: bytes) -> list[int]:
        chunks = _pieces(text)
        return [
            sum(len(compressor.compress(chunk)) for chunk in chunks)
            for compressor in self._compressors
        ]

    def raw_scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the normalized size difference and log compression ratio of each text."""
        good_sizes, bad_sizes = (
            np.array([self._sizes(text) for text in texts]).reshape(-1, 2).T
        )
        lengths = np.array([len(text) for text in texts]) + _DAMPING_BYTES
        ratios = (np.minimum(good_sizes, bad_sizes) + _DAMPING_BYTES) / lengths
        return np.column_stack([(bad_sizes - good_sizes) / lengths, np.log(ratios)])


@dataclass(frozen=True)
class QualityModel:
    good_dictionary: bytes
    bad_dictionary: bytes
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is good. Requires no shuffle.

        A null, empty or blank text scores 0. The score depends only on the text, so duplicate rows
        get the same score and ids are ignored. Empty input produces empty output.
        """

        def make_batch_fn() -> TextFunction:
            scorer = _CompressionScorer(self.good_dictionary, self.bad_dictionary)

            def score_batch(batch: pa.Array) -> list[np.ndarray]:
                texts = as_binary(batch).to_pylist()
                scores = self.calibration.probability(scorer.raw_scores(texts))
                return [np.where([bool(text.strip()) for text in texts], scores, 0.0)]

            return score_batch

        return map_texts(docs, "score double", make_batch_fn)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    limits: SampleLimits = SampleLimits(texts=3000, bytes=12 << 20),
    dictionary_bytes: int = 64 << 10,
) -> QualityModel:
    """Train on the ``docs`` that ``labels`` marks good (1) or bad (0), sampled within ``limits``.

    If all of a class's text fits in ``dictionary_bytes``, that text is used as its dictionary.
    Without any labels, every non-blank text scores 0.5.
    """
    sample = sample_by_table(docs, labels, label_col, limits).withColumn(
        "draw", F.xxhash64("text")
    )
    table = sample.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])
    texts = np.array(as_binary(table["text"]).to_pylist(), object)
    is_good = table["label"].to_numpy() == 1
    folds = table["draw"].to_numpy() % _NUM_FOLDS

    def build_dictionaries(train_mask: np.ndarray) -> list[bytes]:
        return [
            _build_dictionary(texts[train_mask & in_class], dictionary_bytes)
            for in_class in (is_good, ~is_good)
        ]

    scores = np.zeros((len(texts), 2))
    for held_out in (folds == fold for fold in range(_NUM_FOLDS)):
        scores[held_out] = _CompressionScorer(
            *build_dictionaries(~held_out)
        ).raw_scores(texts[held_out])
    calibration = Calibration.fit(scores, is_good, table["weight"].to_numpy())
    return QualityModel(*build_dictionaries(np.ones_like(is_good)), calibration)
