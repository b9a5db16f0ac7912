"""Hierarchical language identification: predict the family, then the language within it.

Each step uses one-vs-one linear support vector machines (SVMs). An SVM for two related languages
is trained only on those two, so all its weights go toward distinguishing them. The SVMs are trained
in parallel, one per task. Features are the hashed byte 2-, 3- and 4-grams of the lowercased letters
of the full text.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from quayside.llm.batches import as_strings, flatten_bytes, map_texts, rebatch
from quayside.llm.rows import filter_by_computed_columns
from quayside.llm.training import Calibration, SampleLimits, sample_by_column
from quayside.operators.joins import join_local_rows
from quayside.sources.scratch import ScratchTable

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayo-Polynesian": ("id", "jv", "ms", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)
# Maps every non-letter ASCII byte to a space.
_LETTER_TABLE = bytes(
    value if value > 0x7F or chr(value).isalpha() else 0x20 for value in range(256)
)
_TEXT_BATCH_SIZE = 64

_SVM_SCHEMA = "machine int, weights array<double>"
_PENALTY, _EPOCHS, _CONVERGED = 1.0, 20, 0.01
_NUM_FOLDS = 3
# Training data is augmented with an excerpt of this many words per text, to handle short inputs.
_EXCERPT_WORDS = 4


def _extract_features(texts: Sequence[str]) -> np.ndarray:
    """Return one unit-norm vector per text: the square roots of its relative n-gram frequencies."""
    data, offsets = flatten_bytes(pa.array([f" {text.lower()}   " for text in texts]))
    letters = data.tobytes().translate(_LETTER_TABLE) + b"   "
    ngrams = np.ndarray(len(data), "<u4", letters, strides=(1,)).copy()
    row_offsets = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    non_blank = (ngrams & 0xFFFF) != 0x2020
    ngrams = ngrams[non_blank]
    row_offsets = row_offsets[non_blank]
    for mask in (0xFFFF, 0xFFFFFF, 0xFFFFFFFF):
        buckets = (ngrams & mask) * _HASH_MULTIPLIER >> (32 - _FEATURE_BITS)
        counts += np.bincount(row_offsets | buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _train_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]], labels: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM to sparse rows with squared hinge loss and return its weights.

    Uses the dual coordinate descent method of Hsieh et al. (2008).
    """
    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(rows))
    diagonal = 1 / (2 * _PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        max_delta = 0.0
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            gradient = labels[i] * (weights[indices] @ values) - 1 + diagonal * duals[i]
            if delta := max(-gradient / (1 + diagonal), -duals[i]):
                duals[i] += delta
                weights[indices] += delta * labels[i] * values
                max_delta = max(max_delta, abs(delta))
        if max_delta < _CONVERGED:
            break
    return weights


def _train_calibrated_svm(examples: pa.Table) -> pa.Table:
    """Train one SVM and scale it to output log-odds, fitting the scale by cross-validation."""
    rows, labels, folds = [], [], []
    sorted_examples = examples.sort_by([("sign", "ascending"), ("turn", "ascending")])
    for batch in rebatch(sorted_examples.to_batches()):
        for text, label, row_number in zip(
            as_strings(batch["text"]), batch["sign"], batch["turn"]
        ):
            words = text.split()
            for row in _extract_features(
                [text, " ".join(words[len(words) // 2 :][:_EXCERPT_WORDS])]
            ):
                rows.append((np.flatnonzero(row).astype(np.int32), row[row > 0]))
                labels.append(label.as_py())
                folds.append(row_number.as_py() % _NUM_FOLDS)
    labels, folds = np.array(labels), np.array(folds)

    margins = np.zeros((len(rows), 1))
    for is_train in (folds != fold for fold in range(_NUM_FOLDS)):
        weights = _train_svm(list(itertools.compress(rows, is_train)), labels[is_train])
        margins[~is_train, 0] = [
            weights[indices] @ values
            for indices, values in itertools.compress(rows, ~is_train)
        ]
    # Mirroring the examples keeps the decision boundary fixed, so only the scale is fitted.
    calibration = Calibration.fit(
        np.vstack([margins, -margins]), np.append(labels, -labels) > 0
    )
    weights = _train_svm(rows, labels) * max(calibration.slopes[0], 1.0)
    return pa.table({"machine": examples["machine"][:1], "weights": [weights]})


@dataclass(frozen=True)
class _DecisionNode:
    """A one-vs-one classifier over ``options``. ``machines`` holds each pair's SVM id, in order."""

    options: tuple[tuple[str, ...], ...]
    machines: range

    def pairs(self) -> list[tuple[int, tuple[int, int]]]:
        return list(
            zip(self.machines, itertools.combinations(range(len(self.options)), 2))
        )

    def decide(self, log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most likely option (first on ties) and its pairwise-coupled probability."""
        inverse_probs = np.ones((len(log_odds), len(self.options)))
        for svm_id, (first, second) in self.pairs():
            inverse_probs[:, first] += np.exp(-log_odds[:, svm_id])
            inverse_probs[:, second] += np.exp(log_odds[:, svm_id])
        probs = 1 / inverse_probs
        return probs.argmax(axis=1), probs.max(axis=1) / probs.sum(axis=1)


def _build_decision_nodes(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[_DecisionNode]:
    """Build a root node that selects the language family, followed by one node per family."""
    observed_families = (
        tuple(sorted(set(codes) & set(languages))) for codes in families.values()
    )
    family_by_code = {code: codes for codes in observed_families for code in codes}
    groups = sorted({family_by_code.get(code, (code,)) for code in languages})
    nodes, start = [], 0
    for options in (groups, *([(code,) for code in group] for group in groups)):
        end = start + len(options) * (len(options) - 1) // 2
        nodes.append(_DecisionNode(tuple(options), range(start, end)))
        start = end
    return nodes


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``choices[0]`` selects the family; ``weights`` has one column per SVM."""

    choices: list[_DecisionNode]
    weights: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` for the full ``text`` and its probability as ``score``, without a shuffle.

        Text that is null or has no letters gets ``und`` with score 0, as does all text if the model
        has no languages. Ties are broken alphabetically. Predictions depend only on the text, so
        duplicate rows get the same result and ids are ignored. Empty input produces empty output.
        """
        return map_texts(docs, "lang_pred string, score double", lambda: self._predict)

    def _predict(self, batch: pa.Array) -> list[np.ndarray]:
        texts = as_strings(batch)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        root_node, *family_nodes = self.choices
        if not family_nodes:
            return [predictions, scores]
        has_letters = pc.match_substring_regex(pa.array(texts), r"\pL").to_numpy(
            zero_copy_only=False
        )
        chunks = (
            texts[i : i + _TEXT_BATCH_SIZE]
            for i in range(0, len(texts), _TEXT_BATCH_SIZE)
        )
        log_odds = np.vstack(
            [_extract_features(chunk) @ self.weights for chunk in chunks]
        ).astype(float)
        family_ids, family_scores = root_node.decide(log_odds)
        for family_id, node in enumerate(family_nodes):
            in_family = has_letters & (family_ids == family_id)
            best_options, language_scores = node.decide(log_odds[in_family])
            predictions[in_family] = [node.options[index][0] for index in best_options]
            scores[in_family] = family_scores[in_family] * language_scores
        return [predictions, scores]


def train_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    limits: SampleLimits = SampleLimits(texts=1500, bytes=16 << 20, labels=200),
) -> LanguageModel:
    """Train on the ``text`` of documents that have a ``lang``, sampling up to ``limits`` per language.

    Examples for a family-level class are drawn round-robin from its languages, under the same limits.
    """
    sample = ScratchTable(sample_by_column(docs, "lang", limits), "languages")
    languages = [row.label for row in sample.rows.select("label").distinct().collect()]
    nodes = _build_decision_nodes(languages, families)
    weights = np.zeros((_NUM_FEATURES, nodes[-1].machines.stop), np.float32)
    for svm in _train_pairwise_svms(sample.rows, nodes, limits):
        weights[:, svm.machine] = svm.weights
    sample.drop()
    return LanguageModel(nodes, weights)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents, unchanged, predicted as one of ``languages`` (any if None) with at least ``min_score``."""
    predicted = F.col("lang_pred")
    is_allowed = (
        predicted != UNDETERMINED
        if languages is None
        else predicted.isin(list(languages))
    )
    return filter_by_computed_columns(
        docs, model.identify, is_allowed & (F.col("score") >= min_score)
    )


def _train_pairwise_svms(
    sample: DataFrame, nodes: list[_DecisionNode], limits: SampleLimits
) -> list[Row]:
    class_assignments = [
        (language, svm_id, sign)
        for node in nodes
        for svm_id, pair in node.pairs()
        for option, sign in zip(pair, (1, -1))
        for language in node.options[option]
    ]
    language_window = Window.partitionBy("label").orderBy(F.xxhash64("text"))
    ranked_df = sample.withColumn("rank", F.row_number().over(language_window))
    examples = join_local_rows(
        ranked_df, class_assignments, "label string, machine int, sign int", ["label"]
    )
    class_window = Window.partitionBy("machine", "sign").orderBy("rank", "label")
    capped_df = examples.select(
        "machine",
        "sign",
        "text",
        F.row_number().over(class_window).alias("turn"),
        F.sum(F.octet_length("text")).over(class_window).alias("bytes"),
    ).filter((F.col("turn") <= limits.texts) & (F.col("bytes") <= limits.bytes))
    partitioned_df = capped_df.repartitionById(
        max(nodes[-1].machines.stop, 1), "machine"
    )
    weights_df = partitioned_df.groupBy("machine").applyInArrow(
        _train_calibrated_svm, _SVM_SCHEMA
    )
    return weights_df.collect()
