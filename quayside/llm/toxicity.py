"""Toxicity scoring with a weighted lexicon, matched by an Aho-Corasick automaton.

Texts and lexicon entries are normalized the same way (see ``folding``), so ``1d10t`` matches
``idiot``. The lexicon holds whole words or phrases, and *stems*, which match word prefixes. Matches
inside an exception phrase are ignored. The weights of the remaining matches are normalized by text
length and converted to a probability by logistic calibration.

The lexicon is learned from labelled texts. An entry's weight is the posterior probability that it
is one of the few that are far more common in toxic texts, rather than equally common in all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.batches import TextFunction, as_strings, map_texts, rebatch
from quayside.llm.folding import normalize_words
from quayside.llm.rows import shuffle_partitions
from quayside.llm.training import Calibration, SampleLimits, sample_by_table
from quayside.sources.scratch import ScratchTable

# Common English phrases that use a potentially insulting word in a harmless sense.
EXCEPTIONS = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "knee jerk",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# Priors: the fraction of all words that are toxic, and how many times more common those words are
# in toxic texts than in other texts.
_TOXIC_SHARE, _TOXIC_RATIO = 0.002, 40
_MIN_WEIGHT = 0.05
_STEM_LENGTHS = range(4, 9)
# Smoothing term added to the word count, so a single match doesn't dominate a very short text.
_DAMPING_WORDS = 50
_NUM_FOLDS = 4


@dataclass(frozen=True)
class Lexicon:
    """Weights of ``terms`` (words or phrases) and of ``stems``, and the ``exceptions`` to both."""

    terms: Mapping[str, float]
    stems: Mapping[str, float] = field(default_factory=dict)
    exceptions: Sequence[str] = EXCEPTIONS


class LexiconMatcher:
    """Finds all entries of a lexicon in one pass over a text."""

    _TERM, _STEM, _EXCEPTION = range(3)

    def __init__(self, lexicon: Lexicon) -> None:
        self._automaton = ahocorasick.Automaton()
        for kind, entries, suffix in (
            (self._TERM, lexicon.terms, " "),
            (self._STEM, lexicon.stems, ""),
            (self._EXCEPTION, dict.fromkeys(lexicon.exceptions, 0.0), " "),
        ):
            for entry, weight in entries.items():
                if words := normalize_words(entry):
                    # Include the surrounding spaces so the pattern is anchored to word boundaries.
                    pattern = " " + " ".join(words) + suffix
                    self._automaton.add_word(pattern, (kind, len(pattern), weight))
        self._automaton.make_automaton()

    def densities(self, text: str) -> np.ndarray:
        """Return the total term weight and stem weight, each divided by the smoothed word count.

        If several entries of one kind start at the same word, only the highest weight counts.
        """
        words = normalize_words(text)
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if len(self._automaton) else ()
        )
        spans = sorted(
            (end - size, -end, kind, weight) for end, (kind, size, weight) in matches
        )
        max_weights, exception_end = ({}, {}), -1
        for start, negated_end, kind, weight in spans:
            if kind == self._EXCEPTION:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                max_weights[kind][start] = max(
                    weight, max_weights[kind].get(start, weight)
                )
        return np.array([sum(weights.values()) for weights in max_weights]) / (
            len(words) + _DAMPING_WORDS
        )

    def raw_scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return one row per text. The square root keeps outliers from skewing the calibration."""
        return np.sqrt([self.densities(text) for text in texts])


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    calibration: Calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the whole ``text`` is toxic. Requires no shuffle.

        Texts with no matches, including null and empty ones, score 0. The score depends only on the
        text, so duplicate rows score the same and ids are ignored. Empty input produces empty output.
        """

        def create_scorer() -> TextFunction:
            matcher = LexiconMatcher(self.lexicon)

            def score_batch(batch: pa.Array) -> list[np.ndarray]:
                raw_scores = matcher.raw_scores(as_strings(batch))
                return [
                    np.where(
                        raw_scores.any(axis=1),
                        self.calibration.probability(raw_scores),
                        0.0,
                    )
                ]

            return score_batch

        return map_texts(docs, "score double", create_scorer)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    known: Lexicon = Lexicon({}),
    sample_limits: SampleLimits = SampleLimits(texts=8000, bytes=48 << 20),
    max_entries: int = 50_000,
) -> ToxicityModel:
    """Train a model on a sample of the ``docs`` that ``labels`` marks toxic (1) or non-toxic (0).

    The sample is capped by ``sample_limits``. The ``max_entries`` highest-weighted terms and stems
    are added to the ``known`` lexicon. The calibration is fitted on out-of-fold scores. With no
    labels, every text that matches a known entry scores 0.5.
    """
    sampled_df = sample_by_table(docs, labels, label_col, sample_limits)
    sampled_df = sampled_df.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS))
    )
    repartitioned_df = sampled_df.repartition(
        shuffle_partitions(docs.sparkSession), "text"
    )
    sample = ScratchTable(repartitioned_df, "labelled")
    *fold_lexicons, lexicon = _learn_lexicons(sample.rows, known, max_entries)
    calibration = _calibrate(sample.rows, fold_lexicons)
    sample.drop()
    return ToxicityModel(lexicon, calibration)


def _distinct_words(batch: pa.Array) -> list[list[list[str]]]:
    return [[list(set(normalize_words(text))) for text in as_strings(batch)]]


def _count_lexicon_entries(sample: DataFrame) -> DataFrame:
    """Count the document frequency of each word and stem by label and fold.

    A stem is counted once per distinct word in a text that starts with it.
    """
    tokenized_df = map_texts(
        sample, "words array<string>", lambda: _distinct_words, keep_text=False
    )
    count_conditions = {
        f"n_{label}_{fold}": (F.col("label") == label) & (F.col("fold") == fold)
        for label in (0, 1)
        for fold in range(_NUM_FOLDS)
    }
    by_word = tokenized_df.select(
        F.explode("words").alias("word"), "label", "fold"
    ).groupBy("word")
    word_counts = by_word.agg(
        *(
            F.count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
    # "cut" is the prefix length, where 0 means the whole word.
    prefixes_df = word_counts.withColumn("cut", F.explode(F.lit([0, *_STEM_LENGTHS])))
    entry = F.when(F.col("cut") > 0, F.left("word", "cut")).otherwise(F.col("word"))
    entries_df = prefixes_df.filter(F.col("cut") <= F.length("word"))
    return entries_df.groupBy(
        entry.alias("entry"), (F.col("cut") > 0).alias("is_stem")
    ).agg(*(F.sum(name).alias(name) for name in count_conditions))


def _learn_lexicons(
    sample: DataFrame, known: Lexicon, max_entries: int
) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one learned from all folds."""
    size_rows = (
        sample.groupBy("label", "fold").agg(F.sum(F.octet_length("text"))).collect()
    )
    sizes = {(label, fold): size for label, fold, size in size_rows}

    def compute_log_odds(held_out_fold: int) -> Column:
        folds = [fold for fold in range(_NUM_FOLDS) if fold != held_out_fold]
        non_toxic_count, toxic_count = (
            sum(F.col(f"n_{label}_{fold}") for fold in folds) for label in (0, 1)
        )
        bytes_by_label = [
            sum(sizes.get((label, fold), 0) for fold in folds) + 1 for label in (0, 1)
        ]
        mean_ratio = (bytes_by_label[0] + _TOXIC_RATIO * bytes_by_label[1]) / sum(
            bytes_by_label
        )
        log_likelihood_ratio = toxic_count * math.log(_TOXIC_RATIO) - (
            toxic_count + non_toxic_count
        ) * math.log(mean_ratio)
        return log_likelihood_ratio + math.log(_TOXIC_SHARE)

    scored_df = _count_lexicon_entries(sample).select(
        "entry",
        "is_stem",
        F.array(*map(compute_log_odds, range(_NUM_FOLDS + 1))).alias("log_odds"),
    )
    max_log_odds = F.array_max("log_odds")
    candidates_df = scored_df.filter(max_log_odds > math.log(_MIN_WEIGHT)).orderBy(
        max_log_odds.desc(), "entry", "is_stem"
    )
    weights = F.transform("log_odds", lambda log_odds: 1 / (1 + F.exp(-log_odds)))
    entries = candidates_df.limit(max_entries).withColumn("weights", weights).collect()

    def get_weights(index: int, stems: bool) -> dict[str, float]:
        entry_weights = (
            (row.entry, row.weights[index]) for row in entries if row.is_stem == stems
        )
        return {
            entry: weight for entry, weight in entry_weights if weight > _MIN_WEIGHT
        }

    return [
        Lexicon(
            {**get_weights(index, stems=False), **known.terms},
            {**get_weights(index, stems=True), **known.stems},
            known.exceptions,
        )
        for index in range(_NUM_FOLDS + 1)
    ]


def _calibrate(sample: DataFrame, fold_lexicons: Sequence[Lexicon]) -> Calibration:
    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matchers = [LexiconMatcher(lexicon) for lexicon in fold_lexicons]
        for batch in rebatch(batches):
            pairs = zip(as_strings(batch["text"]), batch["fold"].to_pylist())
            raw_scores = [matchers[fold].raw_scores([text])[0] for text, fold in pairs]
            yield batch.select(["label", "weight"]).append_column(
                "raw", pa.array(raw_scores)
            )

    rows = sorted(
        sample.mapInArrow(
            score_out_of_fold, "label int, weight double, raw array<double>"
        ).collect()
    )
    labels, weights, raw_scores = (np.array([row[i] for row in rows]) for i in range(3))
    return Calibration.fit(raw_scores.reshape(-1, 2), labels == 1, weights)
