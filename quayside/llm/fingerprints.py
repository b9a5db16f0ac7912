"""Compact text fingerprints for estimating Jaccard similarity.

Implements one-permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once, the high
bits select a bin, and each bin keeps its minimum hash. An empty bin copies the first non-empty bin
in its own random probe order, which is Shrivastava's optimal densification (2017). Only a few low
bits of each bin are stored (Li and König, 2010), and the estimate corrects for chance
collisions. Everything is a row-level built-in expression, with no explode or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.lambdas import bind

_WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Number of probes per empty bin. If they all hit empty bins, few bins are occupied, and it is
# cheaper to pick the next one by ranking the non-empty bins.
_PROBES = 12


def _index_sequence(count: int | Column) -> Column:
    return F.sequence(F.lit(0), F.lit(count) - 1)


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares fingerprints of ``bins`` values of ``bits`` each, packed into longs."""

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins < 64
            or self.bins.bit_count() != 1
        ):
            raise ValueError(
                "bits up to 16 and bins from 64 must both be powers of two"
            )

    def fingerprint(self, text: Column) -> Column:
        """Compute the fingerprint of the full text's word shingles, splitting on ASCII whitespace.

        A text shorter than one shingle is treated as a single shingle. Null, empty and blank texts
        therefore share one fingerprint, which is dissimilar to all others.
        """
        minima = bind(F.sort_array(self._shingle_hashes(text)), self._bin_minima)
        return bind(bind(minima, self._densified), self._packed)

    def likeness(self, first: Column, second: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints; null if either is null."""
        lowest_bits = sum(1 << shift for shift in range(0, 64, self.bits))
        mask = F.lit(lowest_bits - (lowest_bits >> 63 << 64))

        def count_mismatches(left: Column, right: Column) -> Column:
            xor = folded = left.bitwiseXOR(right)
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(F.shiftrightunsigned(xor, shift))
            return F.bit_count(folded.bitwiseAND(mask))

        counts = F.zip_with(first, second, count_mismatches)
        mismatches = F.aggregate(counts, F.lit(0), lambda acc, count: acc + count)
        # Bins with different minima still collide with probability 1 / 2 ** bits.
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return F.when(estimate < 0, 0.0).otherwise(estimate)

    def _shingle_hashes(self, text: Column) -> Column:
        shingle_size = self.shingle_words

        def hash_shingles(words: Column) -> Column:
            starts = F.sequence(
                F.lit(1), F.greatest(F.size(words) - shingle_size + 1, F.lit(1))
            )
            return F.transform(
                starts, lambda start: F.xxhash64(F.slice(words, start, shingle_size))
            )

        tokens = F.split(F.coalesce(text.cast("string"), F.lit("")), _WHITE_SPACE)
        return bind(F.array_remove(tokens, ""), hash_shingles)

    def _bin_of(self, hash_value: Column) -> Column:
        return F.shiftrightunsigned(hash_value, 65 - self.bins.bit_length()).cast("int")

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        """Return each bin's minimum hash. Sorting groups hashes by bin, so this is the first one."""

        def is_first_in_bin(hash_value: Column, i: Column) -> Column:
            return (i == 0) | (
                self._bin_of(hash_value) != self._bin_of(F.get(sorted_hashes, i - 1))
            )

        return F.filter(sorted_hashes, is_first_in_bin)

    def _densified(self, minima: Column) -> Column:
        """Return one hash per bin: its own minimum, or that of the first non-empty bin it probes."""

        def to_bin_array(min_by_bin: Column) -> Column:
            return F.transform(
                _index_sequence(self.bins), lambda i: F.try_element_at(min_by_bin, i)
            )

        def probe_bins(sparse: Column, i: Column) -> Column:
            probes = (
                self._bin_of(F.xxhash64(i, F.lit(attempt)))
                for attempt in range(_PROBES)
            )
            ranks = F.transform(
                minima, lambda min_hash: F.xxhash64(i, -1 - self._bin_of(min_hash))
            )
            fallback_pos = bind(
                ranks, lambda arr: F.array_position(arr, F.array_min(arr))
            )
            candidates = (F.get(sparse, probe) for probe in probes)
            return F.coalesce(
                *candidates, F.element_at(minima, fallback_pos.cast("int"))
            )

        def fill_empty_bins(sparse: Column) -> Column:
            return F.transform(
                sparse, lambda value, i: F.coalesce(value, probe_bins(sparse, i))
            )

        min_by_bin = F.map_from_arrays(F.transform(minima, self._bin_of), minima)
        return bind(bind(min_by_bin, to_bin_array), fill_empty_bins)

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def append_bits(acc: Column, i: Column) -> Column:
            # Rehash with the bin index so that bins sharing a copied value get independent bits.
            low_bits = F.xxhash64(F.get(values, i), i).bitwiseAND((1 << self.bits) - 1)
            return F.shiftleft(acc, self.bits).bitwiseOR(low_bits)

        def pack_long(index: Column) -> Column:
            bin_indices = F.sequence(
                index * bins_per_long, (index + 1) * bins_per_long - 1
            )
            return F.aggregate(bin_indices, F.lit(0).cast("long"), append_bits)

        return F.transform(_index_sequence(self.bins // bins_per_long), pack_long)


def as_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string, with 16 digits per long."""
    digits = F.transform(fingerprint, lambda packed: F.lpad(F.hex(packed), 16, "0"))
    return F.lower(F.array_join(digits, ""))


def with_fingerprints(
    docs: DataFrame, fingerprinter: Fingerprinter = Fingerprinter()
) -> DataFrame:
    """Add a ``fingerprint`` column computed from the full ``text``, treating null as empty.

    The fingerprint depends only on the text, so duplicate rows get equal fingerprints and ids are
    ignored. Empty input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprinter.fingerprint(F.col("text")))
