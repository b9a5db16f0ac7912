"""Mix sources to target weights using balanced sampling (the cube method).

A source's target divided by its size is the expected number of copies of each of its documents.
The integer part is guaranteed, and the fractional part is an inclusion probability. The cube
method then draws a sample that is balanced on both word count and document count.

Each source is partitioned into blocks of bounded size, and the flight phase runs on each block
independently. The few undecided documents are regrouped into new blocks until the source has only
one, which then goes through the landing phase. Only ids and sizes are shuffled.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import QuaysideError
from quayside.llm import cube
from quayside.llm.batches import map_texts
from quayside.llm.rows import bounded_lookup_join, row_key, replicate_documents
from quayside.llm.words import Words
from quayside.operators.joins import join_local_rows
from quayside.sources.scratch import ScratchTable

Source = str | None

_QUOTAS_SCHEMA = """
    source struct<name: string>, number int, source_size long, target double, certain int,
    probability double, blocks long"""


@dataclass(frozen=True)
class Mixture:
    """Configuration for how many words to sample from each source.

    ``weights`` maps sources to weights, and missing sources default to 0. It can also be a
    sequence, which is cycled over the sources in code point order, nulls last. The total of
    ``budget`` times the corpus size is allocated by weight. Each target is capped at ``max_copies``
    times its source's size, and the excess is redistributed to the other sources. Targets are
    computed on the driver from one row per source, so exceeding ``max_sources`` raises an error.
    """

    weights: Mapping[Source, float] | Sequence[float]
    budget: Fraction = Fraction(1)
    max_copies: int = 1
    seed: int = 0
    block_documents: int = 4096
    max_sources: int = 1_000_000

    def __post_init__(self) -> None:
        if self.block_documents < 2 * cube.MAX_LANDING_UNITS:
            raise ValueError(
                f"a block needs at least {2 * cube.MAX_LANDING_UNITS} documents"
            )

    def targets(self, sizes: Mapping[Source, int]) -> dict[Source, Fraction]:
        """Return the exact target word count of each source, given the sizes of all sources."""
        weights = self.weights
        if not isinstance(weights, Mapping):
            sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
            weights = dict(zip(sorted_sources, itertools.cycle(weights)))
        nonzero_weights = {
            source: Fraction(weights[source]) for source in sizes if weights.get(source)
        }

        targets = dict.fromkeys(sizes, Fraction(0))
        words_left = Fraction(self.budget) * sum(sizes.values())
        weight_left = sum(nonzero_weights.values())
        # Sources reach their caps in this order, so a single pass redistributes all the excess.
        for source in sorted(
            nonzero_weights, key=lambda source: sizes[source] / nonzero_weights[source]
        ):
            cap = Fraction(self.max_copies * sizes[source])
            targets[source] = min(
                words_left * nonzero_weights[source] / weight_left, cap
            )
            words_left = words_left - targets[source]
            weight_left = weight_left - nonzero_weights[source]
        return targets


def plan_mix(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute the number of copies to sample of each ``doc_id``, ``text`` and ``source`` row.

    Returns ``doc_id``, ``source``, ``size`` (words delimited by ASCII whitespace), the source's
    ``source_size`` and ``target``, and the row's ``copies`` and ``taken`` (words sampled). Each
    source deviates from its target by less than its longest document. Results are deterministic.
    They are also independent of input partitioning, provided that no row has more duplicates than
    fit in a block.

    Null is treated as a separate source. A null or empty text has size 0, and nothing is sampled
    from a source without words. Documents are never truncated. Rows with null or duplicate ids are
    sampled like any others. Empty input produces empty output.
    """
    return _sample_copy_counts(docs, mixture).select(
        "key.doc_id",
        F.col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row, with all its columns, replicated according to :func:`plan_mix`."""
    grouped = _sample_copy_counts(docs, mixture).groupBy("key")
    copy_counts = grouped.agg(
        F.count("*").alias("rows"), F.sum("copies").alias("copies")
    )
    return replicate_documents(docs, row_key("text", "source"), copy_counts)


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    return [Words.of(texts).counts()]


def _compute_quotas(doc_sizes: DataFrame, mixture: Mixture) -> list[tuple]:
    totals = doc_sizes.groupBy("source.name").agg(F.sum("size"), F.count("*"))
    sources = totals.limit(mixture.max_sources + 1).collect()
    if len(sources) > mixture.max_sources:
        raise QuaysideError(
            f"over {mixture.max_sources} sources: group them, or raise max_sources"
        )
    targets = mixture.targets({name: size for name, size, _ in sources})
    quotas = []
    for source_id, (name, size, num_docs) in enumerate(sources):
        base_copies, probability = divmod(targets[name] / max(size, 1), 1)
        num_blocks = math.ceil(num_docs / mixture.block_documents)
        quotas.append(
            (
                (name,),
                source_id,
                size,
                float(targets[name]),
                base_copies,
                float(probability),
                num_blocks,
            )
        )
    return quotas


def _sample_copy_counts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    source = F.struct(F.col("source").cast("string").alias("name")).alias("source")
    texts = docs.select(row_key("text", "source").alias("key"), source, "text")
    word_counts = map_texts(texts, "size long", lambda: _count_words, keep_text=False)
    doc_sizes = ScratchTable(
        word_counts.withColumn("place", F.monotonically_increasing_id()), "sizes"
    )
    # Rows are hashed to blocks by key. Salt any key whose duplicates would overflow a block.
    key_counts = doc_sizes.rows.groupBy("key").count()
    hot_keys = ScratchTable(
        key_counts.filter(F.col("count") > mixture.block_documents), "repeats"
    )
    units = bounded_lookup_join(
        doc_sizes.rows, hot_keys.rows, "key", hot_keys.count, "left"
    ).select(
        "key",
        "source",
        "size",
        F.when(F.isnotnull("count"), F.col("place")).alias("salt"),
    )
    undecided = join_local_rows(
        units, _compute_quotas(doc_sizes.rows, mixture), _QUOTAS_SCHEMA, ["source"]
    )

    is_decided = F.col("probability").isin(0, 1)
    levels = []
    while not levels or levels[-1].measures["flying"]:
        sampled = _run_flight_phase_in_blocks(undecided, mixture.seed, len(levels))
        levels.append(ScratchTable(sampled, "sample", flying=F.count_if(~is_decided)))
        next_num_blocks = F.ceil(
            F.col("blocks") * cube.MAX_LANDING_UNITS / mixture.block_documents
        )
        undecided = (
            levels[-1].rows.filter(~is_decided).withColumn("blocks", next_num_blocks)
        )
    doc_sizes.drop()
    hot_keys.drop()
    decided = functools.reduce(
        DataFrame.union, (level.rows for level in levels)
    ).filter(is_decided)
    return decided.withColumn(
        "copies", F.col("certain") + F.col("probability").cast("int")
    )


def _run_flight_phase_in_blocks(units: DataFrame, seed: int, level: int) -> DataFrame:
    """Run the flight phase per block, then the landing phase for sources whose ``blocks`` is 1."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("draw")
        rng = np.random.default_rng(abs(block["draw"][0].as_py()))
        sizes = block["size"].to_numpy()
        probabilities = cube.run_flight_phase(
            block["probability"].to_numpy(), sizes, rng
        )
        if block["blocks"][0].as_py() == 1:
            probabilities = cube.run_landing_phase(probabilities, sizes)
        passthrough = block.drop_columns(["probability", "draw", "block"])
        return passthrough.append_column("probability", pa.array(probabilities))

    hashed = units.withColumn(
        "draw", F.xxhash64("key", "salt", F.lit(seed), F.lit(level))
    )
    blocks = hashed.withColumn("block", F.pmod("draw", "blocks")).groupBy(
        "number", "block"
    )
    return blocks.applyInArrow(sample_block, units.schema)
