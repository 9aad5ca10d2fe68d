"""Summaries of a fixed size that stand in for exact counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod, posexplode, xxhash64

from docketlens.operators.joins import zero_fill

# With this shape, an estimate is too high by 1/10,000 of all tokens for under 0.4% of all words.
SKETCH_DEPTH = 3
SKETCH_WIDTH = 1 << 16


def _sketch_cells(token: Column | str) -> Column:
    """The ``layer, slot`` of the counter that a token has in each layer of a count-min sketch."""
    slots = [
        pmod(xxhash64(lit(layer), token), lit(SKETCH_WIDTH)).cast("int")
        for layer in range(SKETCH_DEPTH)
    ]
    return posexplode(array(*slots)).alias("layer", "slot")


def build_count_min_sketches(tokens: DataFrame, by: str) -> DataFrame:
    """A count-min sketch of each group's ``token`` values, as rows ``<by>, layer, slot, n``.

    A group has at most depth times width rows, whatever its vocabulary. Being rows, sketches are
    merged by all tasks together and can be added up with a plain sum. Null tokens count for 0.
    """
    counters = tokens.select(by, "token", _sketch_cells("token"))
    return counters.groupBy(by, "layer", "slot").agg(count("token").alias("n"))


def sketch_totals(sketches: DataFrame, by: str) -> DataFrame:
    """Each group's exact ``n_tokens``, which any one layer adds up to."""
    return (
        sketches.filter(col("layer") == 0).groupBy(by).agg(F.sum("n").alias("n_tokens"))
    )


def estimate_hits(questions: DataFrame, sketches: DataFrame, by: str) -> DataFrame:
    """Add ``n_hits``, never below the true count, to distinct rows with a group and a ``word``."""
    counters = zero_fill(
        questions.select("*", _sketch_cells("word")), sketches, [by, "layer", "slot"]
    )
    return counters.groupBy(*questions.columns).agg(F.min("n").alias("n_hits"))


def count_frequent_pairs(texts: DataFrame, capacity: int) -> DataFrame:
    """Count the frequent pairs of adjacent ``tokens``, as rows ``pair, n``.

    Each task keeps a Misra-Gries summary of ``capacity`` pairs, so rare pairs are never shuffled.
    Such summaries can be added up (Agarwal et al., "Mergeable summaries", PODS 2012): no count is
    too high, or too low by more than the number of all pairs over ``capacity``. The row with a null
    pair holds that number exactly.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pruned(counts):
            floor = np.sort(counts)[-capacity - 1] if len(counts) > capacity else 0
            kept = np.flatnonzero(counts > floor)
            return kept, counts[kept] - floor

        schema = pa.schema([("pair", pa.string()), ("n", pa.int64())])
        summary, n_pairs = schema.empty_table(), 0
        for batch in batches:
            tokens = batch["tokens"].flatten().dictionary_encode()
            codes = tokens.indices.to_numpy().astype(np.int64)
            base = len(tokens.dictionary)
            in_one_text = np.diff(pc.list_parent_indices(batch["tokens"])) == 0
            pairs = (codes[:-1] * base + codes[1:])[in_one_text]
            n_pairs += len(pairs)

            distinct, counts = np.unique(pairs, return_counts=True)
            kept, counts = pruned(counts)
            halves = map(tokens.dictionary.take, np.divmod(distinct[kept], base))
            latest = pa.table(
                [pc.binary_join_element_wise(*halves, " "), counts], schema=schema
            )
            both = pa.concat_tables([summary, latest]).group_by(
                "pair", use_threads=False
            )
            merged = both.aggregate([("n", "sum")])
            kept, counts = pruned(merged["n_sum"].to_numpy())
            summary = pa.table([merged["pair"].take(kept), counts], schema=schema)
        yield from summary.to_batches()
        yield pa.record_batch([[None], [n_pairs]], schema=schema)

    summaries = texts.select("tokens").mapInArrow(summarize, "pair string, n bigint")
    return summaries.groupBy("pair").agg(F.sum("n").alias("n"))
