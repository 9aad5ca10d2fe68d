"""Pack examples into training sequences under three simultaneous limits.

Each sequence has a limit on tokens, segments and loss tokens, which makes this vector bin packing.
The dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011) fills one
sequence at a time, always choosing the piece that fits and whose demand has the largest dot product
with the remaining capacity. This pairs long prompts with long answers and spreads out tiny pieces
before segments run out. If examples can be split anywhere, as documents can, a sequence in which no
piece fits is filled with a prefix of one, and the remainder starts the next sequence.

The steps are ``tokenize_examples``, ``split_examples``, ``place_pieces`` and ``build_sequences``.
Token ids are binary-encoded throughout, as described in ``token_ids``.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from docketlens.llm.token_ids import ID_BYTES, id_to_bytes, token_ids
from docketlens.operators.frames import content_hash
from docketlens.operators.in_place import lookup_in_place
from docketlens.operators.joins import lookup_join
from docketlens.operators.ordering import number_rows
from docketlens.operators.sizing import shuffle_partitions
from docketlens.sources.workspace import materialize, materialize_with_metrics, park


class SequenceLimits(NamedTuple):
    """The maximum capacity of one sequence."""

    tokens: int = 2048
    segments: int = 32
    loss_tokens: int = 2048


DEFAULT_LIMITS = SequenceLimits()

# A piece is never split to fill less than this fraction of a sequence.
_PADDING_TOLERANCE = 1 / 256
# Each shard leaves its last sequence underfilled. At most this many pieces per sequence count
# towards the shard size, so that a shard of tiny pieces still fills many sequences.
_MAX_COUNTED_PIECES = 32
_PLACEMENT_COLUMNS = [
    "row",
    "skipped",
    "length",
    "loss_tokens",
    "sequence_id",
    "offset",
]


def tokenize_examples(
    documents: DataFrame,
    eos_id: int,
    tokenizer_file: str | None = None,
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``ids`` and the number of leading ``prompt_tokens``.

    The ids concatenate the ``prompt`` column (if given), ``text`` and ``eos_id``. All tokens except
    the prompt's contribute to the loss. Nulls are treated as empty, so every row has at least one
    token. Other columns are ignored.
    """
    prompt_ids = token_ids(prompt, tokenizer_file) if prompt else lit(b"")
    ids = concat(
        prompt_ids, token_ids("text", tokenizer_file), lit(id_to_bytes(eos_id))
    )
    n_prompt = floor(octet_length(prompt_ids) / ID_BYTES)
    return documents.select("doc_id", ids.alias("ids"), n_prompt.alias("prompt_tokens"))


def _slice_ids(ids: Column, start: Column, length: Column) -> Column:
    return substring(
        ids, (ID_BYTES * start + 1).cast("int"), (ID_BYTES * length).cast("int")
    )


def split_examples(
    examples: DataFrame, limits: SequenceLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Split examples that exceed the sequence limits, with each token in exactly one piece.

    A piece has ``doc_id``, its ``start`` and ``length`` within the example's ``doc_tokens``, its
    ``ids``, and the number of trailing ``loss_tokens``. An example with no tokens produces no
    pieces, and null ``prompt_tokens`` is treated as 0.
    """
    if min(limits) < 1:
        raise ValueError("Every limit must be at least 1.")
    n_tokens = floor(octet_length("ids") / ID_BYTES)
    start = col("start")
    n_prompt = coalesce("prompt_tokens", lit(0))
    stride = when(n_tokens - n_prompt <= limits.loss_tokens, limits.tokens).otherwise(
        min(limits.tokens, limits.loss_tokens)
    )
    starts = explode(when(n_tokens > 0, F.sequence(lit(0), n_tokens - 1, stride)))
    length = least(stride, n_tokens - start)
    return examples.select(
        "doc_id", "ids", "prompt_tokens", starts.alias("start")
    ).select(
        "doc_id",
        "start",
        length.alias("length"),
        greatest(least(length, start + length - n_prompt), lit(0)).alias("loss_tokens"),
        n_tokens.alias("doc_tokens"),
        _slice_ids(col("ids"), start, length).alias("ids"),
    )


class _PiecePool:
    """Unplaced pieces, grouped by identical demand vectors and sorted by token count.

    Each dimension is normalized by its capacity and weighted by its mean demand, so the scarcest
    resource counts most. Pieces with equal demands are taken in input order.
    """

    def __init__(self, demands: np.ndarray, capacity: np.ndarray):
        groups, labels, counts = np.unique(
            demands, axis=0, return_inverse=True, return_counts=True
        )
        self._tokens, _, self._loss_tokens = groups.T.copy()
        self._pulls = groups * demands.mean(axis=0) / capacity.astype(float) ** 3
        order = np.argsort(labels.ravel(), kind="stable")
        self._queues = [
            queue[::-1].tolist() for queue in np.split(order, counts.cumsum()[:-1])
        ]
        self._is_left = np.ones(len(groups), bool)
        self.n_pieces = len(demands)

    def best_fit(self, free: SequenceLimits) -> int | None:
        """Return the group that fits the free capacity with the best dot-product score, if any."""
        if (
            not (cutoff := self._tokens.searchsorted(free.tokens, "right"))
            or not free.segments
        ):
            return None
        fits = self._is_left[:cutoff] & (self._loss_tokens[:cutoff] <= free.loss_tokens)
        group = (self._pulls[:cutoff].dot(free) * fits).argmax()
        return group if fits[group] else None

    def longest_start(self, free: SequenceLimits) -> tuple[int, int]:
        """Return the group with the longest prefix that fits, and the length of that prefix.

        Within a piece, tokens excluded from the loss come first.
        """
        max_prefix_lengths = self._tokens - self._loss_tokens + free.loss_tokens
        prefix_lengths = np.minimum(free.tokens, max_prefix_lengths) * self._is_left
        return prefix_lengths.argmax(), int(prefix_lengths.max())

    def take(self, group: int) -> tuple[int, int, int]:
        """Pop a group's next piece and return its index, token count and loss token count."""
        piece = self._queues[group].pop()
        self._is_left[group], self.n_pieces = (
            bool(self._queues[group]),
            self.n_pieces - 1,
        )
        return piece, self._tokens.item(group), self._loss_tokens.item(group)


def pack_sequences(
    demands: np.ndarray, capacity: np.ndarray, may_cut: bool = False
) -> np.ndarray:
    """Pack (tokens, one segment, loss tokens) demands and return ``_PLACEMENT_COLUMNS`` rows.

    A split piece produces two rows; ``skipped`` in the second is the length of the first.
    """
    if (demands > capacity).any():
        raise ValueError(
            "A piece exceeds the limits; cut the examples under the same limits."
        )
    pool, placements, sequence = _PiecePool(demands, capacity), [], 0
    free = limits = SequenceLimits(*capacity.tolist())

    def place(
        piece: int, n_tokens: int, n_loss: int, skipped: int = 0
    ) -> SequenceLimits:
        placements.append(
            (piece, skipped, n_tokens, n_loss, sequence, limits.tokens - free.tokens)
        )
        return SequenceLimits(
            free.tokens - n_tokens, free.segments - 1, free.loss_tokens - n_loss
        )

    while pool.n_pieces:
        if (group := pool.best_fit(free)) is not None:
            free = place(*pool.take(group))
            continue
        can_fill_gap = may_cut and free.tokens and free.segments
        group, prefix_length = pool.longest_start(free) if can_fill_gap else (None, 0)
        if should_split := prefix_length > _PADDING_TOLERANCE * limits.tokens:
            piece, n_tokens, n_loss = pool.take(group)
            n_suffix_loss = min(n_loss, n_tokens - prefix_length)
            place(piece, prefix_length, n_loss - n_suffix_loss)
        sequence, free = sequence + 1, limits
        if should_split:
            free = place(
                piece, n_tokens - prefix_length, n_suffix_loss, skipped=prefix_length
            )
    return np.array(placements)


def _with_shard_hash(demands: DataFrame) -> DataFrame:
    """Add the shard key ``lot``: a hash of a piece's content and its index among duplicates."""
    counts = demands.groupBy("hash").count().filter(col("count") > 1)
    duplicate_hashes, metrics = materialize_with_metrics(
        counts.select("hash"), n=count("*")
    )
    numbered = demands.withColumn("copy", lit(1).cast("long"))
    if metrics["n"]:
        duplicates = lookup_join(demands, duplicate_hashes, "hash", "left_semi")
        unique = lookup_join(numbered, duplicate_hashes, "hash", "left_anti")
        numbered = unique.unionByName(
            number_rows(duplicates, ["row"], "copy", within=["hash"])
        )
    return numbered.withColumn("lot", xxhash64("hash", "copy")).drop("hash", "copy")


def _count_shards(demands: DataFrame, limits: SequenceLimits, shard_pieces: int) -> int:
    n_tokens, n_pieces = demands.agg(F.sum("length"), count("*")).first()
    n_sequences = max((n_tokens or 0) / limits.tokens, n_pieces / limits.segments)
    return max(
        1, math.ceil(min(n_pieces, n_sequences * _MAX_COUNTED_PIECES) / shard_pieces)
    )


def _compute_placements(
    demands: DataFrame, limits: SequenceLimits, shard_pieces: int, may_cut: bool
) -> DataFrame:
    n_shards = _count_shards(demands, limits, shard_pieces)
    capacity = np.array(limits)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        vectors = np.column_stack(
            [shard["length"], np.ones(len(shard), int), shard["loss_tokens"]]
        )
        pieces, *sizes, sequences, offsets = pack_sequences(
            vectors, capacity, may_cut
        ).T
        sequence_ids = sequences * n_shards + shard["shard"][0].as_py()
        return pa.table(
            [shard["row"].take(pieces), *sizes, sequence_ids, offsets],
            _PLACEMENT_COLUMNS,
        )

    sharded = _with_shard_hash(demands).withColumn("shard", pmod("lot", lit(n_shards)))
    # Demands are small in bytes but expensive to pack, so Spark must not coalesce their partitions.
    shards = sharded.repartition(
        min(n_shards, shuffle_partitions(demands.sparkSession)), "shard"
    )
    schema = ", ".join(f"{name} bigint" for name in _PLACEMENT_COLUMNS)
    return materialize(shards.groupBy("shard").applyInArrow(pack_shard, schema))


def place_pieces(
    pieces: DataFrame,
    limits: SequenceLimits = DEFAULT_LIMITS,
    shard_pieces: int = 4_096,
    may_cut: bool = False,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, packed contiguously from 0.

    Pieces are hash-partitioned into shards of about ``shard_pieces``, or more if they are tiny.
    This mixes the sources and bounds task size, and each shard is packed independently. Only sizes
    are shuffled, never token ids. Sequence ids are unique but not consecutive. With ``may_cut``,
    one piece per sequence may be split in two to fill it, keeping padding low for any length mix.

    The hash covers a piece's content and its index among duplicates. It also breaks ties, so the
    result does not depend on the partitioning. Duplicate pieces and those with a null id are placed
    like any other, and empty input returns no rows. Extra columns are passed through, except
    existing placement columns, which are overwritten.
    """
    pieces, row = pieces.drop(
        "sequence_id", "offset"
    ), monotonically_increasing_id().alias("row")
    hashed = pieces.select(
        row, content_hash(pieces).alias("hash"), struct("*").alias("piece")
    )
    staged = park(hashed)
    demands = staged.select("row", "hash", "piece.length", "piece.loss_tokens")
    placed = lookup_in_place(
        staged, _compute_placements(demands, limits, shard_pieces, may_cut), "row"
    )

    piece, skipped = col("piece"), col("skipped")
    overrides = {
        "start": piece["start"] + skipped,
        "length": col("length"),
        "loss_tokens": col("loss_tokens"),
        "ids": _slice_ids(piece["ids"], skipped, col("length")),
    }
    columns = (overrides.get(name, piece[name]).alias(name) for name in pieces.columns)
    return placed.select(*columns, "sequence_id", "offset")


def build_sequences(
    placed: DataFrame, pad_id: int, limits: SequenceLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per ``sequence_id`` with padded ``ids``, ``n_tokens`` and sorted ``segments``.

    A segment's ``offset``, ``length`` and ``loss_tokens`` define the attention and loss masks.
    """
    segment = struct("offset", "length", "loss_tokens", "doc_id", "start", "ids")
    segments = col("segments")
    ids = aggregate(segments["ids"], lit(b""), lambda acc, x: concat(acc, x))
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(segment)).alias("segments"),
    )
    return sequences.select(
        "sequence_id",
        rpad(ids, ID_BYTES * limits.tokens, lit(id_to_bytes(pad_id))).alias("ids"),
        "n_tokens",
        transform(segments, lambda x: x.dropFields("ids")).alias("segments"),
    )
