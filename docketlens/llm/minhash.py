"""Executor-side near-duplicate detection: MinHash sketching and candidate pair generation."""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from docketlens.llm.batches import (
    lengths_to_offsets,
    array_from_bytes,
    make_struct_array,
    utf8_bytes,
)

SKETCH_COLUMNS = "n_shingles bigint, fingerprint binary, signature array<bigint>, marks binary, parities binary"
PAIR_COLUMNS = [
    "component",
    "partner_component",
    "n_unequal",
    "doc_id",
    "partner",
    "choice",
]

_PARITY_BITS = 2_048
_FALSE_NEGATIVE_RATE = 1e-6
_PROBE_BATCH_SIZE = 64
_PAIR_BATCH_SIZE = 100_000


class SimilarityConfig(NamedTuple):
    """The shingle size, Jaccard threshold and MinHash signature length for finding near-duplicates."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_hashes: int = 64

    def min_collisions(self) -> int:
        """Return the number of matching signature positions required of a candidate pair.

        This is the highest cutoff that misses at most one in a million pairs exactly at the
        threshold. The false negative rate is far lower for more similar pairs.
        """
        n, p = self.n_hashes, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= _FALSE_NEGATIVE_RATE for cdf in accumulate(pmf))

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct ASCII-lowercased word n-grams; fewer than n words form one shingle."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[offset:] for offset in range(width)))))

    def holds_for(self, text: bytes, other_text: bytes) -> bool:
        """Check whether two non-blank texts meet the Jaccard similarity threshold."""
        left = self.shingles(text)
        right = self.shingles(other_text)
        n_shared = len(left & right)
        return n_shared / (len(left) + len(right) - n_shared) >= self.threshold


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    row_bytes = matrix.shape[1] * matrix.itemsize
    return array_from_bytes(
        matrix.ravel(), row_bytes * np.arange(len(matrix) + 1), pa.binary()
    )


def _hash_shingle_sets(
    similarity: SimilarityConfig, texts: pa.Array
) -> list[np.ndarray]:
    shingle_sets = map(similarity.shingles, texts.cast(pa.binary()).to_pylist())
    return [
        np.sort(np.fromiter(map(xxhash.xxh3_64_intdigest, s), np.uint64))
        for s in shingle_sets
    ]


def hash_shingles(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Return a list array with the hashes of each text's distinct shingles."""
    hash_sets = _hash_shingle_sets(similarity, texts)
    offsets = lengths_to_offsets(list(map(len, hash_sets)))
    return pa.ListArray.from_arrays(offsets, np.concatenate(hash_sets).view(np.int64))


def sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    """Compute the ``SKETCH_COLUMNS`` for each text's shingle set.

    Identical sets have the same ``fingerprint``. Each ``signature`` entry encodes its position and
    MinHash value, and ``marks`` stores 16 bits of each MinHash value. ``parities`` hashes the
    shingles into bins and sets a bit for each bin with an odd count.
    """
    hash_sets = _hash_shingle_sets(similarity, texts)
    sizes = np.array(list(map(len, hash_sets)))
    hashes = np.concatenate(hash_sets)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]

    n_hashes = similarity.n_hashes
    min_hashes = np.zeros((len(texts), n_hashes), np.uint64)
    for position in range(n_hashes):
        multiplier = np.uint64(xxhash.xxh3_64_intdigest(b"coordinate", position) | 1)
        min_hashes[sizes > 0, position] = np.minimum.reduceat(
            hashes * multiplier, starts
        )
    keys = min_hashes.view(np.int64) * n_hashes + np.arange(n_hashes)

    bin_counts = np.zeros(len(texts) * _PARITY_BITS, np.uint8)
    bin_offsets = np.repeat(np.arange(len(texts)) * _PARITY_BITS, sizes)
    np.add.at(
        bin_counts, bin_offsets + hashes.view(np.int64) % _PARITY_BITS, np.uint8(1)
    )
    return make_struct_array(
        n_shingles=sizes,
        fingerprint=pa.array(
            [xxhash.xxh3_128_digest(h.tobytes()) for h in hash_sets], pa.binary()
        ),
        signature=pa.ListArray.from_arrays(
            n_hashes * np.arange(len(texts) + 1), keys.ravel()
        ),
        marks=_rows_to_binary((min_hashes >> np.uint64(16)).astype(np.uint16)),
        parities=_rows_to_binary(np.packbits(bin_counts & 1).reshape(len(texts), -1)),
    )


class TileMembers(NamedTuple):
    """Columnar data for a batch of tiles, with one array entry or row per member.

    ``earlier[bounds[i] : bounds[i + 1]]`` lists the buckets of member i that precede its tile.
    """

    doc_id: np.ndarray
    component: np.ndarray
    is_larger: np.ndarray
    is_main: np.ndarray
    is_probe: np.ndarray
    is_target: np.ndarray
    n_shingles: np.ndarray
    marks: np.ndarray
    parities: np.ndarray
    earlier: np.ndarray
    bounds: np.ndarray


def read_tile_members(tiles: pa.ListArray) -> TileMembers:
    """Flatten the members of all tiles into NumPy arrays."""
    records = tiles.flatten()

    def read_matrix(name, dtype):
        data, _ = utf8_bytes(records.field(name).cast(pa.binary()))
        return data.view(dtype).reshape(len(records), -1)

    scalars = (
        records.field(name).to_numpy(zero_copy_only=False)
        for name in TileMembers._fields[:7]
    )
    earlier = records.field("earlier")
    buckets = earlier.flatten().to_numpy(), lengths_to_offsets(
        earlier.value_lengths().to_numpy()
    )
    return TileMembers(
        *scalars,
        read_matrix("marks", np.uint16),
        read_matrix("parities", np.uint64),
        *buckets,
    )


def _merge_earlier_lists(
    members: TileMembers, start: int, stop: int
) -> Iterator[tuple]:
    """Yield batches of a tile's member indices, with a mask of pairs that share an earlier bucket.

    Builds an inverted index from each earlier bucket to a bitmap of its members. ORing a member's
    bitmaps then covers eight other members per byte, without reading their signatures.
    """
    offsets = members.bounds[start : stop + 1]
    n_members = stop - start
    buckets, bucket_idx = np.unique(
        members.earlier[offsets[0] : offsets[-1]], return_inverse=True
    )
    offsets, member_idx = offsets - offsets[0], np.repeat(
        np.arange(n_members), np.diff(offsets)
    )
    bitmaps = np.zeros((len(buckets), math.ceil(n_members / 8)), np.uint8)
    np.bitwise_or.at(
        bitmaps, (bucket_idx, member_idx // 8), (128 >> member_idx % 8).astype(np.uint8)
    )
    for batch_start in range(0, n_members, _PROBE_BATCH_SIZE):
        bounds = offsets[batch_start : batch_start + _PROBE_BATCH_SIZE + 1]
        has_earlier = np.diff(bounds) > 0
        batch_bitmaps = bitmaps[bucket_idx[bounds[0] : bounds[-1]]]
        merged = np.zeros((len(has_earlier), bitmaps.shape[1]), np.uint8)
        merged[has_earlier] = np.bitwise_or.reduceat(
            batch_bitmaps, bounds[:-1][has_earlier] - bounds[0]
        )
        already_seen = np.unpackbits(merged, axis=1, count=n_members).view(bool)
        yield start + batch_start + np.arange(len(merged)), already_seen


def generate_candidate_pairs(
    members: TileMembers, tiles: pa.ListArray, threshold: float
) -> Iterator[tuple]:
    """Yield probe and target indices of pairs that first collide here and pass the size filter."""
    ids = members.doc_id
    components = members.component
    sizes = members.n_shingles
    for start, stop in pairwise(lengths_to_offsets(tiles.value_lengths().to_numpy())):
        tile = slice(start, stop)
        for member_idx, already_seen in _merge_earlier_lists(members, start, stop):
            probes = member_idx[members.is_probe[member_idx], None]
            is_candidate = (
                ~already_seen[members.is_probe[member_idx]] & members.is_target[tile]
            )
            is_candidate &= members.is_main[tile] | (ids[probes] > ids[tile])
            is_candidate &= components[probes] != components[tile]
            is_candidate &= ~(members.is_larger[probes] & members.is_larger[tile])
            rows, columns = np.nonzero(is_candidate)
            left, right = probes[rows, 0], start + columns
            ratios = np.minimum(sizes[left], sizes[right]) / np.maximum(
                sizes[left], sizes[right]
            )
            if (passes_size_filter := ratios >= threshold).any():
                yield left[passes_size_filter], right[passes_size_filter]


def _filter_candidate_pairs(
    similarity: SimilarityConfig, tiles: pa.ListArray
) -> Iterator[np.ndarray]:
    """Yield the candidate pairs that pass the sketch filters, once per proposing side.

    A pair is pruned if it has too few MinHash collisions, or if its sizes and parities bound its
    similarity below the threshold. Rows follow ``PAIR_COLUMNS``, with ``choice`` set to 0.
    """
    members = read_tile_members(tiles)
    max_unequal = similarity.n_hashes - similarity.min_collisions()
    ids = members.doc_id
    components = members.component
    sizes = members.n_shingles
    for left, right in generate_candidate_pairs(members, tiles, similarity.threshold):
        n_unequal = np.count_nonzero(
            members.marks[left] != members.marks[right], axis=1
        )
        left, right, n_unequal = np.stack([left, right, n_unequal])[
            :, n_unequal <= max_unequal
        ]

        # Each bin with differing parity holds at least one shingle of the symmetric difference.
        parity_distance = np.bitwise_count(
            members.parities[left] ^ members.parities[right]
        ).sum(1, np.int64)
        min_sym_diff = np.maximum(parity_distance, np.abs(sizes[left] - sizes[right]))
        total_size = sizes[left] + sizes[right]
        may_match = (total_size - min_sym_diff) / (
            total_size + min_sym_diff
        ) >= similarity.threshold
        emit_reverse = may_match & (members.is_larger[right] | ~members.is_main[right])
        for source, partner, mask in (
            (left, right, may_match),
            (right, left, emit_reverse),
        ):
            fields = (
                components[source],
                components[partner],
                n_unequal,
                ids[source],
                ids[partner],
            )
            yield np.column_stack([*fields, 0 * source])[mask]


def _rank_within_groups(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based row number within each group of equal keys, which must be sorted."""
    indices = np.arange(len(keys))
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    return indices - np.maximum.accumulate(indices * is_group_start)


def _select_top_pairs(pairs: np.ndarray, max_pairs: int) -> np.ndarray:
    pairs = pairs[np.lexsort(pairs.T[-2::-1])]
    pairs = pairs[_rank_within_groups(pairs[:, :-1]) == 0]
    pairs[:, -1] = _rank_within_groups(pairs[:, :2])
    component, partner_component, n_unequal, _, _, choice = pairs.T
    pairs = pairs[
        np.lexsort([n_unequal, partner_component > component, choice, component])
    ]
    return pairs[_rank_within_groups(pairs[:, :1]) < max_pairs]


def propose_pairs(
    similarity: SimilarityConfig, max_pairs: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each component's top ``max_pairs`` candidates in a task's tiles, as ``PAIR_COLUMNS``.

    ``choice`` ranks the pairs between the same two components by descending collision count. Pairs
    are selected in ``choice`` order, so a component tries every neighbour before retrying any.
    Neighbours with a lower id take priority, so that two components do not just select each other.
    """
    buffer, n_buffered = [], 0
    for batch in batches:
        for pairs in _filter_candidate_pairs(similarity, batch["members"]):
            buffer.append(pairs)
            n_buffered += len(pairs) + 1
            if n_buffered > 2 * _PAIR_BATCH_SIZE:
                buffer = [_select_top_pairs(np.concatenate(buffer), max_pairs)]
                if (n_buffered := len(buffer[0])) > _PAIR_BATCH_SIZE:
                    yield pa.record_batch(list(buffer.pop().T), PAIR_COLUMNS)
                    n_buffered = 0
    if buffer:
        yield pa.record_batch(
            list(_select_top_pairs(np.concatenate(buffer), max_pairs).T), PAIR_COLUMNS
        )
