"""SentencePiece vocabulary and piece costs, structured for fast lookup within tasks.

A unigram model segments a word into the pieces with the highest total score. A BPE model instead
merges characters in a fixed order, but this is also a shortest-path problem: a sequence of pieces
is the BPE output if and only if every adjacent pair, encoded on its own, yields those two pieces.
A piece's cost is therefore its negated score, or infinity if the merge order does not allow it
after the previous piece.
"""

import math
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np

from docketlens.llm.tokenizer_files import ModelSpec

WeightFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_BITS = 21
_SINGLE_PAIR_CACHE_SIZE = 1 << 16
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _hash_to_slots(keys: np.ndarray, n_bits: int) -> np.ndarray:
    return (keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - n_bits)).view(
        np.int64
    )


class VectorizedHashTable:
    """A hash table of non-negative integers with vectorized lookup. Missing keys return -1."""

    def __init__(self, entries: dict[int, int]):
        self._n_bits = len(entries).bit_length() + 2
        size = 2**self._n_bits + len(entries)
        keys, values = [-1] * size, [-1] * size
        initial_slots = _hash_to_slots(
            np.fromiter(entries, np.int64), self._n_bits
        ).tolist()
        for slot, (key, value) in zip(initial_slots, entries.items()):
            while keys[slot] >= 0:
                slot += 1
            keys[slot], values[slot] = key, value
        self._keys = np.array(keys, np.int64)
        self._values = np.array(values, np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key."""
        slots = _hash_to_slots(keys, self._n_bits)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] += 1
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self._values[slots].astype(np.int64)

    def get_one(self, key: int) -> int:
        """Return the value for a single key."""
        slot = key * int(_GOLDEN_RATIO) % 2**64 >> 64 - self._n_bits
        while self._keys.item(slot) not in (key, -1):
            slot += 1
        return self._values.item(slot)


class MergeOrder:
    """Determines which pieces byte-pair encoding can produce, and which can be adjacent."""

    def __init__(self, ids: dict[str, int], costs: np.ndarray):
        self._n_ids = len(costs)
        self._costs = np.append(costs, np.inf)
        self._merges = VectorizedHashTable(
            {
                ids[piece[:split]] * self._n_ids + ids[piece[split:]]: piece_id
                for piece, piece_id in ids.items()
                for split in range(1, len(piece))
                if piece[:split] in ids and piece[split:] in ids
            }
        )
        # For each merge step of a piece: its first and last parts, and the cost of the merge.
        shape = self._n_ids, max(map(len, ids))
        self._firsts, self._lasts = (np.indices(shape, np.int32)[0] for _ in range(2))
        self._steps = np.full(shape, np.inf, np.float32)
        cost_map = dict(zip(ids, costs[list(ids.values())].tolist()))
        self.reachable = {
            piece: n for piece, n in ids.items() if self._trace(piece, ids, cost_map)
        }

    def _trace(
        self, piece: str, ids: dict[str, int], cost_map: dict[str, float]
    ) -> bool:
        """Run BPE on a piece's characters, record each step and return whether they fully merge."""
        parts = list(piece)
        for step in range(len(piece)):
            merge_costs = [
                cost_map.get(left + right, math.inf) for left, right in pairwise(parts)
            ]
            min_cost = min(merge_costs, default=math.inf)
            idx = (ids[piece], step)
            self._firsts[idx], self._lasts[idx] = ids[parts[0]], ids[parts[-1]]
            if min_cost == math.inf:
                break
            self._steps[idx], position = min_cost, merge_costs.index(min_cost)
            parts[position : position + 2] = [parts[position] + parts[position + 1]]
        return len(parts) == 1

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether both pieces of each pair fully form before any cross-boundary merge."""
        is_valid = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pairs):
            left_idx = (left[pairs], left_step[pairs])
            right_idx = (right[pairs], right_step[pairs])
            key = (
                self._lasts[left_idx].astype(np.int64) * self._n_ids
                + self._firsts[right_idx]
            )
            boundary_cost = self._costs[self._merges.get(key)]
            left_cost = self._steps[left_idx]
            right_cost = self._steps[right_idx]
            # The leftmost merge is applied first when costs are tied.
            is_valid[pairs] = (boundary_cost >= left_cost) | (
                boundary_cost > right_cost
            )
            left_step[pairs] += left_cost <= right_cost
            right_step[pairs] += left_cost > right_cost
            pairs = pairs[
                is_valid[pairs] & np.isfinite(np.minimum(left_cost, right_cost))
            ]
        return is_valid

    def one_stays_apart(self, left: int, right: int) -> bool:
        """Evaluate ``stay_apart`` for a single pair."""
        left_step = right_step = 0
        while True:
            left_idx = (left, left_step)
            right_idx = (right, right_step)
            key = self._lasts.item(left_idx) * self._n_ids + self._firsts.item(
                right_idx
            )
            boundary_cost = self._costs.item(self._merges.get_one(key))
            left_cost = self._steps.item(left_idx)
            right_cost = self._steps.item(right_idx)
            is_valid = boundary_cost >= left_cost or boundary_cost > right_cost
            if not is_valid or min(left_cost, right_cost) == math.inf:
                return is_valid
            left_step += left_cost <= right_cost
            right_step += left_cost > right_cost


class PieceModel:
    """The ``ids`` of the pieces the model can emit, keyed by text, and their costs."""

    def __init__(self, spec: ModelSpec):
        self.unknown_id = spec.unknown_id
        self.has_byte_fallback = bool(spec.byte_ids)
        self._costs = -np.array(spec.scores)
        self._costs[spec.unknown_id] = (
            self._costs[list(spec.ids.values())].max() + _UNKNOWN_PENALTY
        )
        self._order = MergeOrder(spec.ids, self._costs) if spec.is_bpe else None
        self.ids = self._order.reachable if self._order else spec.ids

    def new_weigher(self) -> WeightFunction:
        """Return a vectorized function that computes each piece's cost given the previous piece."""
        costs, merge_order = self._costs, self._order
        if merge_order is None:
            return lambda prev, pieces: costs[pieces]
        # Direct-mapped cache: each slot holds its latest pair, with validity in the lowest bit.
        cache = np.full(2**_PAIR_CACHE_BITS, -1, np.int64)

        def compute_costs(prev, pieces):
            pairs = prev * len(costs) + pieces
            slots = _hash_to_slots(pairs, _PAIR_CACHE_BITS)
            entries = cache[slots]
            if len(miss := np.flatnonzero(entries >> 1 != pairs)):
                entries[miss] = pairs[miss] << 1 | merge_order.stay_apart(
                    prev[miss], pieces[miss]
                )
                cache[slots[miss]] = entries[miss]
            return np.where(entries & 1, costs[pieces], np.inf)

        return compute_costs

    def new_single_weigher(self) -> Callable[[int, int], float]:
        """Return a scalar version of the cost function, avoiding array operation overhead."""

        @lru_cache(_SINGLE_PAIR_CACHE_SIZE)
        def compute_cost(prev, piece):
            is_allowed = self._order is None or self._order.one_stays_apart(prev, piece)
            return self._costs.item(piece) if is_allowed else math.inf

        return compute_cost
