"""Tokenization lattices (DAGs whose arcs are subword pieces) and shortest-path search over them.

A lattice holds thousands of words at once, and each step is vectorized across all of them. Once
only a few long words remain, vectorization no longer pays off and a scalar loop is used instead.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from docketlens.llm.batches import lengths_to_offsets
from docketlens.llm.piece_model import VectorizedHashTable, PieceModel, WeightFunction

CHARACTER_BITS = 21
NO_CHARACTER = 2**CHARACTER_BITS - 1
MIN_VECTORIZED_WORDS = 12

# The lowest code points that UTF-8 encodes in one, two, three and four bytes.
_UTF8_LENGTH_THRESHOLDS = (0, 0x80, 0x800, 0x10000)


class Arcs(NamedTuple):
    """Arcs between states, each with its piece and the number of token ids it emits."""

    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray
    widths: np.ndarray


class Paths(NamedTuple):
    """The cost, token count, last piece and predecessor of the shortest path to each state."""

    costs: np.ndarray
    n_ids: np.ndarray
    last_pieces: np.ndarray
    previous: np.ndarray


class PieceAutomaton:
    """A deterministic automaton that accepts a model's pieces, read forwards or ``backwards``."""

    def __init__(self, model: PieceModel, backwards: bool = False):
        transitions, accepted = {}, {}
        for piece, piece_id in model.ids.items():
            state = 0
            for character in reversed(piece) if backwards else piece:
                key = state << CHARACTER_BITS | ord(character)
                state = transitions.setdefault(key, len(transitions) + 1)
            accepted[state] = piece_id
        self._model = model
        self._transitions = VectorizedHashTable(transitions)
        # The extra last entry is a sentinel for the dead state, -1.
        self._accepted = np.full(len(transitions) + 2, -1, np.int32)
        self._accepted[list(accepted)] = list(accepted.values())

    def arcs(self, characters: np.ndarray, successors: np.ndarray) -> Arcs:
        """Return an arc for every piece that matches starting at any state, shortest pieces first.

        State i consumes ``characters[i]`` and moves to ``successors[i]``. An out-of-vocabulary
        character gets an unknown-piece arc, which emits one id per byte if byte fallback is on.
        """
        sources = targets = np.flatnonzero(characters != NO_CHARACTER).astype(np.int32)
        states = np.zeros(len(sources), np.int64)
        arc_batches = []
        while len(sources) or not arc_batches:
            code_points = characters[targets]
            states = self._transitions.get(states << CHARACTER_BITS | code_points)
            targets, pieces = successors[targets], self._accepted[states]
            widths = np.ones(len(pieces), np.int8)
            if not arc_batches:
                unknown = np.flatnonzero(pieces < 0)
                pieces[unknown] = self._model.unknown_id
                if self._model.has_byte_fallback:
                    widths[unknown] = np.searchsorted(
                        _UTF8_LENGTH_THRESHOLDS, code_points[unknown], "right"
                    )
            matched, active = np.flatnonzero(pieces >= 0), np.flatnonzero(states >= 0)
            arc_batches.append(
                [column[matched] for column in (sources, targets, pieces, widths)]
            )
            sources, targets, states = sources[active], targets[active], states[active]
        return Arcs(*map(np.concatenate, zip(*arc_batches)))


def find_shortest_paths(
    arcs: Arcs, depths: np.ndarray, model: PieceModel, weight_fn: WeightFunction
) -> Paths:
    """Find shortest paths in the tropical semiring from the states at depth 0 to all others.

    Arcs always lead to a greater depth, so states are finalized in depth order. Keeping one path
    per state is enough: a cost depends on the previous piece only when the model has a merge order,
    which permits just one path anyway. Ties are broken in favour of the longest last piece.
    """
    target_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))[
        arcs.targets
    ]
    order = np.argsort(target_depths, kind="stable")
    arcs = Arcs(*(column[order] for column in arcs))
    paths = Paths(
        costs=np.where(depths == 0, 0.0, np.inf),
        n_ids=np.zeros(len(depths), np.int64),
        last_pieces=np.full(len(depths), model.unknown_id),
        previous=np.arange(len(depths)),
    )
    max_vectorized_depth = np.flatnonzero(
        np.bincount(depths) >= MIN_VECTORIZED_WORDS
    ).max(initial=0)
    offsets = lengths_to_offsets(
        np.bincount(target_depths)[: max_vectorized_depth + 1]
    ).tolist()
    for start, stop in pairwise(offsets):
        sources, targets, pieces, widths = (column[start:stop] for column in arcs)
        costs = paths.costs[sources] + weight_fn(paths.last_pieces[sources], pieces)
        np.minimum.at(paths.costs, targets, costs)
        best = np.flatnonzero(costs == paths.costs[targets])
        sources = sources[best]
        targets = targets[best]
        pieces = pieces[best]
        widths = widths[best]
        if not model.has_byte_fallback:
            # Consecutive unknown characters collapse into a single id.
            repeats_piece = (paths.last_pieces[sources] == pieces) & (
                depths[sources] > 0
            )
            widths = np.where(repeats_piece & (pieces == model.unknown_id), 0, widths)
        paths.n_ids[targets] = paths.n_ids[sources] + widths
        paths.last_pieces[targets], paths.previous[targets] = pieces, sources
    _relax_arcs_sequentially(
        Arcs(*(column[offsets[-1] :] for column in arcs)), depths, model, paths
    )
    return paths


def _relax_arcs_sequentially(
    arcs: Arcs, depths: np.ndarray, model: PieceModel, paths: Paths
) -> None:
    weight_fn = model.new_single_weigher()
    collapse_unknown = not model.has_byte_fallback
    costs, n_ids, last_pieces, previous = map(memoryview, paths)
    for source, target, piece, width in zip(*map(memoryview, arcs)):
        cost = costs[source] + weight_fn(previous_piece := last_pieces[source], piece)
        if cost <= costs[target]:
            if (
                collapse_unknown
                and previous_piece == piece == model.unknown_id
                and depths[source]
            ):
                width = 0
            costs[target], n_ids[target] = cost, n_ids[source] + width
            last_pieces[target], previous[target] = piece, source
