"""Count SentencePiece tokens using dynamic programming on a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts
its distinct pre-tokens (words or parts of words) into a trie, computes each node's unigram forward
score once for all words sharing that prefix, and stores the token count at each terminal. Token id
lists are never built, and the counts match those of the sentencepiece library.
"""

from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from docketlens.llm.batches import (
    MEMO_SLICE_BYTES,
    ArrayFunction,
    StringCache,
    code_points,
    segment_sums,
    make_struct_array,
    make_text_udf,
)
from docketlens.llm.lattices import (
    CHARACTER_BITS,
    MIN_VECTORIZED_WORDS,
    NO_CHARACTER,
    PieceAutomaton,
    find_shortest_paths,
)
from docketlens.llm.normaliser import Normaliser
from docketlens.llm.piece_model import PieceModel, WeightFunction
from docketlens.llm.pre_tokens import PreTokenizer
from docketlens.llm.tokenizer_files import (
    DEFAULT_MODEL_NAME,
    ModelSpec,
    parse_model,
    read_tokenizer_file,
)


class Trie(NamedTuple):
    """Each node's parent, character and depth, and each word's terminal. Node 0 is the root."""

    parents: np.ndarray
    characters: np.ndarray
    depths: np.ndarray
    terminals: np.ndarray


def build_trie(words: pa.Array) -> Trie:
    """Build a trie in one vectorized pass per level, then finish the longest words individually."""
    codepoints, offsets = code_points(words)
    lengths = np.diff(offsets)
    word_nodes = np.zeros(len(words), np.int64)
    levels = [np.array([NO_CHARACTER])]
    n_nodes = 1
    active = np.arange(len(words))
    depth = 0
    while len(active := active[lengths[active] > depth]) >= MIN_VECTORIZED_WORDS:
        edges = (
            word_nodes[active] << CHARACTER_BITS | codepoints[offsets[active] + depth]
        )
        encoded_edges = pa.array(edges).dictionary_encode()
        word_nodes[active] = n_nodes + encoded_edges.indices.to_numpy()
        levels.append(encoded_edges.dictionary.to_numpy())
        n_nodes = n_nodes + len(levels[-1])
        depth = depth + 1
    depths = [np.repeat(np.arange(len(levels)), list(map(len, levels)))]
    suffix_nodes = {}
    for word_index in active:
        node = int(word_nodes[word_index])
        n_existing = len(suffix_nodes)
        for codepoint in codepoints[
            offsets[word_index] + depth : offsets[word_index + 1]
        ].tolist():
            node = suffix_nodes.setdefault(
                node << CHARACTER_BITS | codepoint, n_nodes + len(suffix_nodes)
            )
        word_nodes[word_index] = node
        depths.append(
            lengths[word_index] + 1 + np.arange(n_existing - len(suffix_nodes), 0)
        )
    edges = np.concatenate([*levels, np.fromiter(suffix_nodes, np.int64)])
    parents = (edges >> CHARACTER_BITS).astype(np.int32)
    return Trie(parents, edges & NO_CHARACTER, np.concatenate(depths), word_nodes)


class TokenCounter:
    """A compiled model that counts the pre-tokens and tokens in Arrow arrays of texts."""

    def __init__(self, spec: ModelSpec):
        self._model = PieceModel(spec)
        self._normalise = Normaliser(spec)
        self._split = PreTokenizer(spec)
        self._piece_endings = PieceAutomaton(self._model, backwards=True)

    def new_function(self) -> ArrayFunction:
        """Return a function that computes counts for texts, caching each pre-token's result."""
        count_cache = StringCache(
            partial(self._terminal_counts, self._model.new_weigher()), pa.int64()
        )

        def count_batch(texts):
            words = self._split(self._normalise(texts))
            n_tokens = segment_sums(count_cache(words.items).to_numpy(), words.bounds)
            return make_struct_array(
                n_pretokens=np.diff(words.bounds), n_tokens=n_tokens
            )

        return count_batch

    def _terminal_counts(self, weight_fn: WeightFunction, words: pa.Array) -> pa.Array:
        trie = build_trie(words)
        # Find the pieces that end at each node by traversing from it towards the root.
        reverse_arcs = self._piece_endings.arcs(trie.characters, trie.parents)
        arcs = reverse_arcs._replace(
            sources=reverse_arcs.targets, targets=reverse_arcs.sources
        )
        paths = find_shortest_paths(arcs, trie.depths, self._model, weight_fn)
        return pa.array(paths.n_ids[trie.terminals])


@lru_cache(maxsize=4)
def compile_counter(contents: bytes) -> TokenCounter:
    """Compile the contents of a model file into a token counter."""
    return TokenCounter(parse_model(contents))


def _token_counts_column(model_file: str | None) -> Column:
    counter = compile_counter(read_tokenizer_file(model_file, DEFAULT_MODEL_NAME))
    schema = "n_pretokens bigint, n_tokens bigint"
    return make_text_udf(schema, counter.new_function, MEMO_SLICE_BYTES)("text")


def count_tokens(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Return ``doc_id, n_pretokens, n_tokens`` for each row's full ``text``, without a shuffle.

    Null or empty text has counts of 0. Each input row yields one output row, even if its id is null
    or duplicated. Empty input yields no rows. Other columns are ignored. Ties between segmentations
    go to the one with the longest last piece.
    """
    with_counts = documents.select(
        "doc_id", _token_counts_column(model_file).alias("counts")
    )
    return with_counts.select("doc_id", "counts.*")


def token_totals(
    documents: DataFrame, *group_cols: str, model_file: str | None = None
) -> DataFrame:
    """Aggregate ``n_documents`` and ``n_tokens`` by ``group_cols``. Nulls form their own group."""
    n_tokens = coalesce(F.sum(_token_counts_column(model_file)["n_tokens"]), lit(0))
    return documents.groupBy(*group_cols).agg(
        count("*").alias("n_documents"), n_tokens.alias("n_tokens")
    )
