"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model file is compiled into a cascade of two transducers. The normaliser prepares raw text for
segmentation. The lexicon maps a piece to its id at the piece's cost, or an out-of-vocabulary
character to its byte ids. Composing an input with the cascade gives a lattice, whose shortest path
in the tropical semiring is the encoding. No arc crosses a word boundary, so the path is computed
word by word, once per distinct word in a task.

The ids match those of the sentencepiece library for both unigram and BPE models.
"""

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from docketlens.llm.batches import (
    MEMO_SLICE_BYTES,
    ArrayFunction,
    StringCache,
    lengths_to_offsets,
    code_points,
    make_struct_array,
    make_text_udf,
)
from docketlens.llm.lattices import (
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

_ID_LIST_TYPE = pa.list_(pa.int32())


class Transducer:
    """A compiled model that maps Arrow arrays of texts to lists of token ids and back."""

    def __init__(self, spec: ModelSpec):
        self._model = PieceModel(spec)
        self._normalise = Normaliser(spec)
        self._split = PreTokenizer(spec)
        self._lexicon = PieceAutomaton(self._model)
        self._byte_ids = np.array(spec.byte_ids, np.int32)
        self._surfaces = pa.array(spec.surfaces, pa.binary())
        # Length in bytes of the normaliser's dummy prefix in each piece, when it starts a text.
        self._n_added = np.zeros(len(spec.surfaces), np.int8)
        self._n_added[
            [piece_id for piece, piece_id in spec.ids.items() if piece[0] == " "]
        ] = spec.adds_space

    def new_encoder(self) -> ArrayFunction:
        """Return a function that encodes texts as token ids, caching the result for each word."""
        id_cache = StringCache(
            partial(self._shortest_paths, self._model.new_weigher()), _ID_LIST_TYPE
        )

        def encode(texts):
            words = self._split(self._normalise(texts))
            ids = id_cache(words.items)
            return pa.ListArray.from_arrays(ids.offsets.take(words.bounds), ids.values)

        return encode

    def _shortest_paths(self, weight_fn: WeightFunction, words: pa.Array) -> pa.Array:
        """Return the ids on the shortest path through each word's composition with the lexicon."""
        # A word is an acceptor with a state before each character and a final state.
        codepoints, offsets = code_points(words)
        characters = np.insert(codepoints, offsets[1:], NO_CHARACTER)
        initial_states = offsets[:-1] + np.arange(len(words))
        n_states = np.diff(offsets) + 1
        states = np.arange(len(characters), dtype=np.int32)
        final_states = initial_states + n_states - 1
        depths = states - np.repeat(initial_states, n_states)
        lattice = self._lexicon.arcs(characters, states + 1)
        paths = find_shortest_paths(lattice, depths, self._model, weight_fn)

        is_on_path = np.zeros(len(states), bool)
        frontier = final_states
        while len(frontier := frontier[depths[frontier] > 0]) >= MIN_VECTORIZED_WORDS:
            is_on_path[frontier] = True
            frontier = paths.previous[frontier]
        for state in frontier:
            while depths[state]:
                is_on_path[state] = True
                state = paths.previous[state]
        ends = np.flatnonzero(is_on_path)
        pieces = paths.last_pieces[ends]
        starts = paths.previous[ends]
        ids = np.repeat(
            pieces.astype(np.int32), paths.n_ids[ends] - paths.n_ids[starts]
        )
        if self._model.has_byte_fallback:
            unknown_chars = characters[starts[pieces == self._model.unknown_id]]
            fallback_bytes = np.frombuffer(
                unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
            )
            ids[ids == self._model.unknown_id] = self._byte_ids[fallback_bytes]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(paths.n_ids[final_states]), ids
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text by inverting the cascade."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
        )
        empty_indices = np.flatnonzero(
            (pc.binary_length(self._surfaces).to_numpy() == 0)[ids]
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ids = np.delete(ids, empty_indices)
        offsets = offsets - empty_indices.searchsorted(offsets)
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids)), b""
        )
        prefix_lengths = self._n_added[np.append(ids, 0)[offsets[:-1]]]
        texts = (
            text[n:].decode(errors="replace")
            for text, n in zip(text_bytes.to_pylist(), prefix_lengths)
        )
        return pa.array(texts, pa.string())


@lru_cache(maxsize=4)
def compile_transducer(contents: bytes) -> Transducer:
    """Compile the contents of a model file into a transducer."""
    return Transducer(parse_model(contents))


def encode_documents(documents: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode each row's ``text`` without a shuffle, returning ``doc_id, ids, n_tokens, lossless``.

    ``lossless`` indicates whether the ids round-trip to the exact input text. It is false when
    normalisation loses information or the text contains U+2581, which represents a space.

    Null or empty text has no ids. Each input row yields one output row, even if its id is null or
    duplicated. Empty input yields no rows. Other columns are ignored. Texts are never truncated.
    Ties between shortest paths go to the one with the longest last piece.
    """
    transducer = compile_transducer(read_tokenizer_file(model_file, DEFAULT_MODEL_NAME))

    def make_encoder():
        encode = transducer.new_encoder()

        def encode_and_check(texts):
            ids = encode(texts)
            return make_struct_array(
                ids=ids,
                n_tokens=ids.value_lengths().cast(pa.int64()),
                lossless=pc.equal(transducer.decode(ids), texts),
            )

        return encode_and_check

    schema = "ids array<int>, n_tokens bigint, lossless boolean"
    encoded = make_text_udf(schema, make_encoder, MEMO_SLICE_BYTES)("text").alias(
        "encoded"
    )
    return documents.select("doc_id", encoded).select("doc_id", "encoded.*")


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id, text``.

    A null list decodes to an empty string. Control ids are skipped, null and out-of-range ids are
    treated as the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    transducer = compile_transducer(read_tokenizer_file(model_file, DEFAULT_MODEL_NAME))

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return transducer.decode(id_lists)

    return encoded.select("doc_id", decode("ids").alias("text"))
