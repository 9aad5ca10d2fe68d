"""SentencePiece text normalisation, implemented as a sequential transducer over UTF-8 bytes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceNormalizer

from docketlens.llm.batches import array_from_bytes, utf8_bytes
from docketlens.llm.tokenizer_files import SPACE_MARKER, ModelSpec

_STATES = _IN_WORD, _IN_GAP, _AT_START = range(3)
_INPUTS = _OTHER, _SPACE = range(2)


class Normaliser:
    """Maps characters, collapses spaces and adds a leading space, as configured by the model.

    The state depends only on the previous byte, so transitions are vectorized across all bytes. Any
    character map is precompiled in the model file and applied by the sentencepiece library.
    """

    def __init__(self, spec: ModelSpec):
        self._collapses = spec.collapses_spaces
        self._character_map = spec.character_map
        # Output tables by (state, input): whether to emit a space first, and the input byte.
        self._writes_space = np.zeros((len(_STATES), len(_INPUTS)), bool)
        self._writes_byte = np.ones_like(self._writes_space)
        self._writes_space[_AT_START] = spec.adds_space
        if self._collapses:
            self._writes_byte[:, _SPACE] = False
            self._writes_space[_IN_GAP, _OTHER] = True

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._character_map:
            mapper = SentencePieceNormalizer(model_proto=self._character_map)
            texts = pa.array(map(mapper.normalize, texts.to_pylist()), pa.string())
        if self._collapses:
            texts = pc.ascii_ltrim(texts, " ")

        data, offsets = utf8_bytes(texts)
        inputs = (data == ord(" ")).view(np.uint8)
        states = np.where(np.roll(inputs, 1), np.uint8(_IN_GAP), np.uint8(_IN_WORD))
        states[offsets[:-1][np.diff(offsets) > 0]] = _AT_START
        transitions = states * np.uint8(len(_INPUTS)) + inputs
        added = np.flatnonzero(self._writes_space.ravel()[transitions])
        dropped = np.flatnonzero(~self._writes_byte.ravel()[transitions])
        output = np.insert(
            np.delete(data, dropped), added - dropped.searchsorted(added), ord(" ")
        )
        offsets = offsets + added.searchsorted(offsets) - dropped.searchsorted(offsets)

        texts = pc.replace_substring(
            array_from_bytes(output, offsets, pa.string()), SPACE_MARKER, " "
        )
        return pc.ascii_rtrim(texts, " ") if self._collapses else texts
