"""Split normalised text into *pre-tokens* that a SentencePiece model encodes independently.

The piece search takes one step per character of the longest pre-token. Splitting at every boundary
that no piece can span, not just at spaces, keeps pre-tokens short in scripts without spaces.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from docketlens.llm.batches import TextParts, split_at_boundaries, utf8_bytes
from docketlens.llm.tokenizer_files import ModelSpec

_BYTES = np.arange(256)


class PreTokenizer:
    """Split between two characters when no piece contains the byte pair at their boundary.

    Without byte fallback, a run of unknown characters maps to a single id, so text is split only
    before spaces.
    """

    def __init__(self, spec: ModelSpec):
        is_start_byte = _BYTES >> 6 != 0b10 if spec.byte_ids else _BYTES == ord(" ")
        self._is_border = np.tile(is_start_byte, (len(_BYTES), 1))
        for pair in {pair for piece in spec.ids for pair in pairwise(piece.encode())}:
            self._is_border[pair] = False

    def __call__(self, texts: pa.Array) -> TextParts:
        data, offsets = utf8_bytes(texts)
        return split_at_boundaries(data, offsets, self._is_border[data[:-1], data[1:]])
