"""Load tokenizer files. Each file is read once, and tasks are sent the data they need."""

import os
from pathlib import Path
from typing import NamedTuple

from sentencepiece.sentencepiece_model_pb2 import (
    ModelProto,
    NormalizerSpec,
    TrainerSpec,
)

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"
DEFAULT_TOKENIZER_NAME = "word_bpe_49k.json"
SPACE_MARKER = "▁"

_PieceType = ModelProto.SentencePiece


class ModelSpec(NamedTuple):
    """A SentencePiece model as plain Python values, with U+2581 replaced by a space.

    ``ids`` maps normal pieces to their ids, and ``surfaces`` holds the decoded bytes of each id.
    ``byte_ids`` is empty without byte fallback. ``character_map`` is a serialized model containing
    only the normalization map, or empty if there is none.
    """

    is_bpe: bool
    ids: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    unknown_id: int
    byte_ids: list[int]
    character_map: bytes
    adds_space: bool
    collapses_spaces: bool


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in ``TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a tokenizer's file, or set TOKENIZER_DIR to find {default_name}."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


def _serialize_normalizer_model(compiled_map: bytes) -> bytes:
    normalizer_spec = NormalizerSpec(
        precompiled_charsmap=compiled_map,
        add_dummy_prefix=False,
        remove_extra_whitespaces=False,
        escape_whitespaces=False,
    )
    return (
        compiled_map and ModelProto(normalizer_spec=normalizer_spec).SerializeToString()
    )


def parse_model(contents: bytes) -> ModelSpec:
    """Parse a serialized SentencePiece model.

    Raises ``ValueError`` if the model cannot be applied word by word: it is neither unigram nor
    BPE, has user-defined or unused pieces, or has pieces that span word boundaries.
    """
    proto = ModelProto.FromString(contents)
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    ids_by_type = {piece_type: {} for piece_type in _PieceType.Type.values()}
    for piece_id, piece in enumerate(proto.pieces):
        ids_by_type[piece.type][piece.piece.replace(SPACE_MARKER, " ")] = piece_id
    ids, (unknown_id,) = (
        ids_by_type[_PieceType.NORMAL],
        ids_by_type[_PieceType.UNKNOWN].values(),
    )
    if trainer.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("Only unigram and BPE models are supported.")
    if ids_by_type[_PieceType.USER_DEFINED] or ids_by_type[_PieceType.UNUSED]:
        raise ValueError("Models with user-defined or unused pieces are not supported.")
    if any(" " in piece.lstrip(" ") for piece in ids):
        raise ValueError("No piece may reach from one word into the next.")
    if not {" ", *"".join(ids)} <= ids.keys():
        raise ValueError(
            "The space and each character of a piece must be pieces themselves."
        )

    byte_ids = [
        piece_id for _, piece_id in sorted(ids_by_type[_PieceType.BYTE].items())
    ]
    surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
    surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    surfaces[unknown_id] = trainer.unk_surface.encode()
    return ModelSpec(
        is_bpe=trainer.model_type == TrainerSpec.BPE,
        ids=ids,
        scores=[piece.score for piece in proto.pieces],
        surfaces=[surfaces.get(piece_id, b"") for piece_id in range(len(proto.pieces))],
        unknown_id=unknown_id,
        byte_ids=byte_ids,
        character_map=_serialize_normalizer_model(normalizer.precompiled_charsmap),
        adds_space=normalizer.add_dummy_prefix,
        collapses_spaces=normalizer.remove_extra_whitespaces,
    )
