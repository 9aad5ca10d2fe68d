"""Encode texts as token ids using a ``tokenizers`` library file.

Ids are packed into one binary value per row as little-endian unsigned 32-bit integers. Spark moves
and slices that far faster than an array, and a training loop can view it as a zero-copy tensor.
"""

import os
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from tokenizers import Tokenizer

from docketlens.llm.batches import (
    MEMO_SLICE_BYTES,
    ArrayFunction,
    StringCache,
    TextParts,
    array_from_bytes,
    split_at_boundaries,
    make_text_udf,
    utf8_bytes,
)
from docketlens.llm.tokenizer_files import DEFAULT_TOKENIZER_NAME, read_tokenizer_file

ID_BYTES = 4

_ENCODE_BATCH_SIZE = 512
_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?")#*$%&'))
_VALIDATION_TEXT = (
    " It's a  test,\tnot U.S.A.: 12.5 (Ünï)...\n\n \ncafé, ok; x \u0301y \u00a0 end. "
)


def id_to_bytes(token_id: int) -> bytes:
    """Serialize a token id as a little-endian unsigned 32-bit integer."""
    return token_id.to_bytes(ID_BYTES, "little")


def _strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _pack_ids(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for row_ids in id_lists:
        ids += row_ids
        offsets.append(len(ids))
    return array_from_bytes(
        np.array(ids, "<u4"), ID_BYTES * np.array(offsets), pa.binary()
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    starts = range(0, len(texts), _ENCODE_BATCH_SIZE)
    batches = (
        encode(_strings(texts[start : start + _ENCODE_BATCH_SIZE])) for start in starts
    )
    return _pack_ids(encoding.ids for encodings in batches for encoding in encodings)


def _build_character_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each Latin letter and a leading space to its normalized, pre-tokenized form."""

    def preprocess(text):
        if tokenizer.normalizer is not None:
            text = tokenizer.normalizer.normalize_str(text)
        if tokenizer.pre_tokenizer is not None:
            text = "".join(
                part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
            )
        return text

    space = preprocess(" a").removesuffix(preprocess("a"))
    return str.maketrans(
        {" ": space} | {letter: preprocess(letter) for letter in _LATIN_LETTERS}
    )


def _encode_words(
    tokenizer: Tokenizer, spellings: dict[int, str], words: pa.Array
) -> pa.Array:
    """Encode words, passing Latin-only words directly to the model as a fast path."""
    is_latin = pc.match_substring_regex(words, f"^ ?[{_LATIN_LETTERS}]+$")
    normalized = (
        word.translate(spellings) for word in _strings(words.filter(is_latin))
    )
    tokenized = map(tokenizer.model.tokenize, normalized)
    latin_ids = _pack_ids([token.id for token in tokens] for tokens in tokenized)
    other_ids = _encode_texts(tokenizer, words.filter(pc.invert(is_latin)))
    indices = pc.rank(is_latin, tiebreaker="first").to_numpy() - 1
    return pa.concat_arrays([other_ids, latin_ids]).take(indices)


def _split_after_words(texts: pa.Array) -> TextParts:
    """Split between a visible character and a space, and between a letter and punctuation.

    Also split after a single newline that lies between a visible character and a letter.
    """
    data, offsets = utf8_bytes(texts)
    before, after = data[:-1], data[1:]
    follows_letter = (before | 0x20) - np.uint8(ord("a")) < 26
    # Two-byte sequences starting with 0xC3 are accented letters, except for two arithmetic signs.
    follows_letter[1:] |= (before[:-1] == 0xC3) & (before[1:] & 0xDF != 0x97)
    follows_visible = follows_letter | (before > ord(" ")) & (before <= ord("~"))
    is_boundary = (
        follows_visible & (after == ord(" ")) | follows_letter & _IS_PUNCTUATION[after]
    )
    newlines = 1 + np.flatnonzero(before[1:-1] == ord("\n"))
    is_boundary[newlines] = follows_visible[newlines - 1] & follows_letter[newlines + 1]
    return split_at_boundaries(data, offsets, is_boundary)


def _encode_by_words(ids_of: ArrayFunction, texts: pa.Array) -> pa.Array:
    words = _split_after_words(texts)
    ids, offsets = utf8_bytes(ids_of(words.items))
    return array_from_bytes(ids, offsets[words.bounds], pa.binary())


def new_encoder(description: bytes) -> ArrayFunction:
    """Build a function that encodes texts as token ids, given the contents of a tokenizer file.

    Most tokenizers encode words independently, so each distinct word is encoded once and cached.
    Falls back to encoding whole texts if the two methods disagree on the validation texts.
    """
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(description)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = partial(_encode_texts, tokenizer)
    word_cache = StringCache(
        partial(_encode_words, tokenizer, _build_character_map(tokenizer)), pa.binary()
    )
    word_encoder = partial(_encode_by_words, word_cache)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    samples = pa.array(
        [
            _VALIDATION_TEXT,
            *(f"a {word} b{word}." for word in [_LATIN_LETTERS, *added_tokens]),
        ]
    )
    return (
        word_encoder if word_encoder(samples) == text_encoder(samples) else text_encoder
    )


def token_ids(text: Column | str, tokenizer_file: str | None = None) -> Column:
    """Encode the full text as token ids without adding special tokens. Null text yields no ids."""
    tokenizer_json = read_tokenizer_file(tokenizer_file, DEFAULT_TOKENIZER_NAME)
    return make_text_udf(
        "binary", partial(new_encoder, tokenizer_json), MEMO_SLICE_BYTES
    )(text)
