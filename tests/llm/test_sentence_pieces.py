"""Compare token IDs, token counts and decoded text against the sentencepiece library."""

import random
import time
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from docketlens.llm import batches, jobs
from docketlens.llm.sentence_pieces import (
    compile_transducer,
    decode_documents,
    encode_documents,
)
from docketlens.llm.token_counts import (
    build_trie,
    compile_counter,
    count_tokens,
    token_totals,
)
from docketlens.llm.tokenizer_files import DEFAULT_MODEL_NAME, parse_model
from docketlens.operators.frames import create_literal_df
from tests.comparing import assert_rows, listed
from tests.llm import corpus

MODELS = ["bpe", "unigram", "normalising"]


@cache
def model(kind: str) -> bytes:
    """Serialize the public BPE model, or a unigram variant with coarse scores that often tie."""
    proto = ModelProto.FromString(
        Path(corpus.tokenizer_file(DEFAULT_MODEL_NAME)).read_bytes()
    )
    if kind != "bpe":
        proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
        for piece_id, piece in enumerate(proto.pieces):
            piece.score = -piece_id.bit_length()
    if kind == "normalising":
        normalizer_bytes = SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
        proto.normalizer_spec.CopyFrom(
            ModelProto.FromString(normalizer_bytes).normalizer_spec
        )
        for flag in (
            "add_dummy_prefix",
            "remove_extra_whitespaces",
            "escape_whitespaces",
        ):
            setattr(proto.normalizer_spec, flag, True)
        proto.trainer_spec.byte_fallback = False
        del proto.pieces[3:259]
    return proto.SerializeToString()


@cache
def library(kind: str = "bpe") -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model(kind))


def _assert_matches_sentencepiece(kind, texts):
    expected = library(kind).encode(texts)
    transducer = compile_transducer(model(kind))
    ids = transducer.new_encoder()(pa.array(texts))
    assert ids.to_pylist() == expected
    decoded = [library(kind).decode(token_ids) or "" for token_ids in expected]
    assert transducer.decode(ids).to_pylist() == decoded
    counts = compile_counter(model(kind)).new_function()(pa.array(texts))
    assert counts.field("n_tokens").to_pylist() == list(map(len, expected))


@pytest.mark.parametrize("kind", MODELS)
def test_tokenization_matches_sentencepiece_on_prose_code_and_repeats(kind):
    repeats = [char * n + "x" for char in " a=-\r" for n in range(1, 40)]
    code = Path(random.__file__).read_text().split("\n\n")
    extra_texts = [
        "▁",
        "a▁b ▁ c▁",
        "ab" * 1_500,
        corpus.generate_prose(random.Random(1), 300),
    ]
    _assert_matches_sentencepiece(
        kind, [*corpus.EDGE_CASE_TEXTS[1:], *repeats, *code, *extra_texts]
    )


@pytest.mark.parametrize("kind", MODELS)
@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aehnst é.\n▁🙃") | st.text(st.characters(categories="LNP")), min_size=1
    )
)
def test_tokenization_matches_sentencepiece_on_arbitrary_text(kind, texts):
    _assert_matches_sentencepiece(kind, texts)


def test_long_text_without_spaces_splits_into_short_pretokens():
    text = "日本語のテキスト。🙂12" * 20_000
    counts = compile_counter(model("bpe")).new_function()(pa.array([text]))
    assert counts.field("n_pretokens")[0].as_py() > len(text) / 2
    _assert_matches_sentencepiece("bpe", [text])


@pytest.mark.parametrize(("letters", "length"), [("-", 100_000), ("ACGT", 500_000)])
def test_long_unsplittable_text_is_tokenized_within_time_limit(letters, length):
    text = "".join(random.Random(2).choices(letters, k=length))
    _assert_matches_sentencepiece("bpe", ["warm", "up"])
    start_time = time.process_time()
    _assert_matches_sentencepiece("bpe", [text, text[:5_000], f"{text[:5_000]}x"])
    # Running array operations per character would cost about 170 microseconds per character.
    assert time.process_time() - start_time < length * 80e-6


def test_trie_has_one_node_per_distinct_prefix():
    trie = build_trie(pa.array(["tea", "ten", "te", "to", "é"]))
    assert len(trie.parents) == len({"", "t", "te", "tea", "ten", "to", "é"})
    assert (
        trie.parents[trie.terminals[0]]
        == trie.parents[trie.terminals[1]]
        == trie.terminals[2]
    )


def test_string_cache_computes_each_value_once_until_full(monkeypatch):
    cache_misses = []
    string_cache = batches.StringCache(
        lambda keys: cache_misses.extend(keys.to_pylist()) or keys, pa.string()
    )
    for strings in (["a", "b", "a"], ["c", "b"]):
        assert string_cache(pa.array(strings)).to_pylist() == strings
    monkeypatch.setattr(batches, "_MOST_MEMO_BYTES", 1)
    assert string_cache(pa.array(["b", "b"])).to_pylist() == ["b", "b"]
    assert cache_misses == ["a", "b", "c", "b"]


def test_edge_case_rows_are_encoded_counted_and_decoded(spark):
    rows = [*corpus.make_edge_case_rows(), (99, "a▁b")]
    documents_df = corpus.documents(spark, rows)
    expected_ids = [library().encode(text or "") for _, text in rows]
    encoded_df = encode_documents(documents_df)
    assert_rows(
        encoded_df,
        [
            (doc_id, ids, len(ids), doc_id != 99)
            for (doc_id, _), ids in zip(rows, expected_ids)
        ],
    )
    assert_rows(
        decode_documents(encoded_df),
        [(doc_id, (text or "").replace("▁", " ")) for doc_id, text in rows],
    )
    counts_df = count_tokens(documents_df).drop("n_pretokens")
    assert_rows(
        counts_df, [(doc_id, len(ids)) for (doc_id, _), ids in zip(rows, expected_ids)]
    )
    assert listed(token_totals(documents_df, "lang")) == [
        ("en", len(rows), sum(map(len, expected_ids)))
    ]


def test_decode_handles_null_special_and_invalid_ids(spark):
    hello_ids = library().encode("Hello")
    rows = [
        (1, None),
        (2, []),
        (3, [1, *hello_ids, 2]),
        (4, [None, -1, 10**6]),
        (5, [3 + 0xFF]),
    ]
    decoded_df = decode_documents(
        create_literal_df(spark, rows, "doc_id int, ids array<int>")
    )
    assert_rows(decoded_df, [(1, ""), (2, ""), (3, "Hello"), (4, " ⁇ " * 3), (5, "�")])


def test_empty_input_returns_no_rows(spark):
    empty_df = corpus.documents(spark, [])
    assert listed(count_tokens(empty_df)) == []
    assert listed(decode_documents(encode_documents(empty_df))) == []


def test_rejects_model_with_pieces_spanning_words():
    proto = ModelProto.FromString(model("bpe"))
    proto.pieces.add(piece="of▁the")
    with pytest.raises(ValueError, match="into the next"):
        parse_model(proto.SerializeToString())


def test_jobs_match_sentencepiece_on_sample_documents(spark, sample_tables):
    documents = listed(
        jobs.scan_documents(spark, sample_tables).select("doc_id", "text")
    )
    ids_by_doc = {doc_id: library().encode(text) for doc_id, text in documents}
    pieces_df = jobs.document_pieces(spark, sample_tables)
    assert_rows(
        pieces_df, [(doc_id, ids, len(ids), True) for doc_id, ids in ids_by_doc.items()]
    )
    counts_df = jobs.document_token_counts(spark, sample_tables).drop("n_pretokens")
    assert_rows(counts_df, [(doc_id, len(ids)) for doc_id, ids in ids_by_doc.items()])
