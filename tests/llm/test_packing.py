import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, create_map, lit
from tokenizers import Tokenizer, normalizers

from docketlens.llm import jobs, packing
from docketlens.llm.packing import SequenceLimits
from docketlens.llm.token_ids import new_encoder
from docketlens.llm.tokenizer_files import DEFAULT_TOKENIZER_NAME
from docketlens.operators.frames import create_literal_df
from tests.comparing import assert_rows, listed
from tests.llm import corpus


def _encode_token_ids(tokenizer, text, *extra_ids):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, *extra_ids], "<u4").tobytes()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(corpus.tokenizer_file(DEFAULT_TOKENIZER_NAME))


def _validate_and_group_sequences(pieces, limits):
    """Group pieces by sequence ID, asserting that offsets are contiguous and all limits hold."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for segments in sequences.values():
        *offsets, n_tokens = accumulate((piece.length for piece in segments), initial=0)
        assert [piece.offset for piece in segments] == offsets
        assert n_tokens <= limits.tokens and len(segments) <= limits.segments
        assert sum(piece.loss_tokens for piece in segments) <= limits.loss_tokens
    return sequences


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER_NAME, "byte_bpe_50k.json"])
@pytest.mark.parametrize("marks_the_start", [False, True])
def test_token_ids_match_full_text_tokenization(name, marks_the_start):
    tokenizer = Tokenizer.from_file(corpus.tokenizer_file(name))
    rng = random.Random(8)
    if marks_the_start:
        tokenizer.normalizer = normalizers.Prepend("#")
    fragments = [
        *"aZé×÷Σ1.,;#)!'    \n\t\u0301\u00a0\u3000",
        "'s",
        "<|endoftext|>",
        "the",
    ]
    texts = corpus.EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(fragments, k=30)) for _ in range(2_000)
    ]
    encoded = new_encoder(tokenizer.to_str().encode())(pa.array(texts))
    assert encoded.to_pylist() == [_encode_token_ids(tokenizer, text) for text in texts]


def test_packing_heuristic_matches_greedy_reference():
    rng = np.random.default_rng(9)
    capacity = np.array([1_000, 6, 400])
    lengths = rng.integers(1, 700, 300)
    demands = np.column_stack(
        [lengths, np.ones(300, int), rng.integers(0, lengths) % 400]
    )
    weights = (demands / capacity).mean(axis=0)
    unplaced = list(range(300))
    expected = {}
    for sequence in range(300):
        free_capacity = capacity
        while candidates := [
            n for n in unplaced if (demands[n] <= free_capacity).all()
        ]:
            best = max(
                candidates,
                key=lambda n: (
                    weights * demands[n] * free_capacity / capacity**2
                ).sum(),
            )
            expected[best], free_capacity = (
                sequence,
                1_000 - free_capacity[0],
            ), free_capacity - demands[best]
            unplaced.remove(best)
    placements = packing.pack_sequences(demands, capacity)
    assert {
        piece: (sequence, offset) for piece, *_, sequence, offset in placements
    } == expected


def test_long_prompts_are_paired_with_long_answers():
    demands = np.array([[50, 1, 45]] * 10 + [[50, 1, 5]] * 10)
    placements = sorted(
        packing.pack_sequences(demands, np.array([100, 4, 50])).tolist()
    )
    sequences = [sequence for *_, sequence, _ in placements]
    assert sorted(sequences[:10]) == sorted(sequences[10:]) == list(range(10))


@pytest.mark.parametrize(
    "shortest_and_longest", [(1_050, 1_250), (10, 30), (2, 3), (2_000, 2_048)]
)
def test_splitting_keeps_padding_low_across_length_distributions(shortest_and_longest):
    n_pieces = 600_000 // sum(shortest_and_longest)
    lengths = np.random.default_rng(26).integers(
        *shortest_and_longest, n_pieces, endpoint=True
    )
    demands = np.column_stack([lengths, np.ones(n_pieces, int), lengths])
    placements = packing.pack_sequences(
        demands, np.array(jobs.DOCUMENT_LIMITS), may_cut=True
    )
    packed_tokens = [0] * n_pieces
    for piece, start, length, *_ in placements.tolist():
        assert start == packed_tokens[piece] and length > 0
        packed_tokens[piece] += length
    seq_lengths = np.bincount(placements[:, 4], placements[:, 2])
    assert (
        packed_tokens == lengths.tolist()
        and 0.99 * 2048 < seq_lengths.mean() <= seq_lengths.max() <= 2048
    )


@pytest.mark.parametrize("may_cut", [False, True])
def test_instruction_packing_respects_token_segment_and_loss_limits(
    spark, tokenizer, may_cut
):
    rng = random.Random(10)
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=60)
    # Synthetic prompts and answers.
    rows = [
        (n, *(" ".join(corpus.words(rng, rng.choice([0, 2, 9, 25, 80]))) for _ in "pa"))
        for n in range(200)
    ]
    df = create_literal_df(spark, rows, "doc_id bigint, question string, text string")
    pieces_df = packing.split_examples(
        packing.tokenize_examples(df, 1, prompt="question"), limits
    )
    placements_df = packing.place_pieces(pieces_df, limits, 100, may_cut)
    _validate_and_group_sequences(placements_df.collect(), limits)
    repartitioned_df = (pieces_df if may_cut else placements_df).repartition(5)
    assert_rows(
        packing.place_pieces(repartitioned_df, limits, 100, may_cut),
        listed(placements_df),
    )

    parts_by_doc = defaultdict(dict)
    for _, ids, n_tokens, segments in listed(
        packing.build_sequences(placements_df, 7, limits)
    ):
        assert ids[4 * n_tokens :] == b"\7\0\0\0" * (limits.tokens - n_tokens)
        for offset, length, n_loss, doc_id, start in segments:
            end = 4 * (offset + length)
            parts_by_doc[doc_id][start] = (
                ids[4 * offset : end - 4 * n_loss],
                ids[end - 4 * n_loss : end],
            )
    for doc_id, question, answer in rows:
        reconstructed = map(
            b"".join, zip(*(part for _, part in sorted(parts_by_doc[doc_id].items())))
        )
        assert list(reconstructed) == [
            _encode_token_ids(tokenizer, question),
            _encode_token_ids(tokenizer, answer, 1),
        ]


def test_edge_case_tokens_are_packed_exactly_once(spark, tokenizer):
    rows = corpus.make_edge_case_rows()
    examples_df = packing.tokenize_examples(corpus.documents(spark, rows), 1)
    tagged_df = packing.split_examples(examples_df).withColumn(
        "tags", create_map("start", "length")
    )
    placements_df = packing.place_pieces(corpus.with_conflicting_columns(tagged_df))
    assert all(
        piece.tags == {piece.start: piece.length} for piece in placements_df.collect()
    )
    _validate_and_group_sequences(placements_df.collect(), SequenceLimits())
    encoded = [(doc_id, _encode_token_ids(tokenizer, text, 1)) for doc_id, text in rows]
    expected = [
        (n, offset // 4, ids[offset : offset + 8192])
        for n, ids in encoded
        for offset in range(0, len(ids), 8192)
    ]
    assert_rows(placements_df.select("doc_id", "start", "ids"), expected)


def test_identical_pieces_are_balanced_across_shards_regardless_of_partitioning(
    any_spark,
):
    doc_ids = [None] * 1_000 + list(range(2_000))
    n_shards = 30
    schema = "doc_id bigint, ids binary, prompt_tokens bigint"
    examples_df = create_literal_df(
        any_spark, [(doc_id, bytes(400), 0) for doc_id in doc_ids], schema
    )
    pieces = packing.place_pieces(
        packing.split_examples(examples_df), shard_pieces=100
    ).collect()
    repartitioned_df = packing.split_examples(examples_df).repartition(7)
    assert_rows(
        packing.place_pieces(repartitioned_df, shard_pieces=100), map(tuple, pieces)
    )
    _validate_and_group_sequences(pieces, SequenceLimits())
    assert Counter(piece.doc_id for piece in pieces) == Counter(doc_ids)
    assert max(Counter(piece.sequence_id % n_shards for piece in pieces).values()) < 200


def test_small_pieces_do_not_create_underfilled_shards(spark):
    ids = lit(bytes(12)).alias("ids")
    examples_df = spark.range(40_000).select(col("id").alias("doc_id"), ids, lit(0))
    pieces_df = packing.split_examples(
        examples_df.toDF("doc_id", "ids", "prompt_tokens")
    )
    placements_df = packing.place_pieces(pieces_df, jobs.DOCUMENT_LIMITS, may_cut=True)
    assert (
        placements_df.select("sequence_id").distinct().count() == 3 * 40_000 // 2048 + 1
    )


def test_empty_input_returns_no_rows(spark):
    pieces_df = packing.split_examples(
        packing.tokenize_examples(corpus.documents(spark, []), 1)
    )
    assert listed(packing.build_sequences(packing.place_pieces(pieces_df), 0)) == []


def test_sample_documents_are_packed_with_low_padding(spark, sample_tables, tokenizer):
    texts = listed(jobs.scan_documents(spark, sample_tables).select("doc_id", "text"))
    ids = {doc_id: _encode_token_ids(tokenizer, text, 1) for doc_id, text in texts}
    pieces = jobs.packing_plan(spark, sample_tables).collect()
    for doc_id, start, length, checksum, doc_tokens, *_ in pieces:
        assert checksum == zlib.crc32(ids[doc_id][4 * start : 4 * (start + length)])
        assert doc_tokens == len(ids[doc_id]) // 4
    n_tokens = sum(map(len, ids.values())) // 4
    assert sum(piece.length for piece in pieces) == n_tokens
    assert n_tokens > 0.995 * 2048 * len(
        _validate_and_group_sequences(pieces, jobs.DOCUMENT_LIMITS)
    )
