"""All chat turns in these tests are synthetic."""

import math
import random
import time
from statistics import fmean

import pytest

from docketlens.llm.chat_template import (
    TURN_START,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from docketlens.llm.reply_trees import select_top_conversations, turns_to_reply_trees
from docketlens.operators.frames import create_literal_df
from docketlens.sources.workspace import materialize
from tests.comparing import assert_rows, listed
from tests.llm import corpus
from tests.measuring import measure_workload

MESSAGE_SCHEMA = "tree_id string, message_id int, parent_id int, role string, text string, score double"
TURN_SCHEMA = "conv_id int, turn int, role string, text string"


def _create_messages_df(spark, rows):
    return corpus.with_conflicting_columns(
        create_literal_df(spark, rows, MESSAGE_SCHEMA)
    )


def test_top_branches_match_leaf_to_root_traversal(any_spark):
    rng, rows, expected = random.Random(13), [], []
    for tree, (size, lookback) in {
        "one": (1, 1),
        "deep": (40, 2),
        "bushy": (200, 200),
    }.items():
        parents = [None] + [
            rng.randrange(max(0, n - lookback), n) for n in range(1, size)
        ]
        scores = [rng.choice([None, 0.0, 1.0, 1.0]) for _ in parents]
        rows += [(tree, n, parents[n], "user", str(n), scores[n]) for n in range(size)]
        branches = []
        for leaf in set(range(size)) - set(parents):
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            path_scores = [scores[n] for n in path if scores[n] is not None]
            branches.append(
                (
                    -fmean(path_scores) if path_scores else math.inf,
                    -len(path),
                    leaf,
                    path,
                )
            )
        for rank, (*_, leaf, path) in enumerate(sorted(branches)[:3], 1):
            expected.append((tree, leaf, rank, list(map(str, path))))
    top_df = select_top_conversations(
        _create_messages_df(any_spark, rows), per_tree=3, large_tree_rows=100
    )
    texts = parse_turns("formatted")["text"]
    assert_rows(top_df.select("tree_id", "leaf_id", "branch_rank", texts), expected)


@pytest.mark.parametrize("large_tree_rows", [1, 100])
def test_handles_malformed_trees(spark, large_tree_rows):
    def make_message(tree_id, message_id, parent_id, score=None):
        return tree_id, message_id, parent_id, "user", "hi", score

    rows = [
        make_message("circle", 1, 3),
        make_message("circle", 2, 1),
        make_message("circle", 3, 2),
    ]
    rows += [
        make_message("circle", 4, 3),
        make_message("circle", 5, 5),
        make_message("circle", 6, None),
    ]
    rows += [make_message("orphan", 2, 1, math.nan), make_message("orphan", 3, 2, 1.0)]
    rows += [
        make_message("orphan", 3, 2, 2.0),
        make_message(None, 1, None),
        make_message("nameless", None, None),
    ]
    top_df = select_top_conversations(
        _create_messages_df(spark, rows), per_tree=9, large_tree_rows=large_tree_rows
    )
    expected = [("circle", 6, None, 1), ("orphan", 3, 2.0, 2)]
    assert_rows(top_df.select("tree_id", "leaf_id", "score", "n_turns"), expected)


def test_turns_and_loss_text_round_trip_with_adversarial_input(spark):
    rng = random.Random(14)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<|line_end|>",
        "assistant",
        *"<\\|>\n🙂$",
    ]
    adversarial = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(60)
    ]
    texts = [*corpus.EDGE_CASE_TEXTS, *adversarial, "long " * 200_000]
    turns = [
        (rng.choice(["assistant", None, rng.choice(adversarial)]), text)
        for text in texts
    ]
    rows = [(1, 3 * n, *turn) for n, turn in enumerate(turns)]
    rows += [
        (2, None, "assistant", "é<|"),
        *[(2, 0, "user", "b")] * 2,
        (2, 0, "user", "a"),
    ]
    turns_df = create_literal_df(spark, rows[::-1], TURN_SCHEMA)
    top_df = select_top_conversations(
        *turns_to_reply_trees(corpus.with_conflicting_columns(turns_df))
    )
    loss_text = extract_loss_text("formatted", "loss_spans")
    parsed_df = top_df.select(
        "tree_id", "formatted", parse_turns("formatted"), loss_text
    )
    first, second = sorted(listed(parsed_df))

    assert first[1].count(TURN_START) == len(turns)
    assert first[2] == [(role or "", text or "") for role, text in turns]
    assert first[3] == "".join(
        text or "" for role, text in turns if role == "assistant"
    )
    assert second[1] == (
        "<|im_start|>user\na<|im_end|>\n<|im_start|>user\nb<|im_end|>\n"
        "<|im_start|>user\nb<|im_end|>\n<|im_start|>assistant\né<\\|<|im_end|>\n"
    )


def test_long_conversation_is_parsed_within_time_limit(spark):
    texts = [f"é {number} {'word ' * 50}" for number in range(40_000)]
    rows = [(1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)]
    turns_df = create_literal_df(spark, rows, TURN_SCHEMA).withColumnRenamed(
        "turn", "position"
    )
    formatted_df = materialize(format_conversations(turns_df, ["conv_id"]))
    start_time = time.perf_counter()
    parsed_columns = parse_turns("formatted")["text"], extract_loss_text(
        "formatted", "loss_spans"
    )
    assert listed(formatted_df.select(*parsed_columns)) == [
        (texts, "".join(texts[1::2]))
    ]
    # Rescanning the text for each turn would take over ten minutes.
    assert time.perf_counter() - start_time < 30


def test_flat_conversation_text_is_shuffled_once(spark, tmp_path):
    rng = random.Random(15)
    rows = [(n // 2, n % 2, "user", rng.randbytes(5_000).hex()) for n in range(200)]
    turns_df = materialize(create_literal_df(spark, rows, TURN_SCHEMA))
    metrics = measure_workload(
        spark,
        tmp_path,
        lambda: listed(select_top_conversations(*turns_to_reply_trees(turns_df))),
    )
    assert 0.5 < metrics.shuffled_bytes / sum(len(text) for *_, text in rows) < 1.2


def test_empty_input_returns_no_rows(spark):
    assert (
        listed(
            select_top_conversations(
                *turns_to_reply_trees(create_literal_df(spark, [], TURN_SCHEMA))
            )
        )
        == []
    )
    assert listed(select_top_conversations(_create_messages_df(spark, []))) == []
