"""Select the top-ranked branches of reply trees and format each as a conversation.

A *messages* table has ``tree_id, message_id, parent_id, role, text, score``. A *branch* is a
root-to-leaf path, identified by its ``leaf_id``. Branches are enumerated and ranked without the
texts, which are then shuffled only once, unless their tree is too large for a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    isnan,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from docketlens.llm.chat_template import format_conversations
from docketlens.operators.frames import union_all
from docketlens.operators.joins import lookup_join, shuffle_join
from docketlens.operators.ordering import top_per_group
from docketlens.sources.workspace import materialize, materialize_with_metrics, release

LARGE_TREE_ROWS = 1_000

_MESSAGE_KEYS = ["tree_id", "message_id"]
_BRANCH_KEYS = ["tree_id", "leaf_id"]
_RANKING_COLUMNS = ["branch_rank", "score"]


def _get_distinct_tree_ids(df: DataFrame) -> DataFrame | None:
    """Return the distinct ``tree_id`` values, or None if the input is empty."""
    tree_ids, metrics = materialize_with_metrics(
        df.select("tree_id").distinct(), n_trees=count("*")
    )
    if metrics["n_trees"]:
        return tree_ids
    release(tree_ids)
    return None


def _split_by_trees(df: DataFrame, tree_ids: DataFrame) -> list[DataFrame]:
    """Split rows into those that match ``tree_ids`` and those that do not."""
    return [
        lookup_join(df, tree_ids, "tree_id", how) for how in ("left_semi", "left_anti")
    ]


def turns_to_reply_trees(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Convert flat turns to the messages and contents for ``select_top_conversations``.

    The input has ``conv_id, turn, role, text``. Each row with a ``conv_id`` becomes a reply to the
    previous row, with its integer ``turn`` as the message id. Conversations with a null or
    duplicate turn are renumbered: nulls sort last, and ties are broken by role and text.
    """
    turn = col("turn").cast("long").alias("message_id")
    contents = conversations.select(
        col("conv_id").alias("tree_id"), turn, "role", "text"
    )
    contents = contents.dropna(subset="tree_id")
    tree_window = Window.partitionBy("tree_id")

    is_invalid_id = isnull("message_id") | (col("count") > 1)
    trees_to_renumber = _get_distinct_tree_ids(
        contents.groupBy(_MESSAGE_KEYS).count().filter(is_invalid_id)
    )
    if trees_to_renumber is not None:
        unordered, ordered = _split_by_trees(contents, trees_to_renumber)
        order = [asc_nulls_last(name) for name in ("message_id", "role", "text")]
        row_number = F.row_number().over(tree_window.orderBy(*order)).cast("long")
        contents = ordered.unionByName(unordered.withColumn("message_id", row_number))

    parent = (
        lag("message_id").over(tree_window.orderBy("message_id")).alias("parent_id")
    )
    return (
        contents.select(
            *_MESSAGE_KEYS, parent, lit(None).cast("double").alias("score")
        ),
        contents,
    )


def enumerate_branches(edges: DataFrame) -> DataFrame:
    """Return ``tree_id, leaf_id, message_id`` and the ``height`` above the leaf for all branches.

    ``edges`` has one row per message with its ``parent_id``. This uses pointer jumping: each
    self-join extends the known paths, and the jumps themselves, by one jump, so depth d takes
    log2(d) joins. A dangling parent id is listed like a message, and branches that reach a cycle
    are dropped.
    """
    jumps = (
        edges.select(*_MESSAGE_KEYS, "parent_id")
        .dropna()
        .toDF(*_BRANCH_KEYS, "message_id")
    )
    leaves = shuffle_join(
        edges, jumps.select(_MESSAGE_KEYS).distinct(), _MESSAGE_KEYS, "left_anti"
    )
    leaf_columns = {"leaf_id": col("message_id"), "height": lit(0).cast("long")}
    # Jump rows are marked by a null height and may start from any message.
    is_jump = isnull("height")
    paths = [materialize(leaves.select(_MESSAGE_KEYS).withColumns(leaf_columns))]
    jumps = jumps.withColumn("height", lit(None).cast("long"))
    stride = 1
    n_jumps = None
    while True:
        ancestors = jumps.select(*_BRANCH_KEYS, "message_id").toDF(
            *_MESSAGE_KEYS, "above"
        )
        extended = lookup_join(
            union_all(*paths, jumps), ancestors, _MESSAGE_KEYS
        ).select(
            *_BRANCH_KEYS,
            col("above").alias("message_id"),
            (col("height") + stride).alias("height"),
        )
        extended, metrics = materialize_with_metrics(
            extended.hint("rebalance", *_BRANCH_KEYS), n=count_if(is_jump)
        )
        paths.append(extended.filter(~is_jump))
        jumps = extended.filter(is_jump)
        stride = 2 * stride
        # Doubling the stride removes at least one jump, unless all remaining ones lead to cycles.
        if metrics["n"] in (0, n_jumps):
            break
        n_jumps = metrics["n"]
    acyclic = lookup_join(
        union_all(*paths), jumps.select(_BRANCH_KEYS), _BRANCH_KEYS, "left_anti"
    )
    branches = materialize(acyclic)
    release(*paths)
    return branches


def _select_top_branch_steps(messages: DataFrame, per_tree: int) -> DataFrame:
    """Return one row per message of each top branch, with its ``position`` and branch ranking."""
    valid_messages = messages.select(*_MESSAGE_KEYS, "parent_id", "score").dropna(
        subset=_MESSAGE_KEYS
    )
    score = when(~isnan("score"), col("score").cast("double"))
    edges = materialize(
        valid_messages.groupBy(_MESSAGE_KEYS).agg(
            F.min("parent_id").alias("parent_id"), F.max(score).alias("score")
        )
    )
    steps = lookup_join(
        enumerate_branches(edges), edges.drop("parent_id"), _MESSAGE_KEYS
    )
    # Round so that floating-point summation order cannot break ties.
    branches = steps.groupBy(_BRANCH_KEYS).agg(
        F.round(avg("score"), 9).alias("score"),
        collect_list(struct("message_id", (-col("height")).alias("position"))).alias(
            "path"
        ),
    )
    order = [desc_nulls_last("score"), desc(array_size("path")), "leaf_id"]
    top_branches = top_per_group(branches, "tree_id", order, per_tree, "branch_rank")
    return top_branches.select(*_BRANCH_KEYS, *_RANKING_COLUMNS, inline("path"))


def _join_contents_by_tree(steps: DataFrame, contents: DataFrame) -> DataFrame:
    """Join steps to their ``content``, partitioned by tree so formatting does not shuffle text."""
    step = struct(steps.drop(*_MESSAGE_KEYS).columns).alias("step")
    # A join would shuffle on both keys, whereas groupBy can reuse the partitioning on tree_id.
    return (
        contents.unionByName(
            steps.select(*_MESSAGE_KEYS, step), allowMissingColumns=True
        )
        .repartition("tree_id")
        .groupBy(_MESSAGE_KEYS)
        .agg(F.min("content").alias("content"), collect_list("step").alias("steps"))
        .select("tree_id", "content", inline("steps"))
    )


def _join_contents_by_message(steps: DataFrame, contents: DataFrame) -> DataFrame:
    """Join steps to their ``content``, distributing each tree across all tasks."""
    deduplicated = contents.groupBy(_MESSAGE_KEYS).agg(
        F.min("content").alias("content")
    )
    return shuffle_join(steps, deduplicated, _MESSAGE_KEYS)


def select_top_conversations(
    messages: DataFrame,
    contents: DataFrame | None = None,
    per_tree: int = 1,
    loss_role: str = "assistant",
    large_tree_rows: int = LARGE_TREE_ROWS,
) -> DataFrame:
    """Return the top ``per_tree`` branches of each tree, formatted by ``format_conversations``.

    The output has ``tree_id, leaf_id, branch_rank, score, n_turns, formatted, loss_spans``. A
    branch's score is its mean message score, ignoring null and NaN; unscored branches rank last.
    Ties go to the longer branch, then the lower leaf id. Roles and texts may be passed separately
    in ``contents``, keyed by the same two ids. A branch must fit in one row, but trees can be any
    size: those over ``large_tree_rows`` rows are distributed across tasks, with the same result.

    A message with a null or missing parent is a root. Rows with a null tree or message id are
    dropped, as are messages whose ancestors form a cycle. Rows with duplicate ids are merged, using
    the minimum parent, role and text and the maximum score. A null role or text counts as empty,
    empty input yields no rows, and other columns are ignored.
    """

    def format_branches(turns: DataFrame) -> DataFrame:
        return format_conversations(
            turns.select("*", "content.*"), _BRANCH_KEYS, loss_role, _RANKING_COLUMNS
        )

    steps = _select_top_branch_steps(messages, per_tree)
    contents = (messages if contents is None else contents).select(
        *_MESSAGE_KEYS, struct("role", "text").alias("content")
    )
    contents = contents.dropna(subset=_MESSAGE_KEYS)
    tree_sizes = contents.groupBy("tree_id").count()
    large_tree_ids = _get_distinct_tree_ids(
        tree_sizes.filter(col("count") > large_tree_rows)
    )
    if large_tree_ids is None:
        return format_branches(_join_contents_by_tree(steps, contents))
    large_inputs, small_inputs = zip(
        _split_by_trees(steps, large_tree_ids),
        _split_by_trees(contents, large_tree_ids),
    )
    return union_all(
        format_branches(_join_contents_by_message(*large_inputs)),
        format_branches(_join_contents_by_tree(*small_inputs)),
    )
