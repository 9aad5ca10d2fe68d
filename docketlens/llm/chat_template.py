"""A lossless chat template: every turn and all text in the loss spans can be recovered exactly.

A turn is serialized as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Roles and texts are escaped by inserting a backslash after each ``<`` that is followed by zero or
more backslashes and a ``|``. This prevents control token injection and leaves other text unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substring,
    to_binary,
    transform,
    when,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_ESCAPED_ROLE_NEWLINE = "<|line_end|>"


def escape(text: Column | str) -> Column:
    """Escape text so that it is safe to embed in a turn. Null is treated as empty."""
    return regexp_replace(coalesce(text, lit("")), r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def format_conversations(
    turns_df: DataFrame,
    keys: Sequence[str],
    loss_role: str = "assistant",
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Format turns (``position``, ``role``, ``text``) into one conversation row per key.

    Within a conversation, positions must be unique and ``passthrough_cols`` must be constant.
    Returns the keys, passthrough columns, ``n_turns``, the ``formatted`` text and ``loss_spans``.
    Each span locates the text of a ``loss_role`` turn: ``start`` and ``end`` are zero-based,
    end-exclusive code point offsets, and ``byte_start`` and ``byte_end`` are the UTF-8 equivalents.
    Input that is already partitioned by any of the keys is not reshuffled.
    """
    role = replace(escape("role"), lit("\n"), lit(_ESCAPED_ROLE_NEWLINE))
    escaped_df = turns_df.select(
        *keys,
        *passthrough_cols,
        "position",
        concat(lit(TURN_START), role, lit("\n")).alias("_head"),
        escape("text").alias("_body"),
        (col("role") == loss_role).alias("_has_loss"),
    )
    turn = concat("_head", "_body", lit(TURN_END))
    cumulative_window = Window.partitionBy(*keys).orderBy("position")
    span_fields = []
    for prefix, length_func in (("", length), ("byte_", octet_length)):
        end = F.sum(length_func(turn)).over(cumulative_window) - len(TURN_END)
        span_fields += [
            (end - length_func("_body")).alias(f"{prefix}start"),
            end.alias(f"{prefix}end"),
        ]
    sorted_turns = sort_array(collect_list(struct("position", turn.alias("turn"))))
    return (
        escaped_df.withColumn("_span", when(col("_has_loss"), struct(*span_fields)))
        .groupBy(*keys)
        .agg(
            *(any_value(name).alias(name) for name in passthrough_cols),
            count("*").alias("n_turns"),
            array_join(sorted_turns["turn"], "").alias("formatted"),
            sort_array(collect_list("_span")).alias("loss_spans"),
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header, body = (split(turn, "\n", 2)[i] for i in range(2))
        role = replace(header, lit(_ESCAPED_ROLE_NEWLINE), lit("\n"))
        return struct(unescape(role).alias("role"), unescape(body).alias("text"))

    turn_regex = lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E")
    return transform(regexp_extract_all(formatted, turn_regex, 1), parse_turn)


def extract_loss_text(formatted: Column | str, loss_spans: Column | str) -> Column:
    """Extract and unescape the text of each loss span, then concatenate with no separator."""

    def extract_span(data: Column, span: Column) -> Column:
        start = span["byte_start"].cast("int")
        end = span["byte_end"].cast("int")
        return unescape(substring(data, start + 1, end - start).cast("string"))

    # Slicing a string rescans it from the start for every span, while binary allows random access.
    # Wrapping the bytes in a single-element array also ensures that they are copied only once.
    wrapped_bytes = array(to_binary(formatted, lit("utf-8")))
    texts = transform(
        wrapped_bytes,
        lambda data: transform(loss_spans, lambda s: extract_span(data, s)),
    )
    return array_join(flatten(texts), "")
