"""Parse user-entered report commands into a table of requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    lit,
    posexplode_outer,
    when,
)

from docketlens.functions.text import tokenize

ALL_CASES = "all_cases"
CASES_MATCHING = "cases_matching"
MAP_MATCHING = "map_matching"
TIME_PLOT = "time_plot"

USAGE = {
    ALL_CASES: "all_cases",
    CASES_MATCHING: "cases_matching WORD",
    MAP_MATCHING: "map_matching WORD",
    TIME_PLOT: "time_plot WORD [WORD ...]",
}
_NO_REPORT_COMMANDS = ("help", "exit")


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into ``command`` and ``status``, with one row per ``word`` argument.

    The status is ``ok``, ``missing_word``, ``no_report`` or ``invalid``. The two search commands
    take one word and ``time_plot`` takes all of them; extra words are ignored. A line with no word
    arguments yields one row with ``word`` set to ``''`` and a null ``word_pos``.
    """
    command = col("command")
    n_args = array_size("tokens") - 1
    n_args_used = (
        when(command == TIME_PLOT, n_args)
        .when(command.isin(CASES_MATCHING, MAP_MATCHING), 1)
        .otherwise(0)
    )
    status = (
        when(command == ALL_CASES, "ok")
        .when(command.isin(*USAGE), when(n_args > 0, "ok").otherwise("missing_word"))
        .when(command.isin(*_NO_REPORT_COMMANDS), "no_report")
        .otherwise("invalid")
    )
    words = posexplode_outer(F.slice("tokens", 2, n_args_used)).alias(
        "word_pos", "word"
    )
    return (
        lines.withColumn("tokens", tokenize("line"))
        .withColumn("command", get("tokens", 0))
        .withColumn("status", status)
        .select(*lines.columns, "command", "status", words)
        .fillna("", "word")
    )


def get_requested_words(requests: DataFrame, *commands: str) -> DataFrame:
    """Return the distinct ``word`` values from valid requests for the given commands."""
    valid_requests = requests.filter(
        (col("status") == "ok") & col("command").isin(*commands)
    )
    return valid_requests.select("word").distinct()


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the malformed requests, each with a usage ``message``."""
    usage = lit(" | ".join([*USAGE.values(), *_NO_REPORT_COMMANDS]))
    for command, syntax in USAGE.items():
        usage = when(col("command") == command, syntax).otherwise(usage)
    rejected = requests.filter(col("status").isin("missing_word", "invalid"))
    message = concat(lit("Usage: "), usage).alias("message")
    return rejected.select("command_id", "line", "status", message)
