"""Allow or block pages using URL host and path rules, entirely in Spark SQL.

Each URL is expanded into lookup *expressions*: its host suffixes combined with its path prefixes.
These are joined to the rules on a SHA-256 hash prefix, since the prefixes can be broadcast even
when the rules are far too large. Candidate matches are then verified against the full digest, and
the highest-precedence rule determines the verdict.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    expr,
    inline,
    left,
    length,
    lit,
    nvl,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from docketlens.functions.text import ascii_lower
from docketlens.operators.joins import lookup_join, shuffle_join
from docketlens.operators.sizing import materialize_and_check_size
from docketlens.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_CLEANUP_PATTERN = r"(?s)\A.*@|(?<!\.)\.*+(:[0-9]*+)?\z"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small collection of ``(verdict, host, path)`` rules."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed = rule_array.cast("array<struct<verdict string, host string, path string>>")
    return spark.range(1, numPartitions=1).select(inline(typed))


def _digest(host: str, path: str) -> Column:
    # "?" is a safe separator because it cannot appear in a URL's host or path.
    return unhex(sha2(concat_ws("?", host, path), 256))


def _digest_prefix(prefix_bytes: int) -> Column:
    return conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("long")


def _count_host_labels(host: str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _index_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by ``host`` and ``path``, adding a ``digest`` and ``blocks`` flag."""
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    grouped = valid_rules.groupBy(
        ascii_lower("host").alias("host"), nvl("path", lit("")).alias("path")
    )
    deduplicated = grouped.agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
    return materialize(deduplicated.withColumn("digest", _digest("host", "path")))


def _build_lookup_expressions(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``page, is_literal, digest`` for each host suffix and path prefix to look up.

    Only label counts and path lengths that occur in the rules are generated. The number of
    distinct values of each is bounded by the length of the longest rule.
    """
    rule_sizes = rules.agg(
        collect_set(_count_host_labels("host")), collect_set(length("path"))
    )
    label_counts, path_lengths = rule_sizes.first()

    def explode_up_to(sizes: list[int], max_size: Column) -> Column:
        return explode(
            F.filter(lit(sorted(sizes)).cast("array<int>"), lambda n: n <= max_size)
        )

    def make_variant(host: Column, path: Column, is_literal: bool) -> Column:
        return struct(
            host.alias("host"), path.alias("path"), lit(is_literal).alias("is_literal")
        )

    host, path = col("host"), col("path")
    canonical_host = regexp_replace(host, _HOST_CLEANUP_PATTERN, "")
    literal = make_variant(host, path, True)
    canonical = make_variant(
        canonical_host, when(path == "", "/").otherwise(path), False
    )
    is_canonical = (canonical_host == host) & (path != "")
    variants = when(is_canonical, array(literal)).otherwise(array(literal, canonical))
    return (
        pages.select("page", inline(variants))
        .withColumn("n_labels", explode_up_to(label_counts, _count_host_labels("host")))
        .withColumn("suffix", expr("substring_index(host, '.', -n_labels)"))
        .withColumn("length", explode_up_to(path_lengths, length(path)))
        .withColumn("prefix", left(path, col("length")))
        .select("page", "is_literal", _digest("suffix", "prefix").alias("digest"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Match each row's ``url`` against the rules and return ``page_id, host, path, rule, verdict``.

    The host runs from the first ``://`` to a ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there to a ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule has a ``verdict``, ``host`` and ``path``. It matches its host and all subdomains when its
    path is a prefix of the URL's path. Precedence goes to the longest rule, then the longest host,
    then block over allow. ``rule`` is the matched rule's host and path. If nothing matches,
    ``rule`` is null and, to prevent evasion, the URL is retried in canonical form: without
    userinfo, port or trailing dots, and with ``/`` for an empty path. If that also fails, the
    verdict is ``default``.

    Returns exactly one row per input row, including those with null or duplicate ids. Other columns
    are ignored, as are rules without a host or a known verdict. A null path is treated as empty.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("A hash prefix has 1 to 7 bytes.")
    rule_index = _index_rules(rules)
    hash_prefix = _digest_prefix(prefix_bytes).alias("short")
    prefixes, _ = materialize_and_check_size(rule_index.select(hash_prefix).distinct())
    parsed = pages.select(
        struct("page_id", "url").alias("page"),
        ascii_lower(regexp_extract("url", _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract("url", _HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).fillna("", ["host", "path"])

    expressions = _build_lookup_expressions(parsed, rule_index).select("*", hash_prefix)
    candidates = lookup_join(expressions, prefixes, "short", "left_semi")
    matches = lookup_join(candidates, rule_index, "digest")
    rule = concat("host", "path").alias("rule")
    precedence = struct("is_literal", length(rule), length("host"), "blocks", rule)
    # Materialize so the join does not share this shuffle, which lets Spark split skewed join keys.
    best_matches = materialize(
        matches.groupBy("page").agg(F.max(precedence).alias("winner"))
    )
    is_blocked = col("winner.blocks")
    return shuffle_join(parsed, best_matches, "page", "left").select(
        *("page.page_id", "host", "path"),
        when(col("winner.is_literal"), col("winner.rule")).alias("rule"),
        when(is_blocked, BLOCK)
        .when(~is_blocked, ALLOW)
        .otherwise(default)
        .alias("verdict"),
    )
