"""Text search jobs that find cases, or occurrences within them, by literal or wildcard match."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    explode,
    isnotnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    right,
    when,
)

from docketlens.functions.patterns import contains_word
from docketlens.functions.text import (
    NON_WHITESPACE_PATTERN,
    ascii_lower,
    ascii_lower_str,
    split_words,
)
from docketlens.operators.filters import filter_contains, filter_like
from docketlens.operators.frequency import extract_neighbours, token_counts, word_array
from docketlens.operators.geography import (
    join_cases_geo,
    find_matching_cases,
    sort_by_state,
)
from docketlens.operators.joins import zero_fill
from docketlens.plans import shared_sql as sql
from docketlens.plans.inputs import (
    open_for_search,
    open_indexed,
    scan_partitioned_cases,
)
from docketlens.sources.tables import open_database, scan_table
from docketlens.sources.workspace import new_scratch_path


def cases_matching(
    spark: SparkSession, data_dir: str, word: str = "woman"
) -> DataFrame:
    """List the district court cases that contain a word, phrase or pattern, sorted by state."""
    return sort_by_state(
        find_matching_cases(open_for_search(spark, data_dir, word), word)
    )


CASES_MATCHING_SQL = f"""
SELECT case_id, state_abbr, state_name, case_name, case_abbr, court_name, citation
FROM {sql.GEOLOCATED_CASES} WHERE {sql.has("woman")} ORDER BY state_abbr, case_id
"""


def indexed_cases_matching(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    word: str = "wom_n%gender",
) -> DataFrame:
    """Return the same rows as ``cases_matching``, using an index to skip files that cannot match.

    The ``case_trigrams`` index is stored in ``out_dir``. Each run first indexes any new files, so
    the first run scans all case bodies, while later searches for a rare word read very few.
    """
    db, index = open_indexed(
        spark, data_dir, out_dir or new_scratch_path(spark, "index")
    )
    index.update()
    return sort_by_state(
        find_matching_cases(db._replace(cases=index.cases_for(word)), word)
    )


INDEXED_CASES_MATCHING_SQL = f"""
SELECT case_id, state_abbr, state_name, case_name, case_abbr, court_name, citation
FROM {sql.GEOLOCATED_CASES} WHERE {sql.matches_wildcard("body", "'%wom_n%gender%'")} ORDER BY state_abbr, case_id
"""


def preview_search_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute an upper bound on the cases matching each saved search term, using only the index.

    ``n_candidates`` counts the cases that contain every wildcard-free trigram of the term. A count
    of 0 guarantees no matches. For a term too short for the index, every case with a body is a
    candidate. The ``case_trigrams`` index is stored in ``out_dir``.
    """
    terms = scan_table(spark, data_dir, "search_terms")
    _, index = open_indexed(
        spark, data_dir, out_dir or new_scratch_path(spark, "index")
    )
    index.update()
    counts_by_file = index.count_candidates(terms)
    counts = counts_by_file.groupBy("term").agg(
        F.sum("n_candidates").alias("n_candidates")
    )
    return zero_fill(terms, counts, ["term"])


PREVIEW_SEARCH_TERMS_SQL = f"""
WITH bodies AS MATERIALIZED (SELECT {sql.fold("body")} AS body FROM cases WHERE body IS NOT NULL),
needs AS MATERIALIZED (
    SELECT *, [{sql.fold("term")}[i:i + 2] FOR i IN range(1, length(term) - 1)
               IF NOT regexp_matches(term[i:i + 2], '[%_]')] AS trigrams FROM search_terms)
SELECT term_id, term,
       (SELECT count(*) FROM bodies
        WHERE len([t FOR t IN trigrams IF NOT contains(body, t)]) = 0) AS n_candidates
FROM needs
"""


def cases_named_like(
    spark: SparkSession, data_dir: str, pattern: str = "union v_ %"
) -> DataFrame:
    """List the cases whose abbreviated name fully matches a wildcard pattern."""
    columns = ["case_id", "case_abbr", "decision_date", "court_id"]
    return filter_like(
        scan_table(spark, data_dir, "cases", columns), "case_abbr", pattern
    )


CASES_NAMED_LIKE_SQL = f"""
SELECT case_id, case_abbr, decision_date, court_id FROM cases
WHERE {sql.matches_wildcard("case_abbr", "'union v_ %'")}
"""


def boolean_search(
    spark: SparkSession,
    data_dir: str,
    all_of: Sequence[str] = ("discrimination", "employer"),
    any_of: Sequence[str] = ("woman", "women", "gender"),
    none_of: Sequence[str] = ("patent",),
) -> DataFrame:
    """List the cases from any court that pass the ``all_of``, ``any_of`` and ``none_of`` filters.

    ``found`` lists the ``any_of`` words that a case contains. An empty word list applies no filter.
    """
    states, courts, cases = open_database(spark, data_dir)
    any_of_matches = [
        when(contains_word("body", word), word) for word in dict.fromkeys(any_of)
    ]
    predicate = isnotnull("body")
    for word in all_of:
        predicate &= contains_word("body", word)
    if any_of_matches:
        predicate &= coalesce(*any_of_matches).isNotNull()
    for word in none_of:
        predicate &= ~contains_word("body", word)
    hits = cases.filter(predicate).select(
        *("case_id", "case_abbr", "decision_date", "court_id"),
        array_compact(array(*any_of_matches).cast("array<string>")).alias("found"),
    )
    geolocated = join_cases_geo(hits, courts, states, "left")
    return geolocated.select(
        "case_id", "case_abbr", "decision_date", "state_abbr", "found"
    )


BOOLEAN_SEARCH_SQL = f"""
SELECT case_id, case_abbr, decision_date, state_abbr,
       list_filter(['woman', 'women', 'gender'], lambda w: contains({sql.fold("body")}, w)) AS found
FROM cases LEFT JOIN courts USING (court_id) LEFT JOIN states USING (state_id)
WHERE {sql.has("discrimination")} AND {sql.has("employer")} AND NOT {sql.has("patent")}
AND len(found) > 0
"""


def proximity_search(
    spark: SparkSession,
    data_dir: str,
    first: str = "women",
    second: str = "employer",
    within: int = 10,
) -> DataFrame:
    """Find the cases in which two words occur at most ``within`` words apart, in either order.

    Returns the number of matching position pairs and the minimum distance for each case.
    """
    candidates = filter_contains(
        filter_contains(scan_partitioned_cases(spark, data_dir), first), second
    )
    return (
        extract_neighbours(
            candidates, split_words("body"), [ascii_lower_str(first)], within
        )
        .filter(col("neighbour") == ascii_lower_str(second))
        .groupBy("case_id")
        .agg(count("*").alias("n_pairs"), F.min("distance").alias("min_distance"))
    )


PROXIMITY_SEARCH_SQL = f"""
WITH places AS (
    SELECT case_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT case_id, {sql.WORDS} AS words FROM cases))
SELECT case_id, count(*) AS n_pairs, min(abs(a.place - b.place))::INTEGER AS min_distance
FROM places a JOIN places b USING (case_id)
WHERE a.word = 'women' AND b.word = 'employer' AND abs(a.place - b.place) <= 10 GROUP BY ALL
"""


def keyword_in_context(
    spark: SparkSession, data_dir: str, word: str = "gender", width: int = 40
) -> DataFrame:
    """Return each literal occurrence of a word with its position and its left and right context.

    Seeking to a character offset in UTF-8 requires a scan from the start of the string. To avoid
    repeated scans, each body is split once into segments that end with an occurrence. Positions
    and left context are then derived from the lengths and suffixes of the segments so far.
    """
    if not word:
        raise ValueError("keyword_in_context needs a word.")
    escaped_word = re.escape(word)
    suffix_length = width + len(word)
    segments = regexp_extract_all("body", lit(rf"(?is)\G.*?{escaped_word}"), 0)
    right_contexts = regexp_extract_all(
        "body", lit(rf"(?is){escaped_word}(?=(.{{0,{width}}}))"), 1
    )
    occurrences = arrays_zip(
        segments.alias("piece"), right_contexts.alias("right_text")
    )
    segment_rows = (
        scan_partitioned_cases(spark, data_dir)
        .filter(col("body").rlike(f"(?i){escaped_word}"))
        .select("case_id", posexplode(occurrences).alias("place", "found"))
        .select(
            "case_id",
            "place",
            length("found.piece").alias("length"),
            right("found.piece", lit(suffix_length)).alias("end"),
            "found.right_text",
        )
    )
    case_window = Window.partitionBy("case_id").orderBy("place")
    recent_suffixes = collect_list("end").over(
        case_window.rowsBetween(-math.ceil(width / len(word)), 0)
    )
    return segment_rows.withColumn(
        "text", right(array_join(recent_suffixes, ""), lit(suffix_length))
    ).select(
        "case_id",
        (F.sum("length").over(case_window) - len(word) + 1)
        .cast("int")
        .alias("char_pos"),
        left("text", length("text") - len(word)).alias("left_text"),
        right("text", lit(len(word))).alias("hit"),
        "right_text",
    )


KEYWORD_IN_CONTEXT_SQL = f"""
WITH gaps AS (
    SELECT case_id, length(unnest(parts)) AS gap, generate_subscripts(parts, 1) AS place
    FROM (SELECT case_id, string_split({sql.fold("body")}, 'gender')[:-2] AS parts FROM cases)),
hits AS (
    SELECT case_id,
           (sum(gap + 6) OVER (PARTITION BY case_id ORDER BY place) - 5)::INTEGER AS char_pos
    FROM gaps)
SELECT case_id, char_pos, right(left(body, char_pos - 1), 40) AS left_text,
       substr(body, char_pos, 6) AS hit, substr(body, char_pos + 6, 40) AS right_text
FROM hits JOIN cases USING (case_id)
"""


def matched_word_forms(
    spark: SparkSession,
    data_dir: str,
    words: Sequence[str] = ("has", "woman", "gender"),
) -> DataFrame:
    """List the tokens matched by each search word, with their occurrence and case counts.

    Searches match substrings (``has`` in ``purchased``), while frequencies count only exact tokens.
    """
    any_word_pattern = "|".join(map(re.escape, words))
    token_char = NON_WHITESPACE_PATTERN
    matching_token_pattern = (
        rf"(?i)(?<!{token_char})(?={token_char}*?(?:{any_word_pattern})){token_char}++"
    )
    tokens = regexp_extract_all("body", lit(matching_token_pattern), 0)
    return (
        token_counts(scan_partitioned_cases(spark, data_dir), tokens=tokens)
        .withColumn("word", explode(array_distinct(word_array(words))))
        .filter(contains(ascii_lower("token"), ascii_lower("word")))
        .select("word", "token", "n_hits", "n_cases")
        .withColumn("is_exact", col("token") == col("word"))
    )


MATCHED_WORD_FORMS_SQL = f"""
SELECT word, token, count(*) AS n_hits, count(DISTINCT case_id) AS n_cases, token = word AS is_exact
FROM (SELECT case_id, unnest({sql.TOKENS}) AS token FROM cases)
JOIN (SELECT unnest(['has', 'woman', 'gender']) AS word) ON contains({sql.fold("token")}, word)
GROUP BY word, token
"""
