"""Match a table of patterns against a table of texts without a cross join.

Each operator first generates candidate pairs by joining on a short substring that any match must
share (a blocking key), then applies the exact predicate to those candidates.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_union,
    arrow_udf,
    col,
    explode,
    flatten,
    floor,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    transform,
    when,
)

from docketlens.functions.patterns import (
    contains_pattern,
    has_wildcard,
    longest_literal,
    matches_pattern,
    search_regex,
)
from docketlens.functions.text import WHITESPACE_PATTERN, ascii_lower, tokenize
from docketlens.operators.joins import lookup_join, shuffle_join
from docketlens.operators.sizing import broadcast_if_small, materialize_and_check_size
from docketlens.sources.workspace import materialize

_ANCHOR_LENGTH = 5
# Bytes of memory the Aho-Corasick automaton uses per byte of search terms.
_AUTOMATON_EXPANSION_FACTOR = 16


def _extract_pattern_anchor(pattern: Column) -> Column:
    """Return a short, lowercased substring that every match of the pattern contains."""
    return ascii_lower(right(longest_literal(pattern), lit(_ANCHOR_LENGTH)))


def _extract_text_anchors(text: Column) -> Column:
    """Return the text's distinct lowercased substrings of length 0 to ``_ANCHOR_LENGTH``."""
    ngrams = regexp_extract_all(
        ascii_lower(text), lit(f"(?s)(?=(.{{0,{_ANCHOR_LENGTH}}}))"), 1
    )
    prefixes = transform(
        array_distinct(ngrams),
        lambda ngram: array(
            *(ngram.substr(1, n) for n in range(1, _ANCHOR_LENGTH + 1))
        ),
    )
    return array_distinct(flatten(prefixes))


def join_on_pattern(
    patterns: DataFrame, pattern_col: str, names: DataFrame, name_col: str
) -> DataFrame:
    """Join each row of ``patterns`` to every row of ``names`` whose name fully matches it."""
    pattern = col(pattern_col)
    pattern_key = when(
        has_wildcard(pattern), _extract_pattern_anchor(pattern)
    ).otherwise(ascii_lower(pattern))
    name_keys = array_union(
        _extract_text_anchors(col(name_col)), array(ascii_lower(name_col))
    )
    candidates = lookup_join(
        patterns.withColumn("_piece", pattern_key),
        names.withColumn("_piece", explode(name_keys)),
        "_piece",
    )
    return candidates.filter(matches_pattern(name_col, pattern)).drop("_piece")


def find_min_matching_ids(
    patterns: DataFrame, pattern_col: str, names: DataFrame, name_col: str, id_col: str
) -> DataFrame:
    """Return the minimum id of the matching names for each distinct pattern that has a match."""
    distinct_patterns = patterns.select(pattern_col).distinct()
    candidate_names = names.select(id_col, col(name_col).alias("_name"))
    matches = join_on_pattern(distinct_patterns, pattern_col, candidate_names, "_name")
    return materialize(matches.groupBy(pattern_col).agg(F.min(id_col).alias(id_col)))


def match_terms(
    cases: DataFrame, terms: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols`` and ``term`` for each case and each distinct term in its body.

    If the terms pass the size check, each body is scanned once for all of them, with no shuffle.
    Otherwise the terms are matched against the distinct tokens and joined back to the cases.
    """
    terms, fits_in_memory = materialize_and_check_size(
        terms.select("term").dropna().distinct(), _AUTOMATON_EXPANSION_FACTOR
    )
    if not fits_in_memory:
        return _match_by_tokens(cases, terms, keep_cols)
    return cases.select(
        *keep_cols, explode(_find_contained_terms(col("body"), terms)).alias("term")
    )


def _find_contained_terms(body: Column, terms: DataFrame) -> Column:
    """Return an array of the terms found in ``body``. ``terms`` must be small enough to collect."""
    term = col("term")
    needs_regex = has_wildcard(term) | (term == "")
    literal_terms = defaultdict(list)
    regex_terms = defaultdict(list)
    for term_text, literal, regex in terms.select(
        term, ascii_lower(longest_literal(term)), when(needs_regex, search_regex(term))
    ).collect():
        if regex:
            regex_terms[literal].append((term_text, re.compile(regex, re.ASCII)))
        else:
            literal_terms[literal].append(term_text)

    @arrow_udf("array<string>")
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for literal in {*literal_terms, *regex_terms} - {""}:
            automaton.add_word(literal, literal)
        automaton.make_automaton()

        def search_text(text):
            # Deduplicate with built-in iterators to avoid running Python code per occurrence.
            literals = set(
                map(itemgetter(1), automaton.iter(text) if len(automaton) else ())
            )
            candidates = chain.from_iterable(
                map(regex_terms.get, regex_terms.keys() & {"", *literals})
            )
            regex_matches = [
                term for term, pattern in candidates if pattern.search(text)
            ]
            return [
                *chain.from_iterable(
                    map(literal_terms.get, literal_terms.keys() & literals)
                ),
                *regex_matches,
            ]

        for bodies in batches:
            texts = (text.as_py() for text in pc.ascii_lower(bodies))
            matches = [[] if text is None else search_text(text) for text in texts]
            yield pa.array(matches, pa.list_(pa.string()))

    return find_terms(body)


def _match_by_tokens(
    cases: DataFrame, terms: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Match terms to cases through an inverted index of tokens.

    Every match contains the term's *core*, its longest literal without whitespace, within a single
    token. A term equal to its core needs no verification, so bodies are read only for other terms.
    """
    term, empty_core = col("term"), ""
    core = ascii_lower(longest_literal(regexp_replace(term, WHITESPACE_PATTERN, "%")))
    tokens = array_append(array_distinct(tokenize(ascii_lower("body"))), empty_core)
    postings = cases.select("case_id", explode(tokens).alias("token"))
    vocabulary = materialize(postings.select("token").distinct())

    equals_core = (core == ascii_lower(term)).alias("is_certain")
    term_cores = materialize(terms.select(term, core.alias("core"), equals_core))
    token = col("token")
    anchors = F.filter(
        _extract_text_anchors(token),
        lambda anchor: (anchor != empty_core) | (token == empty_core),
    )
    anchor_matches = lookup_join(
        vocabulary.withColumn("_piece", explode(anchors)),
        term_cores.withColumn("_piece", _extract_pattern_anchor(col("core"))),
        "_piece",
    )
    token_matches = materialize(
        anchor_matches.filter(token.contains(col("core"))).drop("_piece", "core")
    )
    candidates = materialize(
        lookup_join(postings, token_matches, "token").drop("token").distinct()
    )

    direct_matches = shuffle_join(cases, candidates.filter("is_certain"), "case_id")
    unverified = cases.join(
        broadcast_if_small(candidates.filter("NOT is_certain")), "case_id"
    )
    verified = unverified.filter(contains_pattern("body", term))
    return direct_matches.select(*keep_cols, "term").unionByName(
        verified.select(*keep_cols, "term")
    )


def fuzzy_join_names(
    texts: DataFrame, text_col: str, names: DataFrame, name_col: str, max_distance: int
) -> DataFrame:
    """Join texts to names within ``max_distance`` edits, ignoring ASCII case, and add ``distance``.

    Each name is split into ``max_distance + 1`` segments, so at least one segment appears unedited
    in a matching text at nearly the same position (Li et al., "Pass-Join", VLDB 2011). A pair is
    duplicated if several segments match.
    """
    n_segments = max_distance + 1

    def build_segment_keys(value, name_length, shift):
        start = floor(name_length * col("_part") / n_segments)
        end = floor(name_length * (col("_part") + 1) / n_segments)
        segment = value.substr(
            (start + shift + 1).cast("int"), (end - start).cast("int")
        )
        return {"_length": name_length, "_piece": when(start + shift >= 0, segment)}

    segment_indices = explode(sequence(lit(0), lit(max_distance)))
    offsets = explode(sequence(lit(-max_distance), lit(max_distance)))
    name_segments = names.withColumn("_part", segment_indices).withColumns(
        build_segment_keys(ascii_lower(name_col), length(name_col), lit(0))
    )
    text_segments = (
        texts.withColumn("_part", segment_indices)
        .withColumn("_growth", offsets)
        .withColumn("_shift", offsets)
        .withColumns(
            build_segment_keys(
                ascii_lower(text_col), length(text_col) + col("_growth"), col("_shift")
            )
        )
        .dropna(subset="_piece")
    )
    distance = levenshtein(ascii_lower(text_col), ascii_lower(name_col), max_distance)
    candidates = lookup_join(
        text_segments, name_segments, ["_length", "_part", "_piece"]
    )
    scored_pairs = candidates.select(
        *texts.columns, *names.columns, distance.alias("distance")
    )
    return scored_pairs.filter(col("distance") >= 0)
