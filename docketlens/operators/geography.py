"""Case aggregations by court, circuit and state.

A case is *geolocated* if its ``court_id`` joins to a court whose ``state_id`` joins to a state.
State-level reports count only geolocated cases and combine states that share an abbreviation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, explode, lit, sequence

from docketlens.functions.dates import decision_month, month_to_index
from docketlens.functions.numbers import safe_divide
from docketlens.functions.patterns import contains_pattern, contains_word
from docketlens.operators.filters import filter_contains, filter_resolved
from docketlens.operators.joins import lookup_join, cross_join_axis, zero_fill
from docketlens.operators.matching import match_terms
from docketlens.operators.sizing import spread
from docketlens.sources.tables import Database
from docketlens.sources.workspace import materialize_with_metrics


def join_courts_states(
    courts: DataFrame, states: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows containing court columns to their state on ``state_id``."""
    return lookup_join(courts, states, "state_id", how)


def join_cases_geo(
    cases: DataFrame, courts: DataFrame, states: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join cases to their court and state; ``inner`` keeps geolocated cases, ``left`` keeps all."""
    return join_courts_states(lookup_join(cases, courts, "court_id", how), states, how)


def get_geolocated_cases(db: Database, *columns: Column | str) -> DataFrame:
    """Return each geolocated case's id, the given case columns, and its court and state."""
    cases = filter_resolved(db.cases).select("case_id", "court_id", *columns)
    return join_cases_geo(cases, db.courts, db.states)


def is_match(word: str) -> Column:
    """Return an ``is_match`` column indicating whether the case body contains the literal word."""
    return contains_word("body", word).alias("is_match")


def count_matches(cases: DataFrame, *group_cols: str) -> DataFrame:
    """Count all cases (``n_cases``) and those with ``is_match`` set (``n_matching``) per group."""
    return cases.groupBy(*group_cols).agg(
        count("*").alias("n_cases"), count_if("is_match").alias("n_matching")
    )


def count_cases(db: Database) -> DataFrame:
    """Return a single row with the number of geolocated cases as ``n_cases``."""
    return get_geolocated_cases(db).agg(count("*").alias("n_cases"))


def count_by_court(cases: DataFrame) -> DataFrame:
    """Return ``n_cases`` for each ``court_id`` that has cases."""
    return filter_resolved(cases).groupBy("court_id").agg(count("*").alias("n_cases"))


def count_by_state(db: Database) -> DataFrame:
    """Return ``state_name`` and ``n_cases`` for each ``state_abbr`` that has cases."""
    court_counts = join_cases_geo(count_by_court(db.cases), db.courts, db.states)
    return court_counts.groupBy("state_abbr").agg(
        F.min("state_name").alias("state_name"), F.sum("n_cases").alias("n_cases")
    )


def count_matching_by_state(db: Database, word: str) -> DataFrame:
    """Return ``n_matching`` for each ``state_abbr`` that has a case containing the word."""
    return (
        find_matching_cases(db, word)
        .groupBy("state_abbr")
        .agg(count("*").alias("n_matching"))
    )


def zero_fill_matches(totals: DataFrame, matches: DataFrame) -> DataFrame:
    """Left join ``totals`` to ``matches`` by state, filling missing counts with 0."""
    return zero_fill(totals, matches, ["state_abbr"])


def over_all_states(aggregate: Column) -> Column:
    """Apply an aggregate over an unpartitioned window, for reports with one row per state."""
    return aggregate.over(Window.partitionBy())


def share_of_total(counts: DataFrame) -> DataFrame:
    """Add each row's ``share`` of total ``n_cases``. Intended for one row per state or court."""
    return counts.withColumn(
        "share", safe_divide("n_cases", over_all_states(F.sum("n_cases")))
    )


def sort_by_state(geolocated_cases: DataFrame) -> DataFrame:
    """Sort cases by ``state_abbr``, then ``case_id``.

    A global sort reads its input twice, first to sample range boundaries. Rebalancing beforehand
    lets both passes read the shuffle output instead of rescanning case text. Including the id in
    the sort key splits a large state across tasks.
    """
    return geolocated_cases.hint("rebalance", "case_id").orderBy(
        "state_abbr", "case_id"
    )


def cases_by_state(db: Database) -> DataFrame:
    """Return ``state_abbr, state_name, n_cases, share`` without reading case text."""
    return share_of_total(count_by_state(db))


def match_rate_by_state(db: Database, word: str) -> DataFrame:
    """Return ``state_abbr, match_rate``: the fraction of each state's cases containing the word."""
    match_flag = contains_pattern("body", word).alias("is_match")
    counts = count_matches(get_geolocated_cases(db, match_flag), "state_abbr")
    return counts.select(
        "state_abbr", safe_divide("n_matching", "n_cases").alias("match_rate")
    )


def find_matching_cases(db: Database, word: str) -> DataFrame:
    """Return geolocated cases containing the word, unordered, with their names, court and state."""
    filtered_db = db._replace(cases=filter_contains(db.cases, word))
    return get_geolocated_cases(filtered_db, "case_name", "case_abbr").select(
        "case_id",
        "state_abbr",
        "state_name",
        "case_name",
        "case_abbr",
        "court_name",
        "citation",
    )


def find_geolocated_term_matches(
    db: Database, terms: DataFrame, *columns: str
) -> DataFrame:
    """Like ``get_geolocated_cases``, but return one row per distinct ``term`` found in a case."""
    cases = filter_resolved(spread(db.cases, "case_id"))
    matches = match_terms(cases, terms, ["case_id", "court_id", *columns])
    return join_cases_geo(matches, db.courts, db.states)


def term_rates_by_state(
    terms: DataFrame, matches: DataFrame, geolocated_cases: DataFrame
) -> DataFrame:
    """Compute ``n_matching`` and ``match_rate`` for each row of ``terms`` in each state with cases.

    ``matches`` has one row per ``term`` and geolocated case that contains it.
    """
    totals = geolocated_cases.groupBy("state_abbr").agg(count("*").alias("n_cases"))
    match_counts = matches.groupBy("term", "state_abbr").agg(
        count("*").alias("n_matching")
    )
    counts = zero_fill(
        cross_join_axis(terms, totals), match_counts, ["term", "state_abbr"]
    )
    return counts.withColumn("match_rate", safe_divide("n_matching", "n_cases"))


def monthly_circuit_counts(
    cases: DataFrame, courts: DataFrame, min_months: int = 1
) -> tuple[DataFrame, range]:
    """Return zero-filled ``court_circuit, month_no, n_cases`` and the range of months covered.

    The range runs from the first to the last month in which any court has a case. It is extended
    backwards if needed to cover at least ``min_months``.
    """
    month_no = month_to_index(decision_month("decision_date")).alias("month_no")
    dated_cases = cases.select("case_id", "court_id", month_no).dropna()
    counts, bounds = materialize_with_metrics(
        lookup_join(dated_cases, courts.select("court_id", "court_circuit"), "court_id")
        .groupBy("court_circuit", "month_no")
        .agg(count("*").alias("n_cases")),
        first=coalesce(F.min("month_no"), lit(0)),
        last=coalesce(F.max("month_no"), lit(0)),
    )
    first = min(bounds["first"], bounds["last"] + 1 - min_months)
    last = bounds["last"]
    months = explode(sequence(lit(first), lit(last)))
    grid = counts.select("court_circuit").distinct().withColumn("month_no", months)
    return zero_fill(grid, counts, ["court_circuit", "month_no"]), range(
        first, last + 1
    )
