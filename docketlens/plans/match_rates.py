"""Jobs that measure what fraction of cases contain a word."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, when

from docketlens.functions.dates import decision_year
from docketlens.functions.numbers import safe_divide, wilson_interval
from docketlens.functions.patterns import contains_word
from docketlens.operators import geography
from docketlens.operators.geography import (
    count_matches,
    is_match,
    over_all_states,
    get_geolocated_cases,
)
from docketlens.plans import shared_sql as sql
from docketlens.plans.inputs import open_for_search
from docketlens.sources.case_pages import OPINIONS, get_opinions, scan_case_pages
from docketlens.sources.tables import open_database, scan_table


def match_rate_by_state(
    spark: SparkSession, data_dir: str, word: str = "has"
) -> DataFrame:
    """Compute the fraction of each state's cases whose text contains a word, phrase or pattern."""
    return geography.match_rate_by_state(open_for_search(spark, data_dir, word), word)


MATCH_RATE_BY_STATE_SQL = f"""
SELECT state_abbr, count(*) FILTER ({sql.has("has")}) / count(*) AS match_rate
FROM {sql.GEOLOCATED_CASES} GROUP BY ALL
"""


def match_rate_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved search term's match rate per state in a single scan of the case text."""
    db = open_database(spark, data_dir)
    terms = scan_table(spark, data_dir, "search_terms")
    matches = geography.find_geolocated_term_matches(db, terms)
    rates = geography.term_rates_by_state(terms, matches, get_geolocated_cases(db))
    return rates.select("term_id", "state_abbr", "n_matching", "match_rate")


MATCH_RATE_ALL_TERMS_SQL = f"""
WITH folded AS MATERIALIZED (SELECT state_abbr, {sql.fold("body")} AS text FROM {sql.GEOLOCATED_CASES}),
hits AS (
    SELECT term_id, state_abbr, count(*) AS n
    FROM search_terms JOIN folded ON {sql.has_term("text", "term")} GROUP BY ALL),
grid AS (
    SELECT state_abbr, n_cases, unnest((SELECT list(term_id) FROM search_terms)) AS term_id
    FROM (SELECT state_abbr, count(*) AS n_cases FROM folded GROUP BY ALL))
SELECT term_id, state_abbr, coalesce(n, 0) AS n_matching, coalesce(n, 0) / n_cases AS match_rate
FROM grid LEFT JOIN hits USING (term_id, state_abbr)
"""


def match_rate_by_state_year(
    spark: SparkSession, data_dir: str, word: str = "woman"
) -> DataFrame:
    """Compute a word's match rate by state and year, with the national and previous-year rates."""
    year = decision_year("decision_date").alias("year")
    cases = get_geolocated_cases(
        open_database(spark, data_dir), year, is_match(word)
    ).dropna(subset="year")
    year_window = Window.partitionBy("year")
    previous_year_window = (
        Window.partitionBy("state_abbr").orderBy("year").rangeBetween(-1, -1)
    )
    match_rate = safe_divide("n_matching", "n_cases")
    national_rate = safe_divide(
        F.sum("n_matching").over(year_window), F.sum("n_cases").over(year_window)
    )
    return count_matches(cases, "state_abbr", "year").select(
        "state_abbr",
        "year",
        "n_cases",
        match_rate.alias("match_rate"),
        national_rate.alias("national_rate"),
        F.max(match_rate).over(previous_year_window).alias("previous_rate"),
    )


MATCH_RATE_BY_STATE_YEAR_SQL = f"""
WITH counts AS (
    SELECT state_abbr, {sql.YEAR} AS year, count(*) AS n, count(*) FILTER ({sql.has("woman")}) AS k
    FROM {sql.GEOLOCATED_CASES} WHERE {sql.YEAR} IS NOT NULL GROUP BY ALL)
SELECT c.state_abbr, c.year, c.n AS n_cases, c.k / c.n AS match_rate,
       sum(c.k) OVER (PARTITION BY c.year) / sum(c.n) OVER (PARTITION BY c.year) AS national_rate,
       p.k / p.n AS previous_rate
FROM counts c LEFT JOIN counts p ON p.state_abbr = c.state_abbr AND p.year = c.year - 1
"""


def match_rate_intervals(
    spark: SparkSession, data_dir: str, word: str = "woman", z: float = 1.96
) -> DataFrame:
    """Compare the Wilson confidence interval of each state's match rate with the national rate.

    ``verdict`` is ``above`` or ``below`` if the entire interval lies on that side of the national
    rate, and ``alike`` otherwise.
    """
    cases = get_geolocated_cases(open_database(spark, data_dir), is_match(word))
    low, high = wilson_interval(col("n_matching"), col("n_cases"), z)
    national_rate = safe_divide(
        over_all_states(F.sum("n_matching")), over_all_states(F.sum("n_cases"))
    )
    verdict = (
        when(col("rate_low") > national_rate, "above")
        .when(col("rate_high") < national_rate, "below")
        .otherwise("alike")
    )
    intervals = count_matches(cases, "state_abbr").withColumns(
        {"rate_low": low, "rate_high": high}
    )
    return intervals.withColumn("verdict", verdict)


MATCH_RATE_INTERVALS_SQL = f"""
WITH counts AS (
    SELECT state_abbr, count(*) AS n, count(*) FILTER ({sql.has("woman")}) AS k, 1.96::DOUBLE AS z
    FROM {sql.GEOLOCATED_CASES} GROUP BY ALL),
parts AS (
    SELECT *, k / n AS p, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin,
           sum(k) OVER () / sum(n) OVER () AS nationwide
    FROM counts)
SELECT state_abbr, n AS n_cases, k AS n_matching,
       CASE WHEN k = 0 THEN 0 ELSE centre - margin END AS rate_low,
       CASE WHEN k = n THEN 1 ELSE centre + margin END AS rate_high,
       CASE WHEN rate_low > nationwide THEN 'above' WHEN rate_high < nationwide THEN 'below'
            ELSE 'alike' END AS verdict
FROM parts
"""


def match_rate_by_opinion_type(
    spark: SparkSession, data_dir: str, word: str = "woman"
) -> DataFrame:
    """Compute a word's match rate for each opinion type.

    Reads the cached pages because the ``cases`` table does not store opinions separately.
    """
    cases = scan_case_pages(
        scan_table(spark, data_dir, "case_pages", ["payload"]), [OPINIONS]
    )
    return (
        cases.select(explode(get_opinions(col("case"))).alias("opinion"))
        .groupBy(col("opinion.type").alias("opinion_type"))
        .agg(
            count("*").alias("n_opinions"),
            count_if(contains_word("opinion.text", word)).alias("n_matching"),
        )
        .withColumn("match_rate", safe_divide("n_matching", "n_opinions"))
    )


MATCH_RATE_BY_OPINION_TYPE_SQL = f"""
SELECT opinion_type, count(*) AS n_opinions, count(*) FILTER (is_match) AS n_matching,
       count(*) FILTER (is_match) / count(*) AS match_rate
FROM (SELECT json_extract_string(opinion, '$.type') AS opinion_type,
             {sql.has("woman", "json_extract_string(opinion, '$.text')")} AS is_match
      FROM (SELECT unnest(json_extract(item, '$.casebody.data.opinions[*]')) AS opinion
            FROM {sql.page_cases()}))
GROUP BY ALL
"""
