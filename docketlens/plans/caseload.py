"""Jobs that count cases by state, court, circuit, party and author."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    instr,
    isnotnull,
    lag,
    left,
    posexplode,
    substr,
    trim,
    when,
)

from docketlens.functions.dates import index_to_month
from docketlens.functions.numbers import safe_divide
from docketlens.functions.text import ascii_lower
from docketlens.operators import geography
from docketlens.operators.geography import (
    count_matches,
    is_match,
    over_all_states,
    get_geolocated_cases,
)
from docketlens.operators.joins import zero_fill
from docketlens.operators.ordering import top_per_group
from docketlens.plans import shared_sql as sql
from docketlens.sources.case_pages import (
    OPINIONS_WITHOUT_TEXT,
    get_opinions,
    scan_case_pages,
)
from docketlens.sources.tables import open_database, scan_table


def cases_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each state's district court cases, with its share of all such cases."""
    return geography.cases_by_state(open_database(spark, data_dir))


CASES_BY_STATE_SQL = f"""
SELECT state_abbr, min(state_name) AS state_name, count(*) AS n_cases,
       count(*) / sum(count(*)) OVER () AS share
FROM {sql.GEOLOCATED_CASES} GROUP BY state_abbr
"""


def caseload_rollup(
    spark: SparkSession, data_dir: str, word: str = "woman"
) -> DataFrame:
    """Count cases, and those that contain a word, per state, division, region and overall."""
    geo_cols = ("census_region", "census_division", "state_abbr")
    level = (
        when(grouping("census_region") == 1, "all")
        .when(grouping("census_division") == 1, "region")
        .when(grouping("state_abbr") == 1, "division")
        .otherwise("state")
    )
    # Pre-aggregate by state, because a rollup duplicates its input once per level.
    state_counts = count_matches(
        get_geolocated_cases(open_database(spark, data_dir), is_match(word)), *geo_cols
    )
    rollup = state_counts.rollup(*geo_cols).agg(
        level.alias("level"),
        F.sum("n_cases").alias("n_cases"),
        F.sum("n_matching").alias("n_matching"),
    )
    share = safe_divide("n_cases", over_all_states(F.max("n_cases")))
    return rollup.select(
        "level", *geo_cols, "n_cases", "n_matching", share.alias("share")
    )


CASELOAD_ROLLUP_SQL = f"""
SELECT CASE grouping(census_region, census_division, state_abbr)
            WHEN 0 THEN 'state' WHEN 1 THEN 'division' WHEN 3 THEN 'region' ELSE 'all' END AS level,
       census_region, census_division, state_abbr, count(*) AS n_cases,
       count(*) FILTER ({sql.has("woman")}) AS n_matching,
       count(*) / (SELECT count(*) FROM {sql.GEOLOCATED_CASES}) AS share
FROM {sql.GEOLOCATED_CASES} GROUP BY ROLLUP (census_region, census_division, state_abbr) HAVING count(*) > 0
"""


def cases_per_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each circuit's courts by cases per judge. Courts without judges get a null rank."""
    states, courts, cases = open_database(spark, data_dir)
    caseloads = geography.count_by_court(cases)
    per_judge = when(col("num_judges") > 0, safe_divide("n_cases", "num_judges"))
    rank = F.rank().over(
        Window.partitionBy("court_circuit").orderBy(desc("cases_per_judge"))
    )
    return (
        zero_fill(
            geography.join_courts_states(courts, states, "left"),
            caseloads,
            ["court_id"],
        )
        .withColumn("cases_per_judge", per_judge)
        .select("court_id", "court_circuit", "state_abbr", "n_cases", "cases_per_judge")
        .withColumn("circuit_rank", when(isnotnull("cases_per_judge"), rank))
    )


CASES_PER_JUDGE_SQL = """
SELECT *, CASE WHEN cases_per_judge IS NOT NULL THEN (rank() OVER (
           PARTITION BY court_circuit ORDER BY cases_per_judge DESC NULLS LAST))::INTEGER
       END AS circuit_rank
FROM (SELECT court_id, court_circuit, state_abbr, count(case_id) AS n_cases,
             CASE WHEN num_judges > 0 THEN count(case_id) / num_judges END AS cases_per_judge
      FROM courts LEFT JOIN states USING (state_id) LEFT JOIN cases USING (court_id)
      GROUP BY court_id, court_circuit, state_abbr, num_judges)
"""


def monthly_caseload_by_circuit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases per circuit and month, with a running total and the year-over-year change."""
    counts, _ = geography.monthly_circuit_counts(
        scan_table(spark, data_dir, "cases"), scan_table(spark, data_dir, "courts")
    )
    circuit_window = Window.partitionBy("court_circuit").orderBy("month_no")
    return counts.select(
        "court_circuit",
        index_to_month(col("month_no")).alias("month"),
        "n_cases",
        F.sum("n_cases").over(circuit_window).alias("running_cases"),
        (col("n_cases") - lag("n_cases", 12).over(circuit_window)).alias(
            "yearly_change"
        ),
    )


MONTHLY_CASELOAD_BY_CIRCUIT_SQL = f"""
WITH counts AS (
    SELECT court_circuit, month, count(*) AS n
    FROM {sql.CASES_WITH_MONTH} JOIN courts USING (court_id) GROUP BY ALL),
grid AS (
    SELECT court_circuit, strftime(unnest((
        SELECT generate_series((min(month) || '-01')::DATE, (max(month) || '-01')::DATE,
                               INTERVAL 1 MONTH) FROM counts)), '%Y-%m') AS month
    FROM (SELECT DISTINCT court_circuit FROM counts))
SELECT court_circuit, month, coalesce(n, 0) AS n_cases,
       (sum(coalesce(n, 0)) OVER w)::BIGINT AS running_cases,
       coalesce(n, 0) - lag(coalesce(n, 0), 12) OVER w AS yearly_change
FROM grid LEFT JOIN counts USING (court_circuit, month)
WINDOW w AS (PARTITION BY court_circuit ORDER BY month)
"""


def frequent_litigants(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """List each state's top parties by case count, and how often they are named first.

    Parties are parsed by splitting the case's short name on the first `` v. ``.
    """
    sep_pos = instr("case_abbr", " v. ")
    name = ascii_lower("case_abbr")
    parties = array(
        trim(left(name, sep_pos - 1)), trim(substr(name, sep_pos + len(" v. ")))
    )
    counts = (
        get_geolocated_cases(open_database(spark, data_dir), "case_abbr")
        .filter(sep_pos > 0)
        .select(
            "state_abbr", posexplode(array_distinct(parties)).alias("side", "party")
        )
        .filter(col("party") != "")
        .groupBy("state_abbr", "party")
        .agg(
            count("*").alias("n_cases"), count_if(col("side") == 0).alias("n_as_first")
        )
    )
    ranked = top_per_group(
        counts, "state_abbr", [desc("n_cases"), "party"], top, "party_rank"
    )
    return ranked.select("state_abbr", "party_rank", "party", "n_cases", "n_as_first")


FREQUENT_LITIGANTS_SQL = f"""
WITH sides AS (
    SELECT state_abbr, case_id, unnest([true, false]) AS is_first,
           unnest([left(case_abbr, cut - 1), substr(case_abbr, cut + 4)]) AS side
    FROM (SELECT *, strpos(case_abbr, ' v. ') AS cut FROM {sql.GEOLOCATED_CASES}) WHERE cut > 0),
parties AS (
    SELECT state_abbr, {sql.fold("trim(side, ' ')")} AS party, count(DISTINCT case_id) AS n_cases,
           count(*) FILTER (is_first) AS n_as_first
    FROM sides WHERE party <> '' GROUP BY ALL)
SELECT state_abbr,
       (row_number() OVER (PARTITION BY state_abbr ORDER BY n_cases DESC, party))::INTEGER
           AS party_rank,
       party, n_cases, n_as_first
FROM parties QUALIFY party_rank <= 5
"""


def opinions_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each judge's opinion count and dissent rate.

    Reads the cached pages because the cases table does not store authors. Unsigned opinions are
    grouped under a null author.
    """
    pages = scan_table(spark, data_dir, "case_pages", ["payload"])
    return (
        scan_case_pages(pages, [OPINIONS_WITHOUT_TEXT])
        .select(explode(get_opinions(col("case"))).alias("opinion"))
        .groupBy("opinion.author")
        .agg(
            count("*").alias("n_opinions"),
            count_if(col("opinion.type") == "dissent").alias("n_dissents"),
        )
        .withColumn("dissent_rate", safe_divide("n_dissents", "n_opinions"))
    )


OPINIONS_BY_AUTHOR_SQL = f"""
SELECT json_extract_string(opinion, '$.author') AS author, count(*) AS n_opinions,
       count(*) FILTER (json_extract_string(opinion, '$.type') = 'dissent') AS n_dissents,
       n_dissents / n_opinions AS dissent_rate
FROM (SELECT unnest(json_extract(item, '$.casebody.data.opinions[*]')) AS opinion
      FROM {sql.page_cases()})
GROUP BY 1
"""
