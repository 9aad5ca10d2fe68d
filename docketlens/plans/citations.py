"""Jobs that analyze how opinions cite other cases and courts.

A case mention is two sequences of letters separated by `` v. ``. It resolves to the lowest case ID
with exactly that short name. Unresolved names and self-references are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    flatten,
    get,
    isnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    when,
)

from docketlens.functions.numbers import safe_divide
from docketlens.operators.filters import filter_resolved
from docketlens.operators.geography import count_by_court, find_matching_cases
from docketlens.operators.graphs import (
    connected_components,
    find_nearest_goal,
    page_rank,
)
from docketlens.operators.joins import fan_out_join, lookup_join, shuffle_join
from docketlens.operators.ordering import top_cases_by_score, top_per_group
from docketlens.operators.parallel import run_concurrently
from docketlens.plans import shared_sql as sql
from docketlens.plans.inputs import scan_partitioned_cases
from docketlens.sources.tables import open_database, scan_table
from docketlens.sources.workspace import materialize

# The lookbehind anchors at word starts and possessive quantifiers prevent backtracking,
# which keeps matching linear.
_MENTION_PATTERN = r"(?<!\p{L})\p{L}++ v\. \p{L}++"
_FULL_CITATION_PATTERN = rf"({_MENTION_PATTERN}) \(([^()]+) ([0-9]{{4}})\)"
# Verdicts from best to worst, each with the fields that must match between case and citation.
_VERDICT_MATCH_FIELDS = {
    "ok": ("court", "year"),
    "wrong_year": ("court",),
    "wrong_court": ("year",),
    "wrong_both": (),
}


def _extract_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``case_id, name, target_id`` per mention, with a null target for unresolved names."""
    citing_cases = scan_partitioned_cases(spark, data_dir).filter(
        col("body").contains(" v. ")
    )
    cited_name = explode(regexp_extract_all("body", lit(_MENTION_PATTERN), 0)).alias(
        "name"
    )
    min_id_by_name = (
        scan_table(spark, data_dir, "cases")
        .filter(col("case_abbr").contains(" v. "))
        .groupBy(col("case_abbr").alias("name"))
        .agg(F.min("case_id").alias("target_id"))
    )
    mentions, targets = run_concurrently(
        spark,
        lambda: materialize(citing_cases.select("case_id", cited_name)),
        lambda: materialize(min_id_by_name),
    )
    return lookup_join(mentions, targets, "name", "left")


def case_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each case to the stored cases that it mentions, with the number of mentions."""
    return (
        _extract_mentions(spark, data_dir)
        .filter(col("case_id") != col("target_id"))
        .groupBy("case_id", "target_id", col("name").alias("target_abbr"))
        .agg(count("*").alias("n_mentions"))
    )


CASE_REFERENCES_SQL = r"""
SELECT case_id, target_id, target_abbr, count(*) AS n_mentions
FROM (SELECT case_id, unnest(regexp_extract_all(body, '\p{L}+ v\. \p{L}+')) AS target_abbr
      FROM cases)
JOIN (SELECT case_abbr AS target_abbr, min(case_id) AS target_id FROM cases GROUP BY ALL)
USING (target_abbr) WHERE case_id <> target_id GROUP BY ALL
"""


def missing_precedents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mentioned case names that match no stored case, to show what to ingest next."""
    return (
        _extract_mentions(spark, data_dir)
        .filter(isnull("target_id"))
        .groupBy(col("name").alias("case_abbr"))
        .agg(
            count_distinct("case_id").alias("n_referrers"),
            count("*").alias("n_mentions"),
            F.min("case_id").alias("first_referrer_id"),
        )
    )


MISSING_PRECEDENTS_SQL = r"""
SELECT case_abbr, count(DISTINCT case_id) AS n_referrers, count(*) AS n_mentions,
       min(case_id) AS first_referrer_id
FROM (SELECT case_id, unnest(regexp_extract_all(body, '\p{L}+ v\. \p{L}+')) AS case_abbr FROM cases)
ANTI JOIN (SELECT case_abbr FROM cases) USING (case_abbr) GROUP BY ALL
"""


def _explode_verdict_keys(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode to one row per verdict ``rank``, with a join ``key`` of the name and match fields."""
    keys = (
        to_json(struct("cited_abbr", *fields))
        for fields in _VERDICT_MATCH_FIELDS.values()
    )
    return df.select(*passthrough_cols, posexplode(array(*keys)).alias("rank", "key"))


def check_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each full citation, ``A v. B (court year)``, against stored cases with that name.

    A case's court matches if it has the cited abbreviation, or if neither is a district court. The
    ``verdict`` is the best match among those cases: ``ok``, ``wrong_year``, ``wrong_court`` or
    ``wrong_both``, with the lowest such ID as ``target_id``. It is ``unknown`` if there are none.

    To avoid a many-to-many join on the name, cases are deduplicated per verdict key and each
    distinct citation looks up its four keys. A very common name costs no more than a rare one.
    """
    _, courts, cases = open_database(spark, data_dir)
    citation_cols = ["cited_abbr", "cited_court", "cited_year"]
    extracted = posexplode(
        regexp_extract_all("body", lit(_FULL_CITATION_PATTERN), 0)
    ).alias("place", "text")
    citing_cases = scan_partitioned_cases(spark, data_dir).filter(
        col("body").contains(" v. ")
    )
    parsed_citations = citing_cases.select("case_id", extracted).select(
        "case_id",
        (col("place") + 1).alias("cite_no"),
        *(
            regexp_extract("text", _FULL_CITATION_PATTERN, n).alias(name)
            for n, name in enumerate(citation_cols, 1)
        ),
    )
    year = left("decision_date", lit(4)).alias("year")
    name = col("case_abbr").alias("cited_abbr")
    citable_cases = cases.filter(name.contains(" v. ")).select(
        "case_id", "court_id", name, year
    )
    court_abbrs = courts.select("court_id", col("citation").alias("court"))
    candidates = lookup_join(citable_cases, court_abbrs, "court_id", "left")
    candidates_by_key = _explode_verdict_keys(candidates, "case_id").groupBy(
        "rank", "key"
    )
    citations, targets = run_concurrently(
        spark,
        lambda: materialize(parsed_citations),
        lambda: materialize(candidates_by_key.agg(F.min("case_id").alias("target_id"))),
    )

    known_courts = court_abbrs.select(
        "court", col("court").alias("cited_court")
    ).distinct()
    distinct_citations = lookup_join(
        citations.select(citation_cols).distinct(), known_courts, "cited_court", "left"
    )
    lookup_keys = _explode_verdict_keys(
        distinct_citations.withColumn("year", col("cited_year")), *citation_cols
    )
    matches = lookup_join(lookup_keys, targets, ["rank", "key"])
    best_matches = materialize(
        matches.groupBy(citation_cols).agg(
            F.min(struct("rank", "target_id")).alias("best")
        )
    )
    verdict = coalesce(
        get(lit(list(_VERDICT_MATCH_FIELDS)), "best.rank"), lit("unknown")
    )
    checked = lookup_join(citations, best_matches, citation_cols, "left")
    return checked.select(
        "case_id", "cite_no", *citation_cols, verdict.alias("verdict"), "best.target_id"
    )


CHECK_CITATIONS_SQL = r"""
WITH cites AS (
    SELECT case_id, cite_no::INTEGER AS cite_no, unnest(regexp_extract(
        text, '(?s)(.+) \((.+) (.{4})\)', ['cited_abbr', 'cited_court', 'cited_year']))
    FROM (SELECT case_id, unnest(found) AS text, generate_subscripts(found, 1) AS cite_no
          FROM (SELECT case_id, regexp_extract_all(
                    body, '\p{L}+ v\. \p{L}+ \([^()]+ [0-9]{4}\)') AS found FROM cases))),
pairs AS (
    SELECT cites.*, c.case_id AS target_id,
           4 - 2 * coalesce(citation = cited_court,
                            cited_court NOT IN (SELECT citation FROM courts))::INTEGER
             - coalesce(starts_with(decision_date, cited_year), false)::INTEGER AS rank
    FROM cites LEFT JOIN cases c ON case_abbr = cited_abbr LEFT JOIN courts USING (court_id))
SELECT case_id, cite_no, cited_abbr, cited_court, cited_year,
       if(target_id IS NULL, 'unknown', ['ok', 'wrong_year', 'wrong_court', 'wrong_both'][rank])
           AS verdict, target_id
FROM pairs QUALIFY row_number() OVER (PARTITION BY case_id, cite_no ORDER BY rank, target_id) = 1
"""


def _build_citation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    edges = case_references(spark, data_dir).select("case_id", "target_id")
    return materialize(edges.toDF("source", "target"))


def _scan_case_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "cases", ["case_id"]).toDF("node")


def _count_referrers(edges: DataFrame) -> DataFrame:
    return edges.groupBy(col("target").alias("node")).agg(
        count("*").alias("n_referrers")
    )


def co_cited_cases(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the cases most often co-cited with each case, as recommended reading.

    ``overlap`` is the Jaccard similarity of the two cases' referrers. The self-join is keyed on the
    citing opinion, so the many referrers of a popular case are never paired with each other.
    """
    edges = _build_citation_edges(spark, data_dir)
    pairs = fan_out_join(
        edges.toDF("by", "case_id"), edges.toDF("by", "partner_id"), "by"
    )
    pair_counts = (
        pairs.filter(col("case_id") != col("partner_id"))
        .groupBy("case_id", "partner_id")
        .agg(count("*").alias("n_together"))
    )
    order = [desc("n_together"), "partner_id"]
    referrer_counts = materialize(_count_referrers(edges))
    top_pairs = top_per_group(pair_counts, "case_id", order, top, "partner_rank")
    top_pairs = lookup_join(
        materialize(top_pairs), referrer_counts.toDF("case_id", "n_own"), "case_id"
    )
    top_pairs = lookup_join(
        top_pairs, referrer_counts.toDF("partner_id", "n_other"), "partner_id"
    )
    overlap = safe_divide("n_together", expr("n_own + n_other - n_together")).alias(
        "overlap"
    )
    return top_pairs.select(
        "case_id", "partner_rank", "partner_id", "n_together", overlap
    )


CO_CITED_CASES_SQL = f"""
WITH links AS MATERIALIZED (
    SELECT case_id AS referrer, target_id, count(*) OVER (PARTITION BY target_id) AS n
    FROM ({CASE_REFERENCES_SQL}))
SELECT a.target_id AS case_id,
       (row_number() OVER (PARTITION BY a.target_id ORDER BY count(*) DESC, b.target_id))::INTEGER
           AS partner_rank,
       b.target_id AS partner_id, count(*) AS n_together,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM links a JOIN links b ON a.referrer = b.referrer AND a.target_id <> b.target_id
GROUP BY a.target_id, b.target_id, a.n, b.n QUALIFY partner_rank <= 10
"""


def case_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score every case by PageRank over the citation graph, to rank search results by authority."""
    edges = _build_citation_edges(spark, data_dir)
    scores = page_rank(_scan_case_nodes(spark, data_dir), edges, iterations, damping)
    scores_with_counts = shuffle_join(
        scores, _count_referrers(edges), "node", "left"
    ).fillna(0, "n_referrers")
    return scores_with_counts.select(
        col("node").alias("case_id"), "n_referrers", "score"
    )


_SCORE_ITERATION_SQL = """,
scores_{after} AS MATERIALIZED (
    SELECT case_id, fan_out, 0.15 + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score) FILTER (fan_out = 0), 0) / count(*) FROM scores_{before}
    )) AS score
    FROM scores_0 LEFT JOIN (
        SELECT target_id AS case_id, sum(score / fan_out) AS received
        FROM links JOIN scores_{before} USING (case_id) GROUP BY target_id) USING (case_id))"""

CASE_INFLUENCE_SQL = f"""
WITH links AS MATERIALIZED ({CASE_REFERENCES_SQL}),
scores_0 AS MATERIALIZED (
    SELECT case_id, count(target_id) AS fan_out, 1::DOUBLE AS score
    FROM cases LEFT JOIN links USING (case_id) GROUP BY case_id)
{"".join(_SCORE_ITERATION_SQL.format(before=i, after=i + 1) for i in range(20))}
SELECT case_id, (SELECT count(*) FROM links WHERE target_id = s.case_id) AS n_referrers, score
FROM scores_20 s
"""


def leading_cases_matching(
    spark: SparkSession, data_dir: str, word: str = "gender", top: int = 5
) -> DataFrame:
    """List each state's most influential cases among those that contain a word."""
    matching = find_matching_cases(open_database(spark, data_dir), word)
    scored = shuffle_join(matching, case_influence(spark, data_dir), "case_id")
    return top_cases_by_score(scored, "state_abbr", "score", top).select(
        "state_abbr",
        "hit_rank",
        "case_id",
        "case_abbr",
        "citation",
        "n_referrers",
        "score",
    )


LEADING_CASES_MATCHING_SQL = f"""
SELECT state_abbr,
       (row_number() OVER (PARTITION BY state_abbr ORDER BY round(score, 6) DESC, case_id))::INTEGER
           AS hit_rank,
       case_id, case_abbr, citation, n_referrers, score
FROM {sql.GEOLOCATED_CASES} JOIN ({CASE_INFLUENCE_SQL}) USING (case_id)
WHERE {sql.has("gender")} QUALIFY hit_rank <= 5
"""


def reference_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cases into families: citation graph components, labeled by their lowest case ID."""
    components = connected_components(_build_citation_edges(spark, data_dir))
    component_sizes = components.groupBy("component").agg(
        count("*").alias("family_size")
    )
    connected_nodes = lookup_join(components, component_sizes, "component")
    return shuffle_join(
        _scan_case_nodes(spark, data_dir), connected_nodes, "node", "left"
    ).select(
        col("node").alias("case_id"),
        coalesce("component", "node").alias("family_id"),
        coalesce("family_size", lit(1)).alias("family_size"),
    )


REFERENCE_FAMILIES_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({CASE_REFERENCES_SQL}),
both_ways AS MATERIALIZED (
    SELECT case_id AS a, target_id AS b FROM links UNION ALL SELECT target_id, case_id FROM links),
relatives AS (
    SELECT case_id, case_id AS elder FROM cases
    UNION SELECT b, elder FROM relatives JOIN both_ways ON a = case_id WHERE elder < b)
SELECT case_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size
FROM (SELECT case_id, min(elder) AS family_id FROM relatives GROUP BY ALL)
"""


def precedent_reach(
    spark: SparkSession, data_dir: str, n_leading: int = 10
) -> DataFrame:
    """Find the cases that directly or transitively cite the most cited cases.

    Returns each case's nearest leading case and the distance to it in ``hops``.
    """
    edges = _build_citation_edges(spark, data_dir)
    leading_cases = (
        _count_referrers(edges).orderBy(desc("n_referrers"), "node").limit(n_leading)
    )
    return find_nearest_goal(
        edges, leading_cases.select(col("node").alias("goal"))
    ).select(
        col("node").alias("case_id"),
        col("goal").alias("leading_id"),
        col("hops").cast("int"),
    )


PRECEDENT_REACH_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({CASE_REFERENCES_SQL}),
reached(case_id, leading_id, hops) USING KEY (case_id) AS (
    (SELECT target_id, target_id, 0 FROM links GROUP BY target_id
     ORDER BY count(*) DESC, target_id LIMIT 10)
    UNION ALL
    SELECT l.case_id, min(r.leading_id), min(r.hops) + 1
    FROM reached r JOIN links l ON l.target_id = r.case_id
    WHERE l.case_id NOT IN (SELECT case_id FROM recurring.reached) GROUP BY l.case_id)
SELECT * FROM reached
"""


def court_mention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citing cases for each pair of deciding court and cited court.

    A court mention is ``(``, the court's citation and a space. ``share`` is the fraction of the
    deciding court's cases. The text after each opening parenthesis is expanded into a prefix for
    every known citation length, and the prefixes are joined to the court citations.
    """
    courts = scan_table(spark, data_dir, "courts", ["court_id", "citation"])
    lengths = courts.agg(collect_set(length("citation"))).first()[0] or [0]
    snippets = regexp_extract_all(
        "body", lit(rf"(?s)\((?=(.{{0,{max(lengths)}}} ))"), 1
    )

    def extract_prefixes(text):
        prefixes = [
            when(text.substr(n + 1, 1) == " ", text.substr(1, n)) for n in lengths
        ]
        return array_compact(array(*prefixes))

    prefix = explode(array_distinct(flatten(transform(snippets, extract_prefixes))))
    candidates = filter_resolved(scan_partitioned_cases(spark, data_dir)).select(
        "case_id", "court_id", prefix.alias("citation")
    )
    mentions = (
        lookup_join(candidates, courts.toDF("mentioned_id", "citation"), "citation")
        .groupBy("court_id", "mentioned_id")
        .agg(count("*").alias("n_cases"))
    )
    caseloads = count_by_court(scan_table(spark, data_dir, "cases")).toDF(
        "court_id", "caseload"
    )
    known_court_caseloads = shuffle_join(caseloads, courts, "court_id", "left_semi")
    return shuffle_join(mentions, known_court_caseloads, "court_id").select(
        "court_id",
        "mentioned_id",
        "n_cases",
        safe_divide("n_cases", "caseload").alias("share"),
    )


COURT_MENTION_MATRIX_SQL = """
SELECT c.court_id, m.court_id AS mentioned_id, count(*) AS n_cases, count(*) / caseload AS share
FROM (SELECT court_id, body, count(*) OVER (PARTITION BY court_id) AS caseload
      FROM cases JOIN courts USING (court_id)) c
JOIN courts m ON contains(body, '(' || m.citation || ' ') GROUP BY c.court_id, m.court_id, caseload
"""
