"""Jobs that maintain the response cache and follow each harvest's pagination links through it."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    explode,
    isnull,
    lag,
    lead,
    length,
    lit,
    sha2,
    struct,
    to_json,
    transform,
    unhex,
    unix_date,
    when,
)

from docketlens.functions.dates import calendar_day
from docketlens.operators import responses
from docketlens.operators.chains import summarize_chains, walk_chains
from docketlens.operators.changes import diff_by_key
from docketlens.operators.in_place import filter_by_ids
from docketlens.operators.joins import fan_out_join, lookup_join, shuffle_join
from docketlens.operators.parallel import run_concurrently
from docketlens.operators.responses import (
    ENTRY_ID_COLUMNS,
    FETCHED,
    STORED,
    ResponseCache,
    to_cache_entries,
    is_stored,
)
from docketlens.plans import shared_sql as sql
from docketlens.sources.case_pages import (
    DATE,
    is_usable,
    parse_pages,
    project_cases,
    scan_case_pages,
)
from docketlens.sources.tables import scan_table, write_table
from docketlens.sources.workspace import materialize, new_scratch_path

MAX_PAGES = 25
REHARVEST_CUTOFF = "2019-03-15T00:00:00Z"

_CASE_KEY_COLUMNS = ["harvest_id", "step", "pos"]
_CASE_VALUE_COLUMNS = ["case_name", "case_abbr", "decision_date", "court_abbr", "body"]


def _scan_stored_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_cache_entries(scan_table(spark, data_dir, "case_pages"), STORED)


def _load_cached_links(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Load the link of the page served for each cached URL, using the index in ``out_dir``."""
    entries = _scan_stored_entries(spark, data_dir)
    return responses.resolve_links_by_url(
        entries, out_dir or new_scratch_path(spark, "cache")
    )


def _cached_sql(condition: str = "true") -> str:
    return f"""(
    FROM case_pages WHERE {condition} QUALIFY page_no = min(page_no) OVER (PARTITION BY url))"""


_CACHED_SQL = _cached_sql()


def lookup_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up each harvest's start URL and each cached page's next URL in the cache.

    Cache misses are written to ``urls_to_fetch``, and links to the ``page_links`` index. A cached
    URL is a hit even if its payload is malformed. When several pages share a URL, the first is
    served, but the links of all of them are looked up.
    """
    out_dir = out_dir or new_scratch_path(spark, "cache")
    entries = _scan_stored_entries(spark, data_dir)
    start_urls = scan_table(spark, data_dir, "harvests", ["start_url"])
    next_urls = responses.index_links(entries, out_dir).select("next_url")
    lookups = responses.lookup_responses(
        start_urls.union(next_urls.dropna()).toDF("url"), entries
    )
    write_table(lookups.filter(~col("is_hit")).select("url"), out_dir, "urls_to_fetch")
    return lookups.select("url", "is_hit", col("row_id").alias("page_no"), "payload")


LOOKUP_RESPONSES_SQL = f"""
SELECT url, page_no IS NOT NULL AS is_hit, page_no, payload
FROM (SELECT start_url AS url FROM harvests
      UNION SELECT next_url FROM {sql.parsed_pages("case_pages")} WHERE usable AND next_url IS NOT NULL)
LEFT JOIN {_CACHED_SQL} USING (url)
"""


def merge_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the first usable download of each uncached URL into the ``responses`` cache table.

    Each run first ingests the pages stored since the previous run, which take precedence over
    earlier downloads of the same URLs. A rerun therefore matches a fresh run, and a download never
    overwrites a stored payload. Unusable downloads go to ``rejected_downloads``, and later stored
    pages with a duplicate URL to ``repeated_pages``. Returns the cache as read back after the merge.
    """
    out_dir = out_dir or new_scratch_path(spark, "cache")
    cache = ResponseCache(spark, out_dir)
    downloads = scan_table(spark, data_dir, "fetched_pages")
    _, indexed_downloads = run_concurrently(
        spark,
        lambda: cache.store(scan_table(spark, data_dir, "case_pages")),
        lambda: responses.index_links(to_cache_entries(downloads, FETCHED), out_dir),
    )

    def write_rejected_downloads() -> None:
        reasons = (
            indexed_downloads.filter(~is_usable())
            .select("row_id", "verdict")
            .toDF("fetch_id", "reason")
        )
        write_table(
            lookup_join(downloads, reasons, "fetch_id"), out_dir, "rejected_downloads"
        )

    def merge_downloads() -> DataFrame:
        cache.add_downloads(downloads, indexed_downloads.filter(is_usable()))
        duplicates = (
            cache.hidden_entries()
            .filter(is_stored())
            .withColumnRenamed("row_id", "page_no")
        )
        write_table(duplicates.drop("origin"), out_dir, "repeated_pages")
        return cache.read()

    _, merged = run_concurrently(spark, write_rejected_downloads, merge_downloads)
    fetch_id = when(~is_stored(), col("row_id")).alias("fetch_id")
    return merged.select("url", "origin", fetch_id, "fetched_at", "payload")


def _merged_sql(cached_sql: str) -> str:
    return f"""
SELECT url, 'stored' AS origin, NULL::BIGINT AS fetch_id, fetched_at, payload FROM {cached_sql}
UNION ALL
SELECT url, 'fetched', fetch_id, fetched_at, payload FROM {sql.parsed_pages("fetched_pages")}
WHERE usable AND url NOT IN (SELECT url FROM {cached_sql})
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_id) = 1
"""


MERGE_RESPONSES_SQL = _merged_sql(_CACHED_SQL)


def _fetched_before(cutoff: str | None) -> Column:
    if cutoff is None:
        return lit(True)
    cutoff_time = datetime.fromisoformat(cutoff)
    return col("fetched_at") < cutoff_time.replace(tzinfo=cutoff_time.tzinfo or UTC)


def harvest_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_pages: int = MAX_PAGES,
    cutoff: str | None = None,
) -> DataFrame:
    """Extract the cases from each harvest's first pages, checking the cache before the downloads.

    Newly stored pages are ingested into the ``responses`` cache table, followed by the downloads
    that a harvest visits, so later runs can reuse them. Links are followed through the
    ``page_links`` index, and only visited pages are decoded. ``from_cache`` flags stored pages.
    Pages stored at or after ``cutoff`` (ISO 8601, UTC by default) are ignored.
    """
    out_dir = out_dir or new_scratch_path(spark, "cache")
    is_before_cutoff = _fetched_before(cutoff)
    cache = ResponseCache(spark, out_dir)
    downloads = scan_table(spark, data_dir, "fetched_pages")
    cache.store(scan_table(spark, data_dir, "case_pages").filter(is_before_cutoff))
    entries = cache.entries().filter(is_before_cutoff | ~is_stored())
    links = responses.resolve_links_by_url(
        entries.unionByName(to_cache_entries(downloads, FETCHED)), out_dir
    )
    harvests = scan_table(spark, data_dir, "harvests")
    visits = materialize(responses.limit_page_chain(harvests, links, max_pages))

    visited_entries = shuffle_join(links, visits.select("url").distinct(), "url")
    visited_entries = materialize(visited_entries.select("url", *ENTRY_ID_COLUMNS))
    cache.add_downloads(downloads, visited_entries, under_stored_pages=True)
    pages = filter_by_ids(cache.entries(), visited_entries.select(ENTRY_ID_COLUMNS))
    flagged_pages = pages.select("url", is_stored().alias("from_cache"), "payload")
    cases = materialize(project_cases(scan_case_pages(flagged_pages)))
    return fan_out_join(visits, cases, "url").select(
        *_CASE_KEY_COLUMNS, "from_cache", *_CASE_VALUE_COLUMNS
    )


def _first_visits_sql(pages: str) -> str:
    return f"""
WITH RECURSIVE links AS MATERIALIZED (SELECT url, next_url FROM {sql.parsed_pages(pages)} WHERE usable),
visits AS (
    SELECT harvest_id, 1 AS step, url, next_url FROM harvests JOIN links ON url = start_url
    UNION ALL
    SELECT harvest_id, step + 1, l.url, l.next_url FROM visits v JOIN links l ON l.url = v.next_url
    WHERE step < {MAX_PAGES})
SELECT harvest_id, step, url FROM visits
"""


def _harvested_sql(cached_sql: str) -> str:
    return f"""
WITH merged AS MATERIALIZED ({_merged_sql(cached_sql)})
SELECT harvest_id, step, pos, origin = 'stored' AS from_cache, case_name, case_abbr, decision_date,
       court_abbr, body
FROM ({_first_visits_sql("merged")}) JOIN {sql.page_cases("merged")} USING (url)
"""


HARVEST_CASES_SQL = _harvested_sql(_CACHED_SQL)


def reharvest_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = REHARVEST_CUTOFF,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """Diff each harvest's cases before and after including the pages stored since ``cutoff``.

    All harvests run twice on one cache: first with the pages stored before ``cutoff``, then with
    all pages. The results are saved as ``first_harvest`` and ``second_harvest``. Each position in a
    harvest is returned with its latest case and an ``outcome`` of ``added``, ``removed``,
    ``changed`` or ``kept``. Cases are compared by SHA-256 digest to avoid shuffling their bodies.
    """
    out_dir = out_dir or new_scratch_path(spark, "cache")

    def run_harvest(table_name: str, run_cutoff: str | None) -> DataFrame:
        cases = harvest_cases(spark, data_dir, out_dir, max_pages, run_cutoff)
        return write_table(cases, out_dir, table_name).select(
            *(*_CASE_KEY_COLUMNS, "case_abbr", "decision_date"),
            length("body").cast("long").alias("body_chars"),
            unhex(sha2(to_json(struct(_CASE_VALUE_COLUMNS)), 256)).alias("digest"),
        )

    old_cases = run_harvest("first_harvest", cutoff)
    new_cases = run_harvest("second_harvest", None)
    diff = diff_by_key(old_cases, new_cases, _CASE_KEY_COLUMNS).withColumn(
        "last", coalesce("new", "old")
    )
    return diff.select(*_CASE_KEY_COLUMNS, "outcome", "last.*").drop("digest")


_EARLY_PAGES_SQL = _cached_sql(
    f"epoch_us(fetched_at) < epoch_us(TIMESTAMPTZ '{REHARVEST_CUTOFF}')"
)

REHARVEST_CHANGES_SQL = f"""
SELECT harvest_id, step, pos,
       CASE WHEN a.pos IS NULL THEN 'added' WHEN b.pos IS NULL THEN 'removed'
            WHEN {" OR ".join(f"a.{name} IS DISTINCT FROM b.{name}" for name in _CASE_VALUE_COLUMNS)}
            THEN 'changed' ELSE 'kept' END AS outcome,
       if(b.pos IS NULL, a.case_abbr, b.case_abbr) AS case_abbr,
       if(b.pos IS NULL, a.decision_date, b.decision_date) AS decision_date,
       length(if(b.pos IS NULL, a.body, b.body)) AS body_chars
FROM ({_harvested_sql(_EARLY_PAGES_SQL)}) a
FULL JOIN ({HARVEST_CASES_SQL}) b USING (harvest_id, step, pos)
"""


def limit_page_chain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_pages: int = MAX_PAGES,
) -> DataFrame:
    """List the pages that each harvest can reach using only the cache, up to ``max_pages``.

    Links are persisted in the ``page_links`` index, so a rerun parses only new pages.
    """
    harvests = scan_table(spark, data_dir, "harvests")
    return responses.limit_page_chain(
        harvests, _load_cached_links(spark, data_dir, out_dir), max_pages
    )


LIMIT_PAGE_CHAIN_SQL = _first_visits_sql(_CACHED_SQL)


def _build_page_links(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    """Return each cached page without its payload, joined to the cache entry for its ``next_url``.

    ``node`` is the ID of a usable page and ``next`` is the ID of the usable page it links to, so
    that iterations shuffle integers instead of URLs.
    """
    pages = _load_cached_links(spark, data_dir, out_dir).select(
        "url",
        when(is_usable(), col("row_id")).alias("node"),
        "next_url",
        col("n_cases").alias("weight"),
    )
    targets = pages.select("url", "node", lit(True)).toDF(
        "next_url", "next", "next_cached"
    )
    return materialize(lookup_join(pages, targets, "next_url", "left"))


def number_page_chains(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Number each harvest's cached pages in link order, with no limit on chain length.

    A chain ends before a page that is missing, unusable or already visited by that harvest. Links
    are persisted in the ``page_links`` index.
    """
    pages = _build_page_links(spark, data_dir, out_dir).dropna(subset="node")
    node_ids = pages.select("url", "node")
    harvests = scan_table(spark, data_dir, "harvests").toDF("walk", "url")
    visits = lookup_join(
        walk_chains(lookup_join(harvests, node_ids, "url"), pages), node_ids, "node"
    )
    return visits.select("walk", col("step").cast("int"), "url", "node").toDF(
        "harvest_id", "step", "url", "page_no"
    )


_WALKS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT url, page_no, next_url, json_array_length(doc, '$.results') AS n_cases
    FROM {sql.parsed_pages(_CACHED_SQL)} WHERE usable),
visits AS (
    SELECT harvest_id, 1 AS step, links.*, [page_no] AS seen
    FROM harvests JOIN links ON url = start_url
    UNION ALL
    SELECT harvest_id, step + 1, l.*, list_append(seen, l.page_no)
    FROM visits v JOIN links l ON l.url = v.next_url WHERE NOT list_contains(seen, l.page_no))
"""

NUMBER_PAGE_CHAINS_SQL = (
    f"{_WALKS_SQL} SELECT harvest_id, step, url, page_no FROM visits"
)


def harvest_resume_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report the length of each harvest's cached chain, why it ends, and where to resume it.

    ``status`` is ``complete`` or ``loop``, or else ``missing`` or ``unusable`` with a
    ``resume_url``. Each page is aggregated once, regardless of how many harvests visit it. Links
    are persisted in the ``page_links`` index.
    """
    pages = _build_page_links(spark, data_dir, out_dir)
    usable_pages = pages.dropna(subset="node")
    chains = summarize_chains(usable_pages.select("node", "next", "weight"))
    last_pages = usable_pages.select(
        col("node").alias("last"), "next_url", "next_cached"
    )
    chain_summaries = lookup_join(chains, last_pages, "last", "left")
    first_pages = pages.select("url", "node", lit(True)).toDF(
        "start_url", "node", "cached"
    )
    harvests = scan_table(spark, data_dir, "harvests")
    harvest_starts = lookup_join(harvests, first_pages, "start_url", "left")

    def get_stop_reason(cached_col):
        return when(col(cached_col), "unusable").otherwise("missing")

    status = (
        when(isnull("node"), get_stop_reason("cached"))
        .when(isnull("last"), "loop")
        .when(isnull("next_url"), "complete")
        .otherwise(get_stop_reason("next_cached"))
    )
    resume_url = when(isnull("node"), col("start_url")).otherwise(col("next_url"))
    return lookup_join(harvest_starts, chain_summaries, "node", "left").select(
        "harvest_id",
        status.alias("status"),
        resume_url.alias("resume_url"),
        coalesce("n_nodes", lit(0)).alias("n_pages"),
        coalesce("weight", lit(0)).alias("n_cases"),
    )


HARVEST_RESUME_POINTS_SQL = f"""
{_WALKS_SQL}, stops AS (
    SELECT harvest_id, count(step) AS n_pages, coalesce(sum(n_cases), 0)::BIGINT AS n_cases,
           CASE WHEN count(step) = 0 THEN start_url ELSE arg_max_null(next_url, step) END AS stop
    FROM harvests LEFT JOIN visits USING (harvest_id) GROUP BY harvest_id, start_url)
SELECT harvest_id,
       CASE WHEN stop IS NULL THEN 'complete' WHEN stop IN (SELECT url FROM links) THEN 'loop'
            WHEN stop IN (SELECT url FROM case_pages) THEN 'unusable' ELSE 'missing' END AS status,
       CASE WHEN stop NOT IN (SELECT url FROM links) THEN stop END AS resume_url, n_pages, n_cases
FROM stops
"""


def harvest_date_coverage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the date ranges covered by cached harvests per jurisdiction, and the gaps between them.

    A harvest covers every day from the earliest to the latest valid calendar date on its pages for
    a jurisdiction. ``n_harvests`` counts the harvests that overlap a range, and is 0 for a gap.
    Links are persisted in the ``page_links`` index.
    """
    links = _build_page_links(spark, data_dir, out_dir).dropna(subset="node")
    harvests = scan_table(spark, data_dir, "harvests").groupBy(
        col("start_url").alias("url")
    )
    start_nodes = materialize(
        shuffle_join(harvests.count(), links.select("url", "node"), "url")
    )
    start_nodes = start_nodes.withColumn("walk", col("node"))
    epoch_days = transform(
        "results", lambda case: unix_date(calendar_day(case["decision_date"]))
    )
    pages = parse_pages(scan_table(spark, data_dir, "case_pages"), [DATE])
    date_ranges = pages.select(
        "page_no", "jurisdiction", array_min(epoch_days), array_max(epoch_days) + 1
    )
    date_ranges = materialize(
        date_ranges.toDF("node", "jurisdiction", "start", "end")
    ).dropna(subset="start")
    intervals = (
        lookup_join(walk_chains(start_nodes, links), date_ranges, "node")
        .groupBy("walk", "jurisdiction")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    return _compute_coverage_intervals(
        lookup_join(intervals, start_nodes.select("walk", "count"), "walk")
    )


def _compute_coverage_intervals(intervals: DataFrame) -> DataFrame:
    """Find coverage and gaps with a sweep line over ``[start, end)`` ranges of ``count`` harvests."""
    n_started = when(col("day") == col("start"), col("count")).otherwise(0)
    day_window = Window.partitionBy("jurisdiction").orderBy("day")
    coverage_changed = ~col("covered").eqNullSafe(lag("covered").over(day_window))
    return (
        intervals.withColumn("day", explode(array("start", "end")))
        .groupBy("jurisdiction", "day")
        .agg(
            F.sum(n_started).alias("n"),
            F.sum(2 * n_started - col("count")).alias("change"),
        )
        .withColumn("covered", F.sum("change").over(day_window) > 0)
        .withColumn("until", lead("day").over(day_window) - 1)
        .withColumn("run", count_if(coverage_changed).over(day_window))
        .groupBy("jurisdiction", "run", "covered")
        .agg(
            date_from_unix_date(F.min("day")).alias("first_day"),
            date_from_unix_date(F.max("until")).alias("last_day"),
            F.sum("n").alias("n_harvests"),
        )
        .dropna(subset="last_day")
        .select("jurisdiction", "first_day", "last_day", "covered", "n_harvests")
    )
