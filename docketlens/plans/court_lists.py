"""Jobs that process all saved revisions of the court list."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, min_by, posexplode, when

from docketlens.operators.joins import shuffle_join
from docketlens.operators.ordering import find_runs, number_rows
from docketlens.plans import shared_sql as sql
from docketlens.plans.inputs import scan_court_pages
from docketlens.sources import html_tables
from docketlens.sources.court_list import LIST_CSS_CLASS, scan_court_lists
from docketlens.sources.workspace import materialize


def extract_html_table(
    spark: SparkSession, data_dir: str, css_class: str = LIST_CSS_CLASS
) -> DataFrame:
    """Extract the cells of every non-header row from each page's first table with ``css_class``."""
    pages = scan_court_pages(spark, data_dir).select("url", "html")
    return html_tables.extract_html_table(pages, css_class)


EXTRACT_HTML_TABLE_SQL = f"SELECT url, row_pos, cells FROM {sql.LIST_ROWS}"


def scrape_court_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every saved list into raw court records, deriving the state from the court name."""
    return scan_court_lists(scan_court_pages(spark, data_dir).select("url", "html"))


SCRAPE_COURT_LISTS_SQL = f"SELECT * EXCLUDE (revised_at) FROM {sql.COURT_RECORDS}"


def _scan_court_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``url, revised_at, citation, judges`` from a page's first complete row per citation."""
    return (
        scan_court_lists(scan_court_pages(spark, data_dir))
        .filter(isnotnull("judges") & (col("citation") != ""))
        .groupBy("url", "revised_at", "citation")
        .agg(min_by("judges", "row_pos").alias("judges"))
    )


_SIGHTINGS_SQL = f"""
sightings AS MATERIALIZED (
    SELECT citation, revised_at, url, arg_min(judges, row_pos) AS judges FROM {sql.COURT_RECORDS}
    WHERE judges IS NOT NULL AND citation <> '' GROUP BY ALL)"""


def court_list_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each court's judge count across revisions of the list.

    A court's snapshot is the first complete row with its citation on a page. Returns one row per
    run of consecutive snapshots with the same ``judges``, valid until the next run begins.
    """
    snapshots = _scan_court_snapshots(spark, data_dir)
    return find_runs(snapshots, "citation", "judges", ["revised_at", "url"]).select(
        "citation",
        col("run").cast("int").alias("version"),
        "judges",
        col("start").alias("valid_from"),
        col("end").alias("valid_to"),
        col("n_rows").alias("n_sightings"),
    )


COURT_LIST_HISTORY_SQL = f"""
WITH {_SIGHTINGS_SQL},
changes AS (
    SELECT *, judges IS DISTINCT FROM lag(judges) OVER (
        PARTITION BY citation ORDER BY revised_at, url) AS changed FROM sightings),
runs AS (
    SELECT citation, version, judges, min(revised_at) AS valid_from, count(*) AS n_sightings
    FROM (SELECT *, (count_if(changed) OVER (
              PARTITION BY citation ORDER BY revised_at, url))::INTEGER AS version FROM changes)
    GROUP BY ALL)
SELECT citation, version, judges, valid_from,
       lead(valid_from) OVER (PARTITION BY citation ORDER BY version) AS valid_to, n_sightings
FROM runs
"""


def court_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the courts that each revision of the list ``added`` or ``removed``.

    Removing a citation leaves its cases without a court at the next load. Pages with no courts
    are skipped, and the earliest revision yields no changes because it has no predecessor.
    """
    snapshots = materialize(_scan_court_snapshots(spark, data_dir).drop("judges"))
    pages = snapshots.select("url", "revised_at").distinct()
    revisions = number_rows(pages, ["revised_at", "url"], "revision")

    # Each snapshot counts +1 in its own revision and -1 in the next. A nonzero sum is a change.
    current_and_next = posexplode(array(col("revision"), col("revision") + 1))
    changes = (
        shuffle_join(snapshots.drop("revised_at"), revisions, "url")
        .select("citation", current_and_next.alias("is_next", "revision"))
        .groupBy("revision", "citation")
        .agg(F.sum(1 - 2 * col("is_next")).alias("balance"))
        .filter((col("balance") != 0) & (col("revision") > 1))
    )
    change_type = when(col("balance") > 0, "added").otherwise("removed")
    return shuffle_join(changes, revisions, "revision").select(
        "url", "revised_at", "citation", change_type.alias("change")
    )


COURT_LIST_CHANGES_SQL = f"""
WITH {_SIGHTINGS_SQL},
lists AS (
    SELECT url, revised_at, list(citation) AS listed,
           lag(list(citation)) OVER (ORDER BY revised_at, url) AS earlier
    FROM sightings GROUP BY url, revised_at)
SELECT url, revised_at, citation,
       CASE WHEN list_contains(listed, citation) THEN 'added' ELSE 'removed' END AS change
FROM (SELECT *, unnest(listed || earlier) AS citation FROM lists)
WHERE list_contains(listed, citation) <> list_contains(earlier, citation)
"""
