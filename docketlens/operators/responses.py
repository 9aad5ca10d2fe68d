"""The response cache and its link index.

An *entry* is a response identified by ``origin`` and ``row_id``: ``stored`` with a page number, or
``fetched`` with a download id. For a given url, stored pages take precedence over downloads, and
ties go to the lowest id. This precedence is fixed, so cache results depend only on which entries
were submitted, not on their arrival order.

An id is assumed to always identify the same response. Ranking, selection and link traversal run
without the payloads, which are only ever read in place.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from docketlens.operators.arrivals import find_unprocessed_rows
from docketlens.operators.chains import walk_chains
from docketlens.operators.in_place import filter_by_bitmap, filter_by_ids
from docketlens.operators.joins import find_missing_keys, lookup_join
from docketlens.operators.screening import prefilter_by_keys
from docketlens.sources.batch_log import FULL_BATCH_BYTES, BatchLog
from docketlens.sources.case_pages import is_usable, parse_pages, filter_usable_pages
from docketlens.sources.workspace import materialize, materialize_with_metrics

STORED, FETCHED = "stored", "fetched"
ENTRY_ID_COLUMNS = ["origin", "row_id"]

_REQUESTED = "asked"
_ID_SCHEMA = "origin string, row_id bigint"
_ENTRY_SCHEMA = f"url string, {_ID_SCHEMA}, fetched_at timestamp, payload string"
_LINK_SCHEMA = f"url string, {_ID_SCHEMA}, verdict string, next_url string, n_cases int"


def to_cache_entries(pages: DataFrame, origin: str) -> DataFrame:
    """Convert ``case_pages`` rows to stored entries, or ``fetched_pages`` rows to fetched ones."""
    row_id = col("page_no" if origin == STORED else "fetch_id").alias("row_id")
    return pages.select(
        "url", lit(origin).alias("origin"), row_id, "fetched_at", "payload"
    )


def is_stored() -> Column:
    """Return whether an entry is a stored page."""
    return col("origin") == STORED


def _precedence_key() -> Column:
    return struct((~is_stored()).alias("is_download"), "row_id")


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the highest-precedence entry for each url. Expects entries without payloads."""
    best = min_by(struct(entries.drop("url").columns), _precedence_key()).alias("best")
    return entries.groupBy("url").agg(best).select("url", "best.*")


def _keys(entries: DataFrame) -> DataFrame:
    return entries.select("url", *ENTRY_ID_COLUMNS)


def _find_superseded_ids(keys: DataFrame) -> DataFrame | None:
    """Return the ids of entries superseded by another with the same url, or None if none are."""
    worst = max_by(struct(*ENTRY_ID_COLUMNS), _precedence_key()).alias("worst")
    url_stats = keys.groupBy("url").agg(
        F.min(_precedence_key()).alias("best"), worst, count("*").alias("n")
    )
    duplicate_urls, metrics = materialize_with_metrics(
        url_stats.filter(col("n") > 1), most_rivals=F.max("n")
    )
    if not metrics["most_rivals"]:
        return None
    if metrics["most_rivals"] == 2:
        return duplicate_urls.select("worst.*")
    return (
        lookup_join(keys, duplicate_urls, "url")
        .filter(_precedence_key() != col("best"))
        .select(ENTRY_ID_COLUMNS)
    )


def _min_row_ids_by_url(requested: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each requested url's minimum ``row_id`` per origin: ``asked, stored, fetched``.

    Entries are prefiltered by the requested urls, so the shuffle scales with the request rather
    than with the number of entries.
    """
    candidates = prefilter_by_keys(_keys(entries), requested, "url")
    combined = candidates.union(requested.select("url", lit(_REQUESTED), "row_id"))
    min_ids = (
        F.min(when(col("origin") == origin, col("row_id"))).alias(origin)
        for origin in (_REQUESTED, STORED, FETCHED)
    )
    return combined.groupBy("url").agg(*min_ids).filter(isnotnull(_REQUESTED))


class ResponseCache:
    """A cache backed by a folder's ``responses`` table, where stored pages override downloads.

    Entries are immutable and appended in atomic batches, so an interrupted run loses nothing and a
    rerun adds only what is missing. Superseded entries are not deleted. The batch that introduces a
    conflict records the superseded id in ``hidden_responses``, so readers need not rank entries or
    shuffle urls. Those ids take effect when their batch is committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._entry_log = partial(BatchLog, spark, folder, "responses", _ENTRY_SCHEMA)
        self._hidden_log = partial(
            BatchLog, spark, folder, "hidden_responses", _ID_SCHEMA
        )
        self._links = _open_link_log(spark, folder)

    def _snapshot(self) -> tuple[BatchLog, BatchLog]:
        """Return the entry and hidden-id logs as of the same batch, ignoring concurrent appends."""
        next_batch = self._entry_log().next_batch()
        return self._entry_log(next_batch), self._hidden_log(next_batch)

    @staticmethod
    def _visible(entries: DataFrame, hidden_log: BatchLog) -> DataFrame:
        return (
            filter_by_ids(entries, hidden_log.read(), listed=False)
            if hidden_log.next_batch()
            else entries
        )

    def entries(self) -> DataFrame:
        """Return all current stored and fetched entries, including hidden ones."""
        return self._entry_log().read()

    def read(self) -> DataFrame:
        """Return the highest-precedence entry for each url."""
        entry_log, hidden_log = self._snapshot()
        return self._visible(entry_log.read(), hidden_log)

    def hidden_entries(self) -> DataFrame:
        """Return the entries superseded by another entry with the same url."""
        entry_log, hidden_log = self._snapshot()
        entries = entry_log.read()
        return (
            filter_by_ids(entries, hidden_log.read())
            if hidden_log.next_batch()
            else entries.limit(0)
        )

    def _append(self, entries: DataFrame, hidden_ids: DataFrame | None) -> None:
        batch_id = self._entry_log().next_batch()
        hidden_log = self._hidden_log()
        if hidden_ids is not None:
            hidden_log.append(hidden_ids, batch_id)
        elif hidden_log.next_batch() > batch_id:
            # Clear hidden ids left by an interrupted run that never committed this batch's entries.
            hidden_log.append(entries.limit(0), batch_id)
        self._entry_log().append(entries, batch_id)

    def store(self, case_pages: DataFrame) -> None:
        """Append pages whose page numbers are not yet cached, including unusable pages."""
        incoming, (entry_log, hidden_log) = (
            to_cache_entries(case_pages, STORED),
            self._snapshot(),
        )
        if not entry_log.next_batch():
            self._append(incoming, _find_superseded_ids(_keys(incoming)))
        elif unprocessed := find_unprocessed_rows(
            incoming, entry_log.read().select(ENTRY_ID_COLUMNS)
        ):
            new_keys = materialize(_keys(unprocessed.rows))
            existing_keys = self._visible(
                prefilter_by_keys(_keys(entry_log.read()), new_keys, "url"), hidden_log
            )
            self._append(
                unprocessed.rows, _find_superseded_ids(new_keys.union(existing_keys))
            )

    def add_downloads(
        self,
        downloads: DataFrame,
        candidates: DataFrame,
        under_stored_pages: bool = False,
    ) -> None:
        """Append each url's first download in ``candidates`` if it would become the visible entry.

        With ``under_stored_pages``, also append it if only a stored page supersedes it. Payloads
        are read from ``downloads``, so ``candidates`` need not include them.
        """
        candidate_id = col(_REQUESTED)
        cached_id = col(FETCHED)
        accepted = _min_row_ids_by_url(candidates.filter(~is_stored()), self.entries())
        accepted = accepted.filter(cached_id.isNull() | (candidate_id < cached_id))
        if not under_stored_pages:
            accepted = accepted.filter(isnull(STORED))
        superseded_id = when(isnull(STORED), cached_id).otherwise(candidate_id)
        accepted, metrics = materialize_with_metrics(
            accepted.select(
                candidate_id.alias("fetch_id"), superseded_id.alias("loser")
            ),
            first=F.min("fetch_id"),
            last=F.max("fetch_id"),
            n_losers=count("loser"),
        )
        if metrics["first"] is None:
            return
        in_range = downloads.filter(
            col("fetch_id").between(metrics["first"], metrics["last"])
        )
        new_entries = to_cache_entries(
            filter_by_ids(in_range, accepted.select("fetch_id")), FETCHED
        )
        hidden_ids = (
            accepted.select(lit(FETCHED), "loser").dropna().toDF(*ENTRY_ID_COLUMNS)
        )
        self._append(
            new_entries.dropDuplicates(ENTRY_ID_COLUMNS),
            hidden_ids if metrics["n_losers"] else None,
        )

    def compact(self, full_batch_bytes: int = FULL_BATCH_BYTES) -> list[str]:
        """Compact small batches in the cache and link index; return the folders no longer read."""
        logs = *self._snapshot(), self._links
        for log in logs:
            log.compact(full_batch_bytes)
        return [folder for log in logs for folder in log.unread_folders()]


def _open_link_log(spark: SparkSession, folder: str) -> BatchLog:
    return BatchLog(spark, folder, "page_links", _LINK_SCHEMA)


def index_links(entries: DataFrame, folder: str) -> DataFrame:
    """Return each distinct entry with ``verdict, next_url, n_cases`` in place of its payload.

    Results are persisted in the folder's ``page_links`` table, so each payload is parsed only by
    the first job that needs it.
    """
    link_log = _open_link_log(entries.sparkSession, folder)

    def append_links(new_entries: DataFrame) -> None:
        n_cases = array_size("results").alias("n_cases")
        links = parse_pages(new_entries).select(
            "url", *ENTRY_ID_COLUMNS, "verdict", "next_url", n_cases
        )
        link_log.append(links.distinct())

    if not link_log.next_batch():
        append_links(entries)
        return link_log.read()
    if unprocessed := find_unprocessed_rows(
        entries, link_log.read().select(ENTRY_ID_COLUMNS)
    ):
        append_links(unprocessed.rows)
    return filter_by_bitmap(link_log.read(), entries.select(ENTRY_ID_COLUMNS))


def resolve_links_by_url(entries: DataFrame, folder: str) -> DataFrame:
    """Return the highest-precedence ``index_links`` row per url, ignoring unusable downloads."""
    return materialize(
        deduplicate_entries(
            index_links(entries, folder).filter(is_stored() | is_usable())
        )
    )


def find_uncached_downloads(downloads: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the first usable download of each url that has no stored page.

    The output columns are ``url, fetch_id, fetched_at, payload``.
    """
    first_downloads = (
        filter_usable_pages(downloads)
        .groupBy("url")
        .agg(F.min("fetch_id").alias("fetch_id"))
    )
    uncached_ids = materialize(
        find_missing_keys(materialize(first_downloads), pages, "url").select("fetch_id")
    )
    uncached = filter_by_ids(downloads, uncached_ids).dropDuplicates(["fetch_id"])
    return uncached.select("url", "fetch_id", "fetched_at", "payload")


def lookup_responses(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with ``is_hit`` and its cache entry, which is null on a miss.

    Hits are resolved from urls alone, so payloads are never shuffled and are not read for misses.
    """
    min_ids = _min_row_ids_by_url(
        urls.select("url", lit(0).cast("long").alias("row_id")), entries
    )
    origin = when(isnotnull(STORED), STORED).when(isnotnull(FETCHED), FETCHED)
    resolved = min_ids.select("url", origin, coalesce(STORED, FETCHED)).toDF(
        "url", *ENTRY_ID_COLUMNS
    )
    resolved = materialize(resolved)
    hits = filter_by_ids(
        entries, resolved.select(ENTRY_ID_COLUMNS).dropna()
    ).withColumn("is_hit", lit(True))
    misses = resolved.filter(isnull("row_id")).withColumn("is_hit", lit(False))
    return hits.unionByName(misses, allowMissingColumns=True)


def limit_page_chain(
    harvests: DataFrame, resolved_links: DataFrame, max_pages: int
) -> DataFrame:
    """Return ``harvest_id, step, url`` for up to ``max_pages`` pages from each start url.

    Traversal follows the output of ``resolve_links_by_url`` and stops before a url with no usable
    response. Cycles are followed up to the limit.
    """
    edges = (
        resolved_links.filter(is_usable())
        .select("url", "next_url")
        .toDF("node", "next")
    )
    start_nodes = harvests.select("harvest_id", "start_url").toDF("walk", "node")
    visits = walk_chains(start_nodes, edges, max_pages)
    return lookup_join(visits, edges.select("node"), "node", "left_semi").select(
        col("walk").alias("harvest_id"),
        col("step").cast("int"),
        col("node").alias("url"),
    )
