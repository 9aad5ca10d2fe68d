"""Streaming jobs over pages: case ingestion, response caching and quota tracking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    trunc,
)

from docketlens.functions.dates import to_utc_date
from docketlens.operators.joins import shuffle_join
from docketlens.operators.loading import (
    REJECTED_PAGES_SCHEMA,
    decode_pages,
    rejected_pages,
    resolve_case_court,
)
from docketlens.operators.responses import find_uncached_downloads
from docketlens.operators.screening import prefilter_by_keys
from docketlens.plans import shared_sql as sql
from docketlens.sources.case_pages import (
    OPINIONS_WITHOUT_TEXT,
    is_usable,
    get_opinions,
    parse_pages,
)
from docketlens.sources.incremental import AppendTable, UpsertTable, upsert_by
from docketlens.sources.tables import scan_table, get_table_path
from docketlens.sources.workspace import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    release,
)
from docketlens.streaming.runner import run_available_now, read_stream

_LOADED_CASES_SCHEMA = (
    "page_no bigint, pos int, case_name string, case_abbr string, decision_date string, "
    "court_id bigint, body string"
)
_CACHE_UPDATES_SCHEMA = (
    "url string, fetch_id bigint, fetched_at timestamp, payload string, batch int"
)
_DOWNLOADS_SCHEMA = (
    "fetch_id bigint, account string, day date, failed boolean, n_full_cases int"
)
_USAGE_SCHEMA = (
    "account string, day date, n_fetches bigint, n_failed bigint, n_full_cases bigint, "
    "over_quota boolean, month date"
)


def stream_load_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the cases from incoming pages to ``loaded_cases``, resolving each one's court.

    Cases are keyed by page and position, which are independent of arrival order. Unusable pages go
    to ``unloaded_pages``. Returns all cases loaded so far.
    """
    out_dir = out_dir or new_scratch_path(spark, "stream")
    cases = AppendTable(spark, out_dir, "loaded_cases", _LOADED_CASES_SCHEMA)
    rejected = AppendTable(spark, out_dir, "unloaded_pages", REJECTED_PAGES_SCHEMA)

    def load_batch(pages: DataFrame, batch_id: int) -> None:
        page_metadata, decoded = decode_pages(pages)
        rejected.append(rejected_pages(page_metadata), batch_id)
        cases.append(
            resolve_case_court(decoded, scan_table(spark, data_dir, "courts")), batch_id
        )
        release(decoded)

    run_available_now(
        read_stream(spark, data_dir, "case_pages"), out_dir, "loaded_cases", load_batch
    )
    return cases.read().drop("batch")


STREAM_LOAD_CASES_SQL = f"""
SELECT page_no, pos, case_name, case_abbr, decision_date, court_id, body FROM {sql.loaded_cases()}
"""


def stream_response_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the first usable download of each uncached URL into ``cache_additions``.

    First means the lowest ``fetch_id``, so a late row can replace an existing one. A URL stays in
    the partition of the batch that inserted it, so old partitions are rewritten only for such
    corrections. The table itself serves as the streaming state. Returns all additions so far.
    """
    out_dir = out_dir or new_scratch_path(spark, "stream")
    additions = UpsertTable(
        spark, out_dir, "cache_additions", _CACHE_UPDATES_SCHEMA, "batch"
    )

    def update_cache(downloads: DataFrame, batch_id: int) -> None:
        if additions.finish(batch_id):
            return
        uncached = materialize(
            find_uncached_downloads(
                downloads, scan_table(spark, data_dir, "case_pages")
            )
        )
        existing = additions.read().select(
            "url", col("fetch_id").alias("held_id"), "batch"
        )
        changes = (
            shuffle_join(
                uncached, prefilter_by_keys(existing, uncached, "url"), "url", "left"
            )
            .filter(isnull("held_id") | (col("fetch_id") < col("held_id")))
            .fillna(batch_id, "batch")
        )
        additions.upsert(changes, batch_id, upsert_by("url"))

    run_available_now(
        read_stream(spark, data_dir, "fetched_pages"),
        out_dir,
        "cache_additions",
        update_cache,
    )
    return additions.read().drop("batch")


STREAM_RESPONSE_CACHE_SQL = f"""
SELECT url, fetch_id, fetched_at, payload FROM {sql.parsed_pages("fetched_pages")}
WHERE usable AND url NOT IN (SELECT url FROM case_pages)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_id) = 1
"""


def stream_daily_quota(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, allowance: int = 500
) -> DataFrame:
    """Maintain download and full-text case counts per account and UTC day in ``daily_usage``.

    Redelivered rows are deduplicated however late they arrive, so IDs must be retained forever.
    Instead of using the state store, downloads are logged without payloads to the ``downloads``
    table, and each batch reaggregates only the day partitions it touches. Returns the usage table.
    """
    out_dir = out_dir or new_scratch_path(spark, "stream")
    log_path = get_table_path(out_dir, "downloads")
    usage = UpsertTable(spark, out_dir, "daily_usage", _USAGE_SCHEMA, "month")

    def update_usage(downloads: DataFrame, batch_id: int) -> None:
        parsed = _parse_downloads(downloads).hint("rebalance", "day")
        parsed, metrics = materialize_with_metrics(
            parsed, days=collect_set(col("day").cast("string"))
        )
        # A replayed batch appends duplicate log rows, which distinct() removes below.
        parsed.write.partitionBy("day").mode("append").parquet(log_path)
        if not (
            partition_paths := [f"{log_path}/day={day}" for day in metrics["days"]]
        ):
            return
        download_log = (
            spark.read.schema(_DOWNLOADS_SCHEMA)
            .option("basePath", log_path)
            .parquet(*partition_paths)
        )
        counts = _aggregate_daily_usage(download_log.distinct())
        flagged = counts.withColumn("over_quota", col("n_full_cases") > allowance)
        usage.upsert(flagged, batch_id, upsert_by("account", "day"))

    run_available_now(
        read_stream(spark, data_dir, "fetched_pages"),
        out_dir,
        "daily_usage",
        update_usage,
    )
    return usage.read().drop("month")


def _parse_downloads(downloads: DataFrame) -> DataFrame:
    n_full_cases = array_size(
        F.filter("results", lambda case: get_opinions(case).isNotNull())
    )
    return parse_pages(downloads, [OPINIONS_WITHOUT_TEXT]).select(
        "fetch_id",
        "account",
        to_utc_date("fetched_at").alias("day"),
        (~is_usable()).alias("failed"),
        coalesce(n_full_cases, lit(0)).alias("n_full_cases"),
    )


def _aggregate_daily_usage(download_log: DataFrame) -> DataFrame:
    return download_log.groupBy(
        "account", "day", trunc("day", "month").alias("month")
    ).agg(
        count("*").alias("n_fetches"),
        count_if("failed").alias("n_failed"),
        F.sum("n_full_cases").alias("n_full_cases"),
    )


STREAM_DAILY_QUOTA_SQL = f"""
WITH downloads AS (SELECT DISTINCT * FROM fetched_pages),
full_texts AS (SELECT fetch_id, count(body) AS n FROM {sql.page_cases("downloads")} GROUP BY ALL)
SELECT account, make_timestamp(epoch_us(fetched_at))::DATE AS day, count(*) AS n_fetches,
       count(*) FILTER (NOT usable) AS n_failed, coalesce(sum(n), 0)::BIGINT AS n_full_cases,
       coalesce(sum(n), 0) > 500 AS over_quota
FROM {sql.parsed_pages("downloads")} LEFT JOIN full_texts USING (fetch_id) GROUP BY ALL
"""
