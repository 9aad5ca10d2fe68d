"""Cluster near-duplicate documents with an inverted-index join on their MinHash signatures.

1. Documents with identical shingle sets are deduplicated to one *representative*.
2. Each representative is indexed under every (coordinate, value) pair of its signature. Near
   duplicates share at least T posting lists, so prefix filtering skips a document's T - 1 longest:
   with lists sorted by ascending length, the first one a pair shares is in both *prefixes*.
3. The prefix lists are split into tiles of bounded size. Within a tile, a document's earlier lists
   are merged and their members skipped, so each pair is compared only in its first shared list.
   The remaining lists are probed through the two signatures, and pairs with at least T collisions
   become candidates (Li, Lu and Lu, "Efficient merging and filtering algorithms", ICDE 2008).
4. Candidates are verified on their full shingle sets, and the resulting edges merge components.

A cluster of n near duplicates has n * n pairs but needs only n edges. Steps 3 and 4 therefore run
in passes of increasing *effort*, each considering only pairs that are not yet connected. A list is
*fully joined* once few enough of its members lie outside its largest component. Until then it is at
most *sampled*, which connects most of a cluster at a fixed cost per member. A document leaves a
list only when all its pairs there are resolved, and the passes end when no list has a pair left.

Pages generated from one template fill long lists without being near duplicates, so sampling never
connects them. For members of lists that stay long, we therefore count the shingles shared with any
other component. A document that shares too few to match a text of its own size can only be the
*larger* of a matching pair, so two such documents are never paired.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_size,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from docketlens.llm.batches import make_text_udf
from docketlens.llm.minhash import (
    PAIR_COLUMNS,
    SKETCH_COLUMNS,
    SimilarityConfig,
    hash_shingles,
    propose_pairs,
    sketch_texts,
)
from docketlens.operators.frames import create_literal_df, union_all
from docketlens.operators.graphs import connected_components
from docketlens.operators.joins import fan_out_join, lookup_join, shuffle_join
from docketlens.operators.ordering import top_per_group
from docketlens.operators.sizing import broadcast_if_small, shuffle_partitions
from docketlens.sources.workspace import materialize, materialize_with_metrics, release

DEFAULT_SIMILARITY = SimilarityConfig()
BLOCK_DOCUMENTS = 256

_EFFORT_GROWTH = 16
# Fully joined lists with many probes use wider blocks: a few large tiles replicate fewer members.
_WIDENING = 8
# A cluster's posting lists have mostly the same members, so a sample finds as much as all of them.
_SCOUTED_ONE_IN = 4
# Building a broadcast holds this many copies at once, which is costly for texts few pairs need.
_TEXT_COPIES = 4
# Every task may emit pairs for one large component, so pre-rank them in salted buckets.
_RANKING_SHARES = 8


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's sketch. The ``row`` id is only ever read from the materialized table."""
    sketch = make_text_udf(SKETCH_COLUMNS, lambda: partial(sketch_texts, similarity))(
        "text"
    )
    sketches = documents.select("doc_id", "text_hash", sketch.alias("sketch"))
    row_id = monotonically_increasing_id().alias("row")
    return materialize(sketches.select(row_id, "doc_id", "text_hash", "sketch.*"))


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Select one ``row`` per ``doc_id`` and map it to the lowest id with the same shingles."""
    version = struct("n_shingles", "text_hash", "fingerprint", "row")
    unique_docs = materialize(
        sketches.groupBy("doc_id")
        .agg(F.max(version).alias("version"), count("*").alias("n_rows"))
        .select("doc_id", "n_rows", "version.*")
    )
    groups = unique_docs.filter(col("n_shingles") > 0).groupBy("fingerprint")
    sizes = groups.agg(
        F.min("doc_id").alias("representative"), count("*").alias("n_copies")
    )
    duplicates = materialize(sizes.filter(col("n_copies") > 1).drop("n_copies"))
    mapping = lookup_join(unique_docs, duplicates, "fingerprint", "left").drop(
        "fingerprint"
    )
    mapping = materialize(
        mapping.withColumn("representative", nvl("representative", "doc_id"))
    )
    release(unique_docs, duplicates)
    return mapping


def _build_prefixes(signatures: DataFrame, min_collisions: int) -> DataFrame:
    """Return each ``doc_id`` with shared posting lists in its prefix, and those lists' ``keys``."""
    postings = signatures.select("doc_id", explode("signature").alias("key"))
    # Materialize so this shares no shuffle with the join, letting Spark split its skewed keys.
    list_sizes = materialize(postings.groupBy("key").count().filter(col("count") > 1))
    prefix_length = array_size("lists") - (min_collisions - 1)
    prefixes = materialize(
        shuffle_join(postings, list_sizes, "key")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("count", "key"))).alias("lists"))
        .filter(prefix_length > 0)
        .select("doc_id", F.slice("lists.key", 1, prefix_length).alias("keys"))
    )
    release(list_sizes)
    return prefixes


def _side_key() -> Column:
    """Return the key shared by posting list members that need not be compared with each other."""
    return when(~col("is_larger"), col("component")).alias("side")


def _is_main_side() -> Column:
    return _side_key().eqNullSafe(col("main")).alias("is_main")


def _find_active_posting_lists(
    postings: DataFrame, probe_limit: int
) -> tuple[DataFrame, int]:
    """Return the posting lists that have multiple sides, and their maximum probe count.

    A list's largest side is its ``main`` side. All members are *targets*, and those outside the
    main side are also *probes*.
    """
    side_sizes = postings.groupBy("key", _side_key()).count()
    lists = side_sizes.groupBy("key").agg(
        F.min(struct(-col("count"), "side"))["side"].alias("main"),
        (F.sum("count") - F.max("count")).alias("n_probes"),
        F.sum("count").alias("n_targets"),
    )
    n_probes = col("n_probes")
    lists = lists.filter(n_probes > 0).withColumn("is_whole", n_probes <= probe_limit)
    lists, metrics = materialize_with_metrics(lists, n_probes=F.max(n_probes))
    return lists, metrics["n_probes"] or 0


def _mark_larger(
    postings: DataFrame,
    long_lists: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Set ``is_larger`` for members of long lists that could only match a smaller document."""
    members = lookup_join(postings, long_lists.select("key"), "key", "left_semi")
    members = materialize(members.select("doc_id", "component").distinct())
    member_texts = texts.join(broadcast_if_small(members), "doc_id")
    by_doc = member_texts.repartition(shuffle_partitions(texts.sparkSession), "doc_id")
    hashes = make_text_udf("array<bigint>", lambda: partial(hash_shingles, similarity))(
        "text"
    )
    sets = materialize(
        by_doc.dropDuplicates(["doc_id"]).withColumn("hashes", hashes).drop("text")
    )
    shingles = sets.select("doc_id", "component", explode("hashes").alias("hash"))
    is_shared = (F.min("component") < F.max("component")).alias("shared")
    shared = materialize(shingles.groupBy("hash").agg(is_shared).filter("shared"))
    # Upper bound for a match that is no smaller: it has the same size and every shared shingle.
    max_similarity = count("shared") / (2 * count("*") - count("shared"))
    grouped = lookup_join(shingles, shared, "hash", "left").groupBy("doc_id")
    flags = materialize(
        grouped.agg((max_similarity < similarity.threshold).alias("is_larger"))
    )
    flagged = lookup_join(postings.drop("is_larger"), flags, "doc_id", "left")
    flagged = materialize(flagged.fillna(False, "is_larger"))
    release(postings, long_lists, members, sets, shared, flags)
    return flagged


def _assign_tiles(members: DataFrame, block_documents: int, seed: int) -> DataFrame:
    """Return one row per member of each ``tile``, with its roles and ``earlier`` comparison groups.

    A list's probe blocks and target blocks form a grid. A fully joined list has a tile in every
    cell, and a sampled list only on the diagonal. A comparison group (``meeting``) is a fully
    joined list or a sampled tile: all its members get paired. Tiles with identical members, such as
    those from the many lists of one small cluster, are deduplicated.
    """
    is_exhaustive = col("is_whole")
    is_probe = ~_is_main_side()
    max_width = when(is_exhaustive, _WIDENING * block_documents).otherwise(
        block_documents
    )
    width = greatest(least("n_probes", max_width), lit(block_documents))
    n_columns = ceil(col("n_targets") / width)
    n_rows = when(is_exhaustive, ceil(col("n_probes") / width)).otherwise(n_columns)
    block_hash = xxhash64("key", "doc_id", lit(seed))
    cell = col("cell")
    row_start = pmod(block_hash, n_rows) * n_columns
    column = pmod(block_hash, n_columns)
    row_end = row_start + n_columns - 1
    target_cells = sequence(column, n_rows * n_columns - 1, n_columns)
    cells = (
        when(~is_exhaustive, array(row_start + column))
        .when(is_probe, array_union(target_cells, sequence(row_start, row_end)))
        .otherwise(target_cells)
    )
    member = struct(
        *("doc_id", "component", "is_larger", _is_main_side()),
        (is_probe & cell.between(row_start, row_end)).alias("is_probe"),
        (cell % n_columns == column).alias("is_target"),
    )
    group = (
        when(is_exhaustive, col("key"))
        .otherwise(xxhash64("key", "cell"))
        .alias("meeting")
    )
    return (
        members.filter(
            is_exhaustive | (xxhash64("key", lit(seed)) % _SCOUTED_ONE_IN == 0)
        )
        .withColumn("cell", explode(cells))
        .groupBy(group, "cell")
        .agg(sort_array(collect_list(member)).alias("members"))
        .withColumn("tile", xxhash64("members"))
        .repartition(shuffle_partitions(members.sparkSession), "tile")
        .groupBy("tile", "members")
        .agg(F.min("meeting").alias("meeting"))
        .select("tile", "meeting", inline("members"))
        .withColumn(
            "earlier", collect_set("meeting").over(Window.partitionBy("doc_id"))
        )
        .withColumn(
            "earlier", F.filter("earlier", lambda other: other < col("meeting"))
        )
        .drop("meeting")
    )


def _group_by_tile(tiles: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return one row per tile, with its ``members`` joined to their sketches."""
    joined = tiles.join(broadcast_if_small(sketches), "doc_id")
    members = sort_array(collect_list(struct(joined.drop("tile").columns)))
    partitioned = joined.repartition(shuffle_partitions(tiles.sparkSession), "tile")
    return partitioned.groupBy("tile").agg(members.alias("members"))


def _candidates(
    gathered: DataFrame, similarity: SimilarityConfig, effort: int
) -> DataFrame:
    """Return the top ``effort`` candidate pairs per ``component``, as ranked by ``propose_pairs``.

    Each pair has document ids ``low, high``, components ``source, target``, and a 1-based ``rank``.
    """
    schema = ", ".join(f"{name} bigint" for name in PAIR_COLUMNS)
    is_partner_higher = col("partner_component") > col("component")
    sort_keys = "choice", is_partner_higher, "n_unequal", "doc_id", "partner"
    salted_window = Window.partitionBy("component", "share").orderBy(*sort_keys)
    preranked = (
        gathered.mapInArrow(
            lambda batches: propose_pairs(similarity, effort, batches), schema
        )
        .withColumn("share", pmod(xxhash64("doc_id", "partner"), lit(_RANKING_SHARES)))
        .repartition("component", "share")
        .groupBy(*PAIR_COLUMNS[:-1], "share")
        .agg(F.min("choice").alias("choice"))
        .withColumn("rank", row_number().over(salted_window))
        .filter(col("rank") <= effort)
    )
    return top_per_group(preranked, "component", sort_keys, effort, "rank").select(
        *("component", "rank"),
        least("doc_id", "partner").alias("low"),
        greatest("doc_id", "partner").alias("high"),
        least("component", "partner_component").alias("source"),
        greatest("component", "partner_component").alias("target"),
    )


def _confirm(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify distinct pairs on their full shingle sets and return ``source, target`` per match."""

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = (
            similarity.holds_for(a.as_py(), b.as_py()) for a, b in zip(left, right)
        )
        return pa.array(matches, pa.bool_())

    def get_text(id_column: str) -> Column:
        text = when(col("doc_id") == col(id_column), col("text").cast("binary"))
        return any_value(text, ignoreNulls=True)

    pair_keys = ["low", "high", "source", "target"]
    endpoints = pairs.select(*pair_keys, explode(array("low", "high")).alias("doc_id"))
    pair_texts = texts.join(
        broadcast_if_small(endpoints.select("doc_id")), "doc_id", "left_semi"
    )
    by_pair = fan_out_join(endpoints, pair_texts, "doc_id", _TEXT_COPIES).groupBy(
        pair_keys
    )
    compared = by_pair.agg(
        is_similar(get_text("low"), get_text("high")).alias("is_link")
    )
    return compared.filter("is_link").select("source", "target")


def _with_component(
    rows: DataFrame, node_column: str, components: DataFrame
) -> DataFrame:
    labelled = lookup_join(
        rows, components.toDF(node_column, "component"), node_column, "left"
    )
    return labelled.withColumn("component", coalesce("component", node_column))


def _merge(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by the given edges."""
    edges, metrics = materialize_with_metrics(edges, n_links=count("*"))
    if metrics["n_links"]:
        existing_edges = components.toDF("source", "target")
        components = connected_components(union_all(existing_edges, edges))
        release(existing_edges)
    release(edges)
    return components


def _filter_unresolved_postings(
    members: DataFrame, pairs: DataFrame, effort: int
) -> DataFrame:
    """Drop probes that were compared with their entire list and had no candidates truncated."""
    capped = pairs.filter(col("rank") == effort).select("component", "rank")
    is_unresolved = ~col("is_whole") | _is_main_side() | isnotnull("rank")
    flagged = lookup_join(members, capped, "component", "left")
    return flagged.filter(is_unresolved).select("key", "doc_id", "is_larger")


def _find_duplicate_components(
    prefixes: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_documents: int,
) -> DataFrame:
    """Return ``node, component`` for each representative that has a near duplicate.

    Releases ``prefixes``, so the caller cannot reuse it.
    """
    components = create_literal_df(
        prefixes.sparkSession, [], "node bigint, component bigint"
    )
    postings = prefixes.select(explode("keys").alias("key"), "doc_id")
    postings = postings.withColumns(
        {"component": col("doc_id"), "is_larger": lit(False)}
    )
    effort = 1
    while True:
        # The first pass only samples, which resolves most lists before they become expensive.
        probe_limit = (effort - 1) * block_documents
        lists, max_probes = _find_active_posting_lists(postings, probe_limit)
        if effort == _EFFORT_GROWTH and max_probes > block_documents:
            long_lists = lists.filter(col("n_probes") > block_documents)
            postings = _mark_larger(postings, long_lists, texts, similarity)
            lists, max_probes = _find_active_posting_lists(postings, probe_limit)
        if not max_probes:
            release(lists, postings)
            return components

        members = materialize(lookup_join(postings, lists, "key"))
        release(lists, postings)
        tiles = _group_by_tile(
            _assign_tiles(members, block_documents, seed=effort), sketches
        )
        pairs = materialize(_candidates(tiles, similarity, effort))
        components = _merge(components, _confirm(pairs, texts, similarity))
        unresolved = _filter_unresolved_postings(members, pairs, effort)
        postings = materialize(_with_component(unresolved, "doc_id", components))
        release(members, pairs)
        effort *= _EFFORT_GROWTH


def _assign_components(
    documents: DataFrame, similarity: SimilarityConfig, block_documents: int
) -> DataFrame:
    """Return ``doc_id, n_rows, text_hash, n_shingles, component`` for each document id."""
    if not 0 < similarity.threshold <= 1 or similarity.shingle_words < 1:
        raise ValueError(
            "Shingles need a word, and the threshold must be above 0 and at most 1."
        )
    if not similarity.min_collisions():
        raise ValueError("So low a threshold needs more hashes.")
    hashed = documents.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    hashed = hashed.filter(isnotnull("doc_id")).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    sketches = _compute_sketches(hashed, similarity)
    exact_groups = _group_exact_duplicates(sketches)

    should_index = (col("doc_id") == col("representative")) & (col("n_shingles") > 0)
    row_ids = broadcast_if_small(exact_groups.filter(should_index).select("row"))
    signatures = sketches.join(row_ids, "row", "left_semi")
    prefixes = _build_prefixes(signatures, similarity.min_collisions())
    indexed_ids = broadcast_if_small(prefixes.select("doc_id"))
    candidates = materialize(
        signatures.join(indexed_ids, "doc_id", "left_semi").drop(
            "row", "fingerprint", "signature"
        )
    )
    release(sketches)
    join_keys = ["doc_id", "text_hash"]
    candidate_keys = broadcast_if_small(candidates.select(join_keys))
    texts = materialize(
        hashed.join(candidate_keys, join_keys, "left_semi").drop("text_hash")
    )

    components = _find_duplicate_components(
        prefixes, candidates.drop("text_hash"), texts, similarity, block_documents
    )
    release(candidates, texts)
    return _with_component(exact_groups, "representative", components)


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` per document, based on its full ``text``.

    Two documents match if the Jaccard similarity of their shingles is at least the threshold.
    ``component_id`` is the lowest id in the connected component, and that document is ``kept``.
    There are no false positives, and a true match is missed with probability at most 1e-6.

    A text that is null or has no words has no shingles and matches nothing. Rows with a null id are
    dropped. If several rows share an id, one with the most shingles represents the document. Empty
    input returns no rows, and other columns are ignored.
    """
    return _assign_components(documents, similarity, block_documents).select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        (col("doc_id") == col("component")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row, with all its columns, per near-duplicate cluster. All null-id rows are kept."""
    is_kept = col("doc_id") == col("component")
    has_duplicate_id = col("n_rows") > 1
    components = _assign_components(documents, similarity, BLOCK_DOCUMENTS)
    duplicates, metrics = materialize_with_metrics(
        components.filter(~is_kept | has_duplicate_id).select(
            "doc_id", "text_hash", "component"
        ),
        n_repeated=count_if(is_kept),
    )
    rows = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    deduplicated = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    if metrics["n_repeated"]:
        selected_versions = broadcast_if_small(duplicates.filter(is_kept))
        selected_rows = rows.join(
            selected_versions, ["doc_id", "text_hash"], "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            selected_rows.dropDuplicates(["doc_id"])
        )
    return deduplicated.select("row.*")
