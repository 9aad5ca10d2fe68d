"""Jobs that run the operators on a directory of tables, with production parameters.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality)``,
``embeddings (vec_id, embedding)`` and ``pages (page_id, url)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_size,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
)

from docketlens.llm import packing, quality_rules
from docketlens.llm.common_lines import deduplicate_lines
from docketlens.llm.compression_classifier import (
    Classifier,
    fit_classifier,
    score_documents,
)
from docketlens.llm.minhash import SimilarityConfig
from docketlens.llm.near_duplicates import find_near_duplicates
from docketlens.llm.secret_scan import KINDS, STRONG_KINDS, find_secrets
from docketlens.llm.sentence_pieces import encode_documents
from docketlens.llm.token_counts import count_tokens
from docketlens.llm.top_k_search import quantize, top_inner_products
from docketlens.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rule_table
from docketlens.llm.whitening import fit_whitening, to_fixed_point, whiten
from docketlens.operators.sizing import spread
from docketlens.sources.tables import read_saved

END_OF_DOCUMENT_ID = 1
# A non-empty document has at least two token ids, so sequences never exceed the segment limit.
DOCUMENT_LIMITS = packing.SequenceLimits(tokens=2048, segments=1024, loss_tokens=2048)
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

_HOLDOUT_MODULUS = 5


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents into enough partitions to use all cores."""
    return spread(read_saved(spark, data_dir, "documents"), "doc_id")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's pre-tokens and SentencePiece tokens."""
    return count_tokens(scan_documents(spark, data_dir))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, and flag whether they round-trip to its text."""
    return encode_documents(scan_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, and flag documents that fail the base rules or are outliers."""
    evaluated = quality_rules.evaluate_quality(scan_documents(spark, data_dir))
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "distance",
            "n_lines",
            "n_capitals",
            "n_doubled_words",
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's findings as ``kind:start:end``; count and hash those in ``STRONG_KINDS``.

    The span of an assignment runs from its name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def to_span(finding: Column) -> Column:
        kind_rank = array_position(lit(list(KINDS)), finding["kind"])
        fields = {
            "start": finding["name_start"],
            "place": kind_rank,
            "end": finding["end"],
        }
        return struct(
            *(v.alias(k) for k, v in fields.items()), finding["kind"].alias("kind")
        )

    def format_spans(findings: Column) -> Column:
        sorted_spans = sort_array(transform(findings, to_span))
        spans = transform(
            sorted_spans, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    return find_secrets(scan_documents(spark, data_dir)).select(
        "doc_id",
        *(
            array_size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % _HOLDOUT_MODULUS == 0


def train_classifier(spark: SparkSession, data_dir: str) -> Classifier:
    """Train the classifier on the documents and labels in ``data_dir``, excluding the holdout set."""
    labels = read_saved(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_classifier(read_saved(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Documents flagged ``held_out`` are excluded from training."""
    scored = score_documents(
        scan_documents(spark, data_dir), train_classifier(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted", "margin"
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents and pack them into sequences, splitting pieces to fill each sequence."""
    examples = packing.tokenize_examples(documents, END_OF_DOCUMENT_ID)
    pieces = packing.split_examples(examples, DOCUMENT_LIMITS)
    return packing.place_pieces(pieces, DOCUMENT_LIMITS, may_cut=True)


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences, with a checksum of each piece's token ids."""
    pieces = pack_documents(scan_documents(spark, data_dir))
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        *("doc_id", "start", "length", "ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "loss_tokens"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        scan_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                      lead(word, 3) OVER text) AS shingle
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
                 len(words) AS n_words FROM worded)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 1 OR place + 3 <= n_words),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: int = 256,
) -> DataFrame:
    """Find the top-k quantized inner products for vector ids divisible by ``query_every``."""
    embeddings = read_saved(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", scale).alias("vector"))
    return top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)]))
SELECT q.vec_id AS query_id,
       (row_number() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.vector, v.vector) DESC,
                           v.vec_id))::INT AS rank,
       v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 50 = 0
QUALIFY rank <= 5
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL."""
    return apply_url_rules(
        read_saved(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


URL_VERDICTS_SQL = rf"""
WITH parsed AS (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
           translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages),
forms AS (
    SELECT page_id, true AS is_literal, host, path FROM parsed
    UNION ALL
    SELECT page_id, false, regexp_replace(host, '(?s)^.*@|\.*(:[0-9]*)?$', '', 'g'),
           coalesce(nullif(path, ''), '/')
    FROM parsed),
winners AS (
    SELECT page_id, CASE WHEN is_literal THEN r.host || r.path END AS rule, verdict
    FROM forms f JOIN (VALUES {", ".join(map(str, URL_RULES))}) r (verdict, host, path)
      ON ends_with('.' || f.host, '.' || r.host) AND starts_with(f.path, r.path)
    QUALIFY row_number() OVER (
        PARTITION BY page_id ORDER BY is_literal DESC, length(r.host || r.path) DESC) = 1)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN winners USING (page_id)
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and hash each document's remaining text."""
    deduplicated = deduplicate_lines(scan_documents(spark, data_dir))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, place, line,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_common
    FROM lines)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_common), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def whitened_embeddings(
    spark: SparkSession, data_dir: str, scale: int = 64, zero_point: int = 1_000_000
) -> DataFrame:
    """Whiten the embeddings in fixed point to 16 components, with one row per vector and component.

    ``deviation`` grows quadratically with ``n``, and is null if it overflows 64 bits.
    """
    embeddings = read_saved(spark, data_dir, "embeddings")
    vector = to_fixed_point("embedding", scale, zero_point).alias("vector")
    vectors = embeddings.select("vec_id", vector)
    model = fit_whitening(vectors, padding=zero_point)
    components = posexplode("whitened").alias("place", "whitened")
    exploded = whiten(vectors, model).select(
        "vec_id", col("deviation").try_cast("long"), components
    )
    return exploded.select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained).cast("array<double>"), "place").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )
