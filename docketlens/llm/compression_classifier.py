"""Scoring the quality of a text by how well it compresses with what good and bad texts are made of.

One zstandard dictionary is trained on good texts and one on bad texts. A text's *margin* is what it
saves per byte when it is compressed with the first instead of the second, and a logistic curve,
fitted on further labelled texts, turns the margin into the probability that the text is good.
"""

from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from docketlens.llm.batches import make_struct_array, make_text_udf
from docketlens.operators.frames import with_expensive_column
from docketlens.operators.joins import shuffle_join
from docketlens.sources.workspace import materialize, release

THRESHOLD = 0.3

_COMPRESSION_LEVEL = 3
_DICTIONARY_BYTES = 110 << 10
# A long text would soon be its own best dictionary, so it is compressed in parts.
_CHUNK_BYTES = 1_024
# A text is judged as if it had this many more bytes of typical text, since a short one says little.
_PRIOR_BYTES = 150


class Dictionaries(NamedTuple):
    """The zstandard dictionaries of good and of bad text."""

    good: bytes
    bad: bytes


class Classifier(NamedTuple):
    """The dictionaries, the margin of a typical text, and the log-odds as a line in the margin."""

    dictionaries: Dictionaries
    typical_margin: float
    intercept: float
    slope: float


def _iter_chunks(data: bytes) -> Iterator[bytes]:
    return (data[at : at + _CHUNK_BYTES] for at in range(0, len(data), _CHUNK_BYTES))


def _train_dictionary(sample: DataFrame) -> bytes:
    """A dictionary trained on all distinct parts of the texts, in an order that they alone fix."""
    texts = sample.select(col("text").cast("binary")).toLocalIterator()
    parts = sorted(
        {part for (text,) in texts for part in _iter_chunks(text)},
        key=xxhash.xxh3_128_digest,
    )
    try:
        trained = zstandard.train_dictionary(
            _DICTIONARY_BYTES,
            parts,
            k=200,
            d=8,
            split_point=1.0,
            level=_COMPRESSION_LEVEL,
        )
    except zstandard.ZstdError:
        return b" ".join(parts)
    return trained.as_bytes()


def _compression_savings(text: str, dictionaries: Dictionaries) -> Column:
    """A text's ``n_bytes``, and the ``n_saved`` by the good dictionary against the bad one."""

    def prepare():
        good, bad = (
            zstandard.ZstdCompressor(
                _COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(content),
                write_dict_id=False,
            ).compress
            for content in dictionaries
        )

        def saved(data):
            return sum(len(bad(part)) - len(good(part)) for part in _iter_chunks(data))

        def measure(texts):
            encoded = texts.cast(pa.binary()).to_pylist()
            return make_struct_array(
                n_bytes=pa.array(map(len, encoded), pa.int64()),
                n_saved=pa.array(map(saved, encoded), pa.int64()),
            )

        return measure

    return make_text_udf("n_bytes bigint, n_saved bigint", prepare)(text)


def _margin(n_bytes, n_saved, typical_margin: float):
    """The margin of texts, from columns or from arrays."""
    return (n_saved + _PRIOR_BYTES * typical_margin) / (n_bytes + _PRIOR_BYTES)


def _calibrate(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Platt's scaling, whose softened labels keep both finite."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design = np.column_stack([np.ones(len(margins)), margins])
    line = np.zeros(2)

    def loss(trial):
        return np.sum(np.logaddexp(0, design @ trial) - targets * (design @ trial))

    while True:
        chances = np.exp(-np.logaddexp(0, -design @ line))
        curvature = design.T * (chances * (1 - chances)) @ design
        step = np.linalg.pinv(curvature, 1e-12) @ design.T @ (targets - chances)
        while loss(line + step) > loss(line):
            step /= 2
        if loss(line) - loss(line + step) < 1e-10:
            return tuple((line + step).tolist())
        line += step


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """``doc_id, is_good, text`` for the labelled documents whose ids have the lowest hashes."""
    marked = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    verdicts = marked.agg((F.min("quality") == 1).alias("is_good"))
    present = shuffle_join(verdicts, documents.select("doc_id").distinct(), "doc_id")
    chosen = present.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = documents.select("doc_id", "text").join(broadcast(chosen), "doc_id")
    text = coalesce(F.min("text"), lit(""))
    return texts.groupBy("doc_id", "is_good").agg(text.alias("text"))


def _limit_by_bytes(sample: DataFrame, most_bytes: int) -> DataFrame:
    """The whole rows of a sample, from the lowest hash on, that have at most so many bytes."""
    lot = xxhash64("doc_id")
    n_bytes = octet_length("text")
    fitting = sample.filter(n_bytes <= most_bytes)
    sizes = sorted(fitting.select(lot, n_bytes).collect())
    for (first_left_out, _), total in zip(sizes, accumulate(size for _, size in sizes)):
        if total > most_bytes:
            return fitting.filter(lot < first_left_out)
    return fitting


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = 16_000,
    sample_bytes: int = 256 << 20,
) -> Classifier:
    """Learn from a sample of the documents whose ``labels`` give a ``quality`` of 0 or 1.

    The sample is the documents whose ids have the lowest hashes: at most ``sample_rows``, and fewer
    if their texts would pass ``sample_bytes``. No text is cut. Half of them train the dictionaries,
    and the other half calibrate the score. Only where zstandard refuses to train, as it does on a
    handful of short texts, do those texts themselves serve as the dictionary.

    Labels that are null or have no document are ignored, and an id with both labels counts as bad.
    With labels of one kind only, all texts score towards that kind; with none, all score 0.5.
    """
    sample = _limit_by_bytes(
        materialize(_sample_labelled_documents(documents, labels, sample_rows)),
        sample_bytes,
    )
    # Copies of a text fall into the same half, or the calibration would be too confident.
    builds = xxhash64("text") < 0
    dictionaries = Dictionaries(
        good=_train_dictionary(sample.filter(builds & col("is_good"))),
        bad=_train_dictionary(sample.filter(builds & ~col("is_good"))),
    )

    measured = sample.filter(~builds).select(
        "is_good", _compression_savings("text", dictionaries).alias("size")
    )
    points = sorted(measured.select("is_good", "size.*").collect())
    release(sample)
    is_good, n_bytes, n_saved = np.array(points, float).reshape(-1, 3).T
    typical_margin = (
        float(np.median(n_saved / np.maximum(n_bytes, 1))) if points else 0.0
    )
    line = _calibrate(_margin(n_bytes, n_saved, typical_margin), is_good == 1)
    return Classifier(dictionaries, typical_margin, *line)


def _with_score(texts: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace ``text`` with its ``margin`` and ``score``."""
    measured = with_expensive_column(
        texts, "size", _compression_savings("text", classifier.dictionaries)
    )
    margin = _margin(
        col("size.n_bytes"), col("size.n_saved"), classifier.typical_margin
    )
    score = 1 / (1 + exp(-classifier.intercept - classifier.slope * margin))
    return measured.withColumns({"margin": margin, "score": score}).drop("text", "size")


def score_documents(
    documents: DataFrame, classifier: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """``doc_id, score, predicted, margin`` from each row's whole ``text`` alone, without a shuffle.

    ``predicted`` is 1 from the threshold on, else 0. A null or empty text scores like a typical
    one. Every row gives one row, whether or not its id is null or repeated, and an empty table
    none. Other columns are ignored.
    """
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    scored = _with_score(documents.select("doc_id", "text"), classifier)
    return scored.select("doc_id", "score", predicted, "margin")


def drop_low_scores(
    documents: DataFrame, classifier: Classifier, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows whose text scores at least the threshold, with all their columns."""
    scored = _with_score(documents.select(struct("*").alias("row"), "text"), classifier)
    return scored.filter(col("score") >= threshold).select("row.*")
