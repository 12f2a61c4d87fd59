"""Document selection by importance resampling (Xie et al., 2023).

The target text and the raw corpus are each modelled as a bag of hashed n-grams. A document's importance weight is
the ratio of its probabilities under the two models, and taking the ``k`` largest log weights after adding Gumbel
noise samples ``k`` documents without replacement in proportion to their weights.

The features are word unigrams, word bigrams and word-shape trigrams. Shapes distinguish prose from lists, all-caps
text and repeated words at any corpus size, even when hash collisions mask the signal from rare bigrams.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from keywharf.llm.arrays import (
    CASED_WORD_TABLE,
    RaggedArray,
    run_start_mask,
    iter_chunks,
    mix64,
    ngram_hashes,
    split_words,
)
from keywharf.llm.frames import TEXT_ID_SCHEMA, select_with_text_id
from keywharf.llm.telltales import IndicatorStems, fit_indicator_stems
from keywharf.operators.ordered import sliced_window, sum_preceding
from keywharf.shipping import broadcast_by_value
from keywharf.workspace import materialize

MAX_EXAMPLES = 200_000

# Bounds the size of the collected counts and the broadcast model.
_NUM_BUCKETS = 2**20
_WORD_BUCKETS = _NUM_BUCKETS // 2

# A text is plausible if its average word is at most e times less likely under the target model than the raw model.
_MIN_LOG_WEIGHT_PER_WORD = -1.0

# A bucket's ratio is used only if its count is more than this many standard deviations from the expected count.
_SIGNIFICANCE = 4.0

# Character classes for a word's first and last byte. All other bytes, such as lower-case letters, form one more class.
_BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:",
    b"!?",
    b"\"'()[]-",
    b"#$%&*+/<=>@\\^_`{|}~",
)
_BYTE_TO_CLASS = np.uint8(
    [
        next((i for i, chars in enumerate(_BYTE_CLASSES, 1) if byte in chars), 0)
        for byte in range(256)
    ]
)


class ImportanceModel(NamedTuple):
    """Per-bucket log ratios of target to raw probability, and the indicator stems used to flag unwanted text."""

    log_ratios: np.ndarray
    telltales: IndicatorStems


def _ngram_buckets(texts: pa.Array) -> list[RaggedArray]:
    """Hash each text's unigrams, bigrams and shape trigrams to buckets. The lower half is reserved for unigrams."""
    words = split_words(texts, CASED_WORD_TABLE)
    hashes = words.hashed()
    positions = np.arange(len(hashes.values)) + 2 * hashes.owners()
    padded, shapes = np.zeros((2, len(positions) + 2 * len(texts)), np.uint64)
    padded[positions] = hashes.values
    edge_classes = (
        _BYTE_TO_CLASS[words.data[words.starts]] << 3
        | _BYTE_TO_CLASS[words.data[words.ends - 1]]
    )
    shapes[positions] = 1 + (edge_classes << 1 | run_start_mask(padded)[positions])
    bigrams = ngram_hashes(padded, 2)[positions]
    shape_trigrams = ngram_hashes(mix64(shapes), 3)[positions]
    ngrams = [
        (hashes.values, 0),
        (bigrams, _WORD_BUCKETS),
        (shape_trigrams, _WORD_BUCKETS),
    ]
    return [
        RaggedArray(base + (hashed & _WORD_BUCKETS - 1).view(np.int64), words.offsets)
        for hashed, base in ngrams
    ]


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {name: np.zeros(_NUM_BUCKETS, np.int64) for name in ("raw", "wanted")}
    for chunk in iter_chunks(batches):
        is_wanted = chunk["wanted"].fill_null(False).to_numpy(zero_copy_only=False)
        for buckets in _ngram_buckets(chunk["text"]):
            np.add.at(counts["raw"], buckets.values, 1)
            np.add.at(counts["wanted"], buckets.values[buckets.spread(is_wanted)], 1)
    nonempty = np.flatnonzero(counts["raw"])
    yield pa.record_batch(
        {"bucket": nonempty}
        | {name: totals[nonempty] for name, totals in counts.items()}
    )


def _log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Compute log ratios with add-one smoothing, after scaling the raw counts down to the target's n-gram total."""
    expected = raw * (target.sum() / max(raw.sum(), 1))
    is_significant = np.abs(target - expected) > _SIGNIFICANCE * np.sqrt(
        np.maximum(target, expected)
    )
    return (np.log((target + 1) / (expected + 1)) * is_significant).astype(np.float32)


def fit_importance(
    docs: DataFrame, examples: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ImportanceModel:
    """Fit the raw model on all ``docs``, and the target model and indicator stems on a labelled sample.

    ``examples`` labels each ``doc_id`` with the flags ``wanted`` (the target) and ``unwanted``. At most
    ``max_examples`` are sampled by hash, and no other text is shuffled. Null labels and ids are ignored, and an id
    with both flags set is treated as unwanted. Without examples or documents, every weight is 1.
    """
    labels = examples.where(
        "doc_id IS NOT NULL AND (wanted OR unwanted IS NOT NULL)"
    ).groupBy("doc_id")
    labels = labels.agg(
        F.max("wanted").alias("wanted"),
        coalesce(F.max("unwanted"), lit(False)).alias("unwanted"),
    )
    uniform = xxhash64("doc_id") / 2.0**64 + 0.5
    sample = (
        labels.where(uniform * labels.agg(count("*")).scalar() <= max_examples)
        .orderBy(uniform)
        .limit(max_examples)
    )
    labelled_docs = docs.select(col("doc_id").cast("long"), "text").join(
        broadcast(sample), "doc_id", "left"
    )
    indicator_stems = fit_indicator_stems(labelled_docs)
    bucket_counts = labelled_docs.selectExpr(
        "text", "wanted AND NOT unwanted AS wanted"
    ).mapInArrow(_count_buckets, "bucket long, raw long, wanted long")
    buckets, *sums = (
        bucket_counts.groupBy("bucket").sum("raw", "wanted").toArrow().columns
    )
    raw, target = (
        np.bincount(buckets.to_numpy(), counts.to_numpy(), _NUM_BUCKETS)
        for counts in sums
    )
    return ImportanceModel(_log_ratios(target, raw), indicator_stems)


def _score_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    log_ratios, indicator_stems = model.value
    for chunk in iter_chunks(batches):
        unigrams, *longer_ngrams = _ngram_buckets(chunk["text"])
        scores = {
            "n_words": unigrams.sizes,
            "log_weight": unigrams.sums(
                sum(
                    log_ratios[buckets.values] for buckets in (unigrams, *longer_ngrams)
                )
            ),
            "unwanted": indicator_stems.give_away(chunk["text"]),
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "text_id": chunk["text_id"]} | scores
        )


def importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Score each row's full ``text`` and return its ``doc_id``, ``text_id``, ``n_words`` and ``log_weight``.

    The ``unwanted`` column marks texts flagged by the indicator stems. A text that is null or has no words has log
    weight 0 and is not flagged. Rows are scored independently, so null and duplicate ids pass through, and empty
    input gives empty output. Other columns are ignored.
    """
    score_fn = partial(
        _score_batches, model=broadcast_by_value(docs.sparkSession, model)
    )
    schema = f"doc_id long, text_id {TEXT_ID_SCHEMA}, n_words long, log_weight double, unwanted boolean"
    return materialize(
        select_with_text_id(docs).mapInArrow(score_fn, schema), "importance-weights"
    )


def gumbel_top_k(weights: DataFrame, k: int | None = None, seed: int = 0) -> DataFrame:
    """Add a ``gumbel_key`` column and a ``kept`` flag marking ``k`` rows sampled in proportion to their weights.

    Unwanted texts and texts with no words are never sampled. By default ``k`` is the number of texts that are
    plausible under the target model, which filters the corpus rather than selecting only its best texts. The noise is
    a hash of the seed, id and text, so task retries are deterministic. Duplicate rows therefore tie, and the cutoff
    may fall between them.
    """
    is_eligible = (col("n_words") > 0) & ~col("unwanted")
    if k is None:
        k = weights.where(
            is_eligible
            & (col("log_weight") >= _MIN_LOG_WEIGHT_PER_WORD * col("n_words"))
        ).count()
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text_id"), 12) + 0.5
    ) / 2.0**52
    keyed = weights.withColumns(
        {"gumbel_key": col("log_weight") - log(-log(uniform)), "eligible": is_eligible}
    )
    ranked = sliced_window(
        keyed, ["eligible"], [-col("gumbel_key")], {"ahead": sum_preceding(lit(1))}
    )
    return ranked.withColumn("kept", col("eligible") & (col("ahead") < k)).drop(
        "eligible", "ahead"
    )
