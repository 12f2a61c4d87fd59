"""Learn word stems that indicate unwanted text.

A few abusive words barely affect the importance weight of a long text, so they are scored separately. A word's stems
are its prefixes of four to eight bytes plus the full word, ignoring case and punctuation. Stemming lets the model
match word forms that do not appear in the training examples.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log, struct, when

from keywharf.llm.arrays import (
    LOW_BYTE_MASKS,
    RaggedArray,
    build_translation_table,
    iter_chunks,
    mix64,
    byte_windows,
    split_words,
)
from keywharf.llm.frames import text_id, written_steps
from keywharf.llm.hashed_keys import build_key_filter
from keywharf.operators.joins import enrich_left_join, lookup_join
from keywharf.shipping import broadcast_by_value

_ALPHANUMERIC_TABLE = build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)

_MIN_STEM_LENGTH = 4

# Minimum ratio of an indicator stem's frequency in unwanted text to its frequency in harmless text.
_MIN_EXCESS = 5

# Significance threshold: the probability of reaching this log-likelihood ratio by chance is below 1e-6.
_MIN_LOG_LIKELIHOOD_RATIO = 14.0

# Stems found in fewer unwanted texts than this are not worth counting in the harmless texts.
_MIN_DOC_FREQUENCY = 3

# Flag a text once its indicator stems raise the odds that it is unwanted by a factor of about 150.
_MIN_EVIDENCE = 5.0


def _words_and_stems(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's distinct word IDs and a table of stem hashes indexed by word ID."""
    words = split_words(texts, _ALPHANUMERIC_TABLE)
    word_ids, word_hashes = pd.factorize(words.hashed().values)
    prefixes = np.zeros(len(word_hashes), np.uint64)
    prefixes[word_ids] = (
        byte_windows(words.data)[words.starts]
        & LOW_BYTE_MASKS[np.minimum(words.ends - words.starts + 1, 8)]
    )
    stems = np.column_stack(
        [mix64(prefixes[:, None] & LOW_BYTE_MASKS[_MIN_STEM_LENGTH:]), word_hashes]
    )
    return RaggedArray(word_ids, words.offsets).as_sets(), stems.view(np.int64)


def _stem_sets(texts: pa.Array) -> RaggedArray:
    words, stems = _words_and_stems(texts)
    return RaggedArray(
        stems[words.values].ravel(), words.offsets * stems.shape[1]
    ).as_sets()


class IndicatorStems(NamedTuple):
    """Indicator stems and their strengths.

    A stem's strength is the length at which a harmless text would contain it as often as an unwanted text does.
    """

    stems: pd.Index = pd.Index([], np.int64)
    strengths: np.ndarray = np.zeros(0)

    def give_away(self, texts: pa.Array) -> np.ndarray:
        """Flag texts with more indicator stems than expected for harmless text of that length. Each word counts once."""
        words, stems = _words_and_stems(texts)
        stem_indices = self.stems.get_indexer(stems.ravel()).reshape(stems.shape)
        max_strength = np.append(self.strengths, 0.0)[stem_indices].max(axis=1)
        matches = words.where(max_strength[words.values] > 0)
        return (
            matches.sums(
                np.log1p(max_strength[matches.values] / matches.spread(words.sizes))
            )
            > _MIN_EVIDENCE
        )


def _count_distinct_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        yield chunk.append_column(
            "n_words",
            pa.array(
                split_words(chunk["text"], _ALPHANUMERIC_TABLE).hashed().as_sets().sizes
            ),
        )


def _explode_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        stems = _stem_sets(chunk["text"])
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"].take(stems.owners()), "key": stems.values}
        )


def _count_stems(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        stems = _stem_sets(chunk["text"]).values
        keys, counts = np.unique(
            stems[wanted.value.admits(stems.view(np.uint64))], return_counts=True
        )
        yield pa.record_batch({"key": keys, "harmless": counts})


def _is_significant(unwanted_fraction: float) -> Column:
    """Test whether a stem is overrepresented in unwanted text, using the log-likelihood ratio (Dunning, 1993)."""
    unwanted = col("unwanted")
    harmless = col("harmless")

    def llr_term(count: Column, fraction: float) -> Column:
        return count * (
            log(greatest(count, lit(1)) / (unwanted + harmless)) - math.log(fraction)
        )

    is_overrepresented = unwanted / unwanted_fraction > _MIN_EXCESS * harmless / (
        1 - unwanted_fraction
    )
    has_high_llr = (
        llr_term(unwanted, unwanted_fraction)
        + llr_term(harmless, 1 - unwanted_fraction)
        > _MIN_LOG_LIKELIHOOD_RATIO
    )
    return is_overrepresented & has_high_llr


def fit_indicator_stems(examples: DataFrame) -> IndicatorStems:
    """Fit indicator stems on rows with ``doc_id``, ``text`` and a boolean ``unwanted`` label (false means harmless).

    Each unwanted ID contributes only its strongest stem. This bounds the number of stems by the number of IDs and stops
    a cluster of near-duplicates from turning all of its benign words into indicators. Exact duplicates count once, and
    are unwanted if any copy is. Null labels are ignored and null texts have no words. The result is empty unless both
    classes contain words.
    """
    spark = examples.sparkSession
    deduped = examples.where("unwanted IS NOT NULL").groupBy(text_id().alias("text_id"))
    deduped = deduped.agg(
        *(F.max(name).alias(name) for name in ("doc_id", "unwanted", "text"))
    ).drop("text_id")
    with written_steps(spark, "telltales") as scratch:
        texts, _, _, metrics = scratch.keep(
            deduped.mapInArrow(
                _count_distinct_words,
                "doc_id long, unwanted boolean, text string, n_words long",
            ),
            unwanted_texts=count_if("unwanted"),
            unwanted_words=F.sum(when(col("unwanted"), col("n_words"))),
            harmless_words=F.sum(when(~col("unwanted"), col("n_words"))),
        )
        if not all(metrics.values()):
            return IndicatorStems()

        doc_stems = scratch.keep(
            texts.where("unwanted").mapInArrow(_explode_stems, "doc_id long, key long")
        ).rows
        candidates = (
            doc_stems.groupBy("key")
            .agg(F.count("*").alias("unwanted"))
            .where(col("unwanted") >= _MIN_DOC_FREQUENCY)
        )
        candidates = scratch.keep(candidates).rows
        count_candidates = partial(
            _count_stems, wanted=broadcast_by_value(spark, build_key_filter(candidates))
        )
        harmless_counts = texts.where("NOT unwanted").mapInArrow(
            count_candidates, "key long, harmless long"
        )
        harmless_counts = harmless_counts.groupBy("key").agg(
            F.sum("harmless").alias("harmless")
        )

        unwanted_fraction = metrics["unwanted_words"] / (
            metrics["unwanted_words"] + metrics["harmless_words"]
        )
        strength = (
            col("unwanted")
            / metrics["unwanted_texts"]
            * metrics["harmless_words"]
            / (col("harmless") + 1)
        )
        significant = (
            enrich_left_join(candidates, harmless_counts, ["key"])
            .fillna(0)
            .where(_is_significant(unwanted_fraction))
        )
        scored = lookup_join(
            doc_stems, significant.select("key", strength.alias("strength")), ["key"]
        )
        best_per_doc = scored.groupBy("doc_id").agg(
            F.max(struct("strength", "key")).alias("best")
        )
        selected = scratch.keep(best_per_doc.select("best.*").distinct()).rows.toArrow()
    return IndicatorStems(
        pd.Index(selected["key"].to_numpy()), selected["strength"].to_numpy()
    )
