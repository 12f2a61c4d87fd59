"""Train a trigram language model on a full corpus and score documents with it.

The model grows with the corpus, so it is never broadcast. It is stored as a folder of size-bounded Elias-Fano
tries, and document trigrams are shuffled to the shards that hold them: each chunk of documents sends one packed
lookup request per shard, then restores the results to token order.

The unigram model uses add-one smoothing over all words. A word's id is its frequency rank. The ids of the most
frequent words are broadcast. For the rest, a chunk sends one request to each bucket of the word table, so the model
does not depend on the broadcast size. By default every word, bigram and trigram is stored. With a higher
``Smoothing.min_count``, words below the threshold are predicted as a single rare token, whose probability is split
among them by their exact counts.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    shiftright,
    size,
)

from keywharf import files
from keywharf.llm import trigram_shards
from keywharf.llm.arrays import (
    RaggedArray,
    run_start_mask,
    iter_chunks,
    sizes_to_offsets,
    split_words,
    encode_utf8,
)
from keywharf.llm.frames import written_steps
from keywharf.llm.trigram_shards import (
    BEGIN,
    END,
    FIRST_WORD,
    RARE,
    Smoothing,
    partition_by_shard,
    distinct_trigrams,
    pack_trigrams,
    assign_shards,
    extract_trigrams,
    unpack_trigrams,
)
from keywharf.llm.varints import pack, unpack
from keywharf.shipping import broadcast_by_value
from keywharf.workspace import ScratchSpace, materialize

# Maximum number of words to broadcast. Only affects which words need a lookup in the word table.
MAX_VOCABULARY = 2**20

SHARD_TOKENS = 2**20

_CHUNK_BYTES = 2 * 2**20

_TRIGRAMS_PER_ROW = 2**16

# Approximate number of words per word table bucket, counting both requested and stored words.
_BUCKET_WORDS = 2**19

# Number of ids with precomputed counts, which avoids a binary search for most tokens.
_LISTED_COUNTS = 2**16

# monotonically_increasing_id stores the row number in this many low bits, with the partition id above them.
_ROW_BITS = 33

_UNIGRAM_SCHEMA = "id long, word long, count long, taken double"
_LOOKUP_RESULT_SCHEMA = "chunk long, bucket long, ids array<long>, taken array<double>"
_CONTEXT_SCHEMA = "id long, taken double"
_TRIGRAM_COUNT_SCHEMA = "shard long, trigrams binary"
_ENCODED_CHUNK_SCHEMA = "chunk long, doc_ids array<long>, tokens binary, joined_ids array<long>, joined_taken array<double>"


class _Unigrams:
    """Run-length encoded unigram counts. Ids are ordered by descending count, so each distinct count is one run."""

    def __init__(self, words: DataFrame, texts: int, min_count: int):
        # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
        histogram = (
            words.groupBy(col("count").alias("times"))
            .count()
            .toArrow()
            .sort_by([("times", "descending")])
        )
        freqs = histogram["times"].to_numpy()
        n_words = histogram["count"].to_numpy()
        self.tokens = int(freqs @ n_words) + texts
        self.denominator = self.tokens + int(n_words.sum()) + (texts > 0) + 1

        n_rare = n_words * (freqs < min_count)
        self.rare_probability = (int((freqs + 1) @ n_rare) + 1) / self.denominator
        self._first_rare = FIRST_WORD + int((n_words - n_rare).sum())
        self._first_ids = np.append(
            [BEGIN, END, RARE], FIRST_WORD + sizes_to_offsets(n_words)[:-1]
        )
        self._counts = np.append([texts, texts, freqs @ n_rare], freqs)
        self.first_counts = self._searched_counts(np.arange(_LISTED_COUNTS))

    def _searched_counts(self, ids: np.ndarray) -> np.ndarray:
        return self._counts[np.searchsorted(self._first_ids, ids, "right") - 1]

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each id."""
        counts = self.first_counts.take(ids, mode="clip")
        uncached_idx = np.flatnonzero(ids >= len(self.first_counts))
        counts[uncached_idx] = self._searched_counts(ids[uncached_idx])
        return counts

    def as_stored(self, ids: np.ndarray) -> np.ndarray:
        """Map word ids to the ids stored in the tries, replacing rare words with ``RARE``."""
        return np.where(ids < self._first_rare, ids, RARE)


class _Vocabulary:
    """The most frequent words, which are encoded without a shuffle, and the number of remaining (tail) words."""

    def __init__(self, words: DataFrame, max_vocabulary: int):
        frequent = (
            words.where(col("id") - FIRST_WORD < max_vocabulary)
            .select("id", "word")
            .toArrow()
            .sort_by("id")
        )
        self._words = pd.Index(frequent["word"].to_numpy())
        self.n_ids = FIRST_WORD + len(frequent)
        self.n_others = words.count() - len(frequent)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the hashes of the distinct tail words.

        Each text is padded with two ``BEGIN`` tokens and one ``END``. A tail word gets a placeholder id: its index
        among the returned hashes plus ``n_ids``.
        """
        hashes, offsets = split_words(texts).hashed()
        words = RaggedArray(hashes.view(np.int64), offsets)
        vocab_idx = self._words.get_indexer(words.values)
        tail_words, tail_idx = np.unique(
            words.values[vocab_idx < 0], return_inverse=True
        )
        vocab_idx[vocab_idx < 0] = len(self._words) + tail_idx
        tokens = np.full(len(vocab_idx) + 3 * len(texts), BEGIN)
        tokens[np.arange(len(vocab_idx)) + 3 * words.owners() + 2] = (
            vocab_idx + FIRST_WORD
        )
        tokens[offsets[1:] + 3 * np.arange(len(texts)) + 2] = END
        return tokens, tail_words


def _iter_shard_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each shard id with its rows in size-bounded slices. The input must be sorted by shard."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_starts = np.flatnonzero(run_start_mask(batch["shard"].to_numpy()))
            parts = (
                batch[start:end]
                for start, end in pairwise([*run_starts.tolist(), len(batch)])
            )
            yield from iter_chunks(parts, column="trigrams")

    return groupby(iter_slices(), lambda part: part["shard"][0].as_py())


def _sort_by_shard(rows: DataFrame) -> DataFrame:
    """Rebalance by ``shard`` and sort within partitions. Spark splits a skewed shard across several partitions."""
    return rows.hint("rebalance", "shard").sortWithinPartitions("shard")


def _trie_folder(spark: SparkSession, folder: str) -> str:
    """Return the trie directory as an Arrow-compatible URI."""
    fs, path = files.get_fs_and_path(spark, f"{folder}/tries")
    return re.sub("^s3[an]:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        words, counts = np.unique(
            split_words(chunk["text"]).hashed().values, return_counts=True
        )
        yield pa.record_batch({"word": words.view(np.int64), "count": counts})


def _write_vocabulary(texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Write every word with its count and id, and return a DataFrame that reads them back."""
    spark = texts.sparkSession
    counts = (
        texts.mapInArrow(_count_words, "word long, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    with ScratchSpace(spark, "words") as staging:
        ranked = counts.orderBy(desc("count"), "word").withColumn(
            "place", monotonically_increasing_id()
        )
        ranked = staging.keep(ranked).rows.withColumn(
            "part", shiftright("place", _ROW_BITS)
        )
        sizes = ranked.groupBy("part").count().toArrow().sort_by("part")
        offsets = pa.table(
            {
                "part": sizes["part"],
                "first": FIRST_WORD + sizes_to_offsets(sizes["count"].to_numpy())[:-1],
            }
        )
        word_id = (col("first") + col("place") % 2**_ROW_BITS).alias("id")
        with_offsets = ranked.join(broadcast(spark.createDataFrame(offsets)), "part")
        return scratch.keep(with_offsets.select("word", "count", word_id)).rows


def _encode_chunks(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        tokens, tail_words = map(_to_single_row, vocabulary.value.encode(chunk["text"]))
        doc_ids = pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"])
        yield pa.record_batch(
            {
                "doc_ids": doc_ids,
                "tokens": pack(tokens),
                "others": tail_words.to_arrow(),
            }
        )


def _emit_word_lookups(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_id, tail_words in zip(
            batch["chunk"].to_pylist(), batch["others"], strict=True
        ):
            words = tail_words.values.to_numpy()
            bucket_ids = ((words >> 32) + 2**31) * buckets >> 32
            starts = np.flatnonzero(run_start_mask(bucket_ids))
            requests = RaggedArray(words, np.append(starts, len(words))).to_arrow()
            yield pa.record_batch(
                {
                    "chunk": np.full(len(starts), chunk_id),
                    "bucket": bucket_ids[starts],
                    "words": requests,
                }
            )


def _resolve_word_lookups(asked: pa.Table, known: pa.Table) -> pa.Table:
    words = asked["words"].combine_chunks()
    indices = pc.index_in(words.flatten(), known["word"])
    offsets = sizes_to_offsets(words.value_lengths().to_numpy())

    def gather(column: str, default: float) -> pa.Array:
        return RaggedArray(
            known[column].take(indices).fill_null(default).to_numpy(), offsets
        ).to_arrow()

    return (
        asked.drop_columns("words")
        .append_column("ids", gather("id", RARE))
        .append_column("taken", gather("taken", 0))
    )


def _look_up_words(chunks: DataFrame, words: DataFrame, buckets: int) -> DataFrame:
    """Look up ``ids`` and ``taken`` for the tail words of each chunk and bucket. Unseen words map to ``RARE``.

    Buckets are hash ranges, so sorting a chunk's results by bucket aligns them with its sorted word hashes.
    """
    requests = chunks.select("chunk", "others")
    requests = requests.mapInArrow(
        partial(_emit_word_lookups, buckets=buckets),
        "chunk long, bucket long, words array<long>",
    )
    bucket = shiftright((shiftright("word", 32) + 2**31) * buckets, 32).alias("bucket")
    word_table = words.select(bucket, "word", "id", "taken")
    return (
        requests.groupBy("bucket")
        .cogroup(word_table.groupBy("bucket"))
        .applyInArrow(_resolve_word_lookups, _LOOKUP_RESULT_SCHEMA)
    )


def _fill_in_ids(chunk: pa.Table, results: pa.Table, n_ids: int) -> pa.Table:
    """Replace a chunk's placeholder ids with the word ids from the lookup results."""
    tokens, results = unpack(chunk["tokens"].combine_chunks()).values, results.sort_by(
        "bucket"
    )
    ids, discounted_counts = (
        results[name].combine_chunks().flatten().to_numpy() for name in ("ids", "taken")
    )
    placeholder_idx = np.flatnonzero(tokens >= n_ids)
    tokens[placeholder_idx] = ids[tokens[placeholder_idx] - n_ids]
    matched_idx = np.flatnonzero(ids != RARE)
    matched_idx = matched_idx[np.argsort(ids[matched_idx])]
    return pa.table(
        {
            "chunk": chunk["chunk"],
            "doc_ids": chunk["doc_ids"],
            "tokens": pack(_to_single_row(tokens)),
            "joined_ids": _to_single_row(ids[matched_idx]).to_arrow(),
            "joined_taken": _to_single_row(discounted_counts[matched_idx]).to_arrow(),
        }
    )


def _encode_documents(
    docs: DataFrame, words: DataFrame, vocabulary: _Vocabulary, scratch: ScratchSpace
) -> DataFrame:
    """Encode texts as chunks of token ids, each with its sorted tail word ids and their discounted bigram counts."""
    spark, n_ids = docs.sparkSession, vocabulary.n_ids
    encode = partial(_encode_chunks, vocabulary=broadcast_by_value(spark, vocabulary))
    with ScratchSpace(spark, "chunks") as staging:
        chunks = docs.mapInArrow(
            encode, "doc_ids array<long>, tokens binary, others array<long>"
        )
        chunks = chunks.withColumn("chunk", monotonically_increasing_id())
        staged = staging.keep(chunks, asked=F.sum(size("others")))
        buckets = (
            (staged.figures["asked"] or 0) + vocabulary.n_others
        ) // _BUCKET_WORDS + 1
        lookup_results = staging.keep(
            _look_up_words(staged.rows, words.where(col("id") >= n_ids), buckets)
        ).rows
        cogrouped = (
            staged.rows.drop("others")
            .groupBy("chunk")
            .cogroup(lookup_results.groupBy("chunk"))
        )
        encoded = cogrouped.applyInArrow(
            lambda chunk, results: _fill_in_ids(chunk, results, n_ids),
            _ENCODED_CHUNK_SCHEMA,
        )
        return scratch.keep(encoded).rows


def _split_shard_range(shards: int) -> list[range]:
    """Split the shards into two passes, so only half of the trigram shuffle data is on disk alongside the tries."""
    return [half for half in (range(shards // 2), range(shards // 2, shards)) if half]


def _chunk_trigrams(
    batches: Iterator[pa.RecordBatch], unigrams: Broadcast, shards: int, half: range
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each chunk id with its trigrams for the shards in ``half``, skipping chunks that have none."""
    for batch in batches:
        for row, chunk_id in enumerate(batch["chunk"].to_pylist()):
            trigrams = extract_trigrams(
                unigrams.value.as_stored(unpack(batch["tokens"].slice(row, 1)).values)
            )
            shard_ids = assign_shards(trigrams, shards)
            if len(
                indices := np.flatnonzero(
                    (shard_ids >= half.start) & (shard_ids < half.stop)
                )
            ):
                yield chunk_id, trigrams.take(indices, axis=0)


def _count_trigrams(
    batches: Iterator[pa.RecordBatch], unigrams: Broadcast, shards: int, half: range
) -> Iterator[pa.RecordBatch]:
    for _, trigrams in _chunk_trigrams(batches, unigrams, shards, half):
        keys, key_idx = distinct_trigrams(trigrams)
        shard_ids, idx_by_shard = partition_by_shard(keys, shards)
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "trigrams": pack_trigrams(idx_by_shard, keys, np.bincount(key_idx)),
            }
        )


def _sum_counts_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each shard's distinct trigrams and counts. Merging incrementally keeps memory near the result size."""

    def merge_counts(
        parts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(column) for column in zip(*parts, strict=True))
        parts.clear()
        keys, key_idx = distinct_trigrams(keys)
        return keys, np.bincount(key_idx, counts).astype(np.int64)

    for shard, slices in _iter_shard_slices(batches):
        parts, n_buffered = [], 0
        for batch in slices:
            trigrams, (counts,) = unpack_trigrams(batch["trigrams"], n_figures=1)
            parts.append((trigrams.values, counts))
            if (n_buffered := n_buffered + len(counts)) > max(
                len(parts[0][0]), SHARD_TOKENS
            ):
                parts, n_buffered = [merge_counts(parts)], 0
        yield shard, *merge_counts(parts)


def _combine_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, keys, counts in _sum_counts_by_shard(batches):
        for indices in np.array_split(
            np.arange(len(keys)), len(keys) // _TRIGRAMS_PER_ROW + 1
        ):
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "trigrams": pack_trigrams(_to_single_row(indices), keys, counts),
                }
            )


def _to_single_row(numbers: np.ndarray) -> RaggedArray:
    return RaggedArray(numbers, np.array([0, len(numbers)]))


def _write_tries(
    batches: Iterator[pa.RecordBatch],
    unigrams: Broadcast,
    smoothing: Smoothing,
    folder: str,
) -> Iterator[pa.RecordBatch]:
    for shard, keys, counts in _sum_counts_by_shard(batches):
        trie, ids, discounted_counts = trigram_shards.build_shard(
            keys, counts, unigrams.value.counts, smoothing
        )
        trigram_shards.write_shard(folder, shard, trie)
        yield pa.record_batch({"id": ids, "taken": discounted_counts})


def train_language_model(
    docs: DataFrame,
    folder: str,
    smoothing: Smoothing = Smoothing(),
    max_vocabulary: int = MAX_VOCABULARY,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Count all words, bigrams and trigrams in ``text`` and write the model to a new shared ``folder``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A null or empty text yields
    only the end token, duplicate rows are counted each time, and empty input produces an empty model. Executors access
    the tries through Arrow, so the folder must be mounted or on a filesystem Arrow supports, such as HDFS or S3.

    ``max_vocabulary`` limits the number of words that are broadcast. Neither it nor ``shard_tokens`` affects scores.
    """
    if not (0 < smoothing.discount < 1 and max_vocabulary >= 0):
        raise ValueError(
            f"unusable settings: {smoothing} with a vocabulary of {max_vocabulary}"
        )
    spark = docs.sparkSession
    texts = docs.select("text")
    if files.exists(spark, f"{folder}/tries"):
        raise FileExistsError(f"{folder} already holds a model")
    with written_steps(spark, "trigrams") as scratch:
        words = _write_vocabulary(texts, scratch)
        n_texts = texts.count()
        unigram_model = _Unigrams(words, n_texts, smoothing.min_count)
        unigrams = broadcast_by_value(spark, unigram_model)
        shards = unigram_model.tokens // shard_tokens + 1
        rows = texts.withColumn("doc_id", lit(None).cast("long"))
        vocabulary = _Vocabulary(words, max_vocabulary)
        encoded = _encode_documents(
            rows, words.withColumn("taken", lit(0.0)), vocabulary, scratch
        ).select("chunk", "tokens")

        write = partial(
            _write_tries,
            unigrams=unigrams,
            smoothing=smoothing,
            folder=_trie_folder(spark, folder),
        )

        def build_shards(half: range) -> DataFrame:
            counts = encoded.mapInArrow(
                partial(_count_trigrams, unigrams=unigrams, shards=shards, half=half),
                _TRIGRAM_COUNT_SCHEMA,
            )
            # Pre-aggregate to handle skew from very common contexts. Every shard gets a trie, even if it is empty.
            combined = _sort_by_shard(counts).mapInArrow(
                _combine_counts, _TRIGRAM_COUNT_SCHEMA
            )
            all_shards = combined.union(
                spark.range(half.start, half.stop).select("id", lit(b""))
            )
            contexts = (
                all_shards.repartition("shard")
                .sortWithinPartitions("shard")
                .mapInArrow(write, _CONTEXT_SCHEMA)
            )
            return scratch.keep(
                contexts.groupBy("id").agg(F.sum("taken").alias("taken"))
            ).rows

        discounted_counts = (
            reduce(DataFrame.union, map(build_shards, _split_shard_range(shards)))
            .groupBy("id")
            .agg(F.sum("taken").alias("taken"))
        )
        # Boundary tokens and the rare token also start bigrams, so they get rows with a null word.
        words.join(discounted_counts, "id", "full").fillna(0.0, "taken").write.parquet(
            f"{folder}/unigrams"
        )
    metadata = {
        "texts": n_texts,
        "min_count": smoothing.min_count,
        "max_vocabulary": max_vocabulary,
        "shards": shards,
    }
    files.write_marker(spark, f"{folder}/model.json", metadata)


def _emit_trigram_lookups(
    batches: Iterator[pa.RecordBatch], unigrams: Broadcast, shards: int, half: range
) -> Iterator[pa.RecordBatch]:
    for chunk_id, trigrams in _chunk_trigrams(batches, unigrams, shards, half):
        keys, _ = distinct_trigrams(trigrams)
        shard_ids, idx_by_shard = partition_by_shard(keys, shards)
        chunk_ids = np.full(len(shard_ids), chunk_id)
        yield pa.record_batch(
            {
                "chunk": chunk_ids,
                "shard": shard_ids,
                "trigrams": pack_trigrams(idx_by_shard, keys),
            }
        )


def _resolve_trigram_lookups(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for shard_id, slices in _iter_shard_slices(batches):
        shard = trigram_shards.Shard(folder, shard_id)
        for batch in slices:
            trigrams, _ = unpack_trigrams(batch["trigrams"])
            codes = RaggedArray(
                shard.look_up(trigrams.values).ravel(), 3 * trigrams.offsets
            )
            yield batch.drop_columns("trigrams").append_column(
                "codes", codes.to_binary()
            )


def _discounted_bigram_counts(
    ids: np.ndarray, chunk: pa.Table, frequent_discounted_counts: np.ndarray
) -> np.ndarray:
    """Return the total discounted count of the bigrams that start with each of a chunk's ids."""
    tail_ids, tail_counts = (
        chunk[name][0].values.to_numpy() for name in ("joined_ids", "joined_taken")
    )
    counts = frequent_discounted_counts.take(ids, mode="clip")
    tail_idx = np.flatnonzero(ids >= len(frequent_discounted_counts))
    counts[tail_idx] = tail_counts[np.searchsorted(tail_ids, ids[tail_idx])]
    return counts


def _score_chunk(
    chunk: pa.Table,
    results: pa.Table,
    unigrams: _Unigrams,
    frequent_discounted_counts: np.ndarray,
    shards: int,
) -> pa.Table:
    """Compute each text's token count, unknown token count, add-one score and score gain from context."""
    tokens = unpack(chunk["tokens"].combine_chunks()).values
    stored_ids = unigrams.as_stored(tokens)
    keys, key_idx = distinct_trigrams(extract_trigrams(stored_ids))
    _, idx_by_shard = partition_by_shard(keys, shards)
    codes = np.empty((3, len(keys)), np.uint8)
    codes[:, idx_by_shard.values] = (
        encode_utf8(results.sort_by("shard")["codes"].combine_chunks())
        .values.reshape(-1, 3)
        .T
    )

    counts = unigrams.counts(tokens) * (tokens != RARE)
    context_counts = np.where(
        stored_ids == RARE, max(unigrams.first_counts[RARE], 1), np.maximum(counts, 1)
    )
    backoffs = (
        1
        - _discounted_bigram_counts(stored_ids, chunk, frequent_discounted_counts)
        / context_counts
    )

    positions = np.flatnonzero(tokens != BEGIN)
    targets = RaggedArray(
        tokens[positions], np.append(0, np.flatnonzero(tokens[positions] == END) + 1)
    )
    p_add_one = (counts[positions] + 1) / unigrams.denominator
    codebook = trigram_shards.PROBABILITY_CODEBOOK
    p_unigram = np.where(
        stored_ids[positions] == RARE, unigrams.rare_probability, p_add_one
    )
    p_bigram = (
        codebook[codes[0][key_idx[positions - 1]]] + backoffs[positions - 1] * p_unigram
    )
    p_trigram = (
        codebook[codes[2][key_idx[positions - 2]]]
        + codebook[codes[1][key_idx[positions - 2]]] * p_bigram
    )
    return pa.table(
        {
            "doc_id": chunk["doc_ids"][0].values,
            "n_tokens": targets.sizes,
            "n_unknown": targets.where(targets.values == RARE).sizes,
            "base_score": targets.sums(np.log10(p_add_one)),
            "context_gain": targets.sums(np.log10(p_trigram / p_unigram)),
        }
    )


def score_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Score each row's full ``text`` with the model that :func:`train_language_model` wrote to ``folder``.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10
    probability under the add-one model), ``score`` (log10 probability under the trigram model) and the trigram
    ``perplexity``. All unseen words map to a single token.

    A null or empty text is scored as just the end token. Rows are scored independently, so null and duplicate ids pass
    through, and empty input produces empty output. Other columns are ignored.
    """
    spark = docs.sparkSession
    metadata = files.read_marker(spark, f"{folder}/model.json")
    unigram_table = spark.read.schema(_UNIGRAM_SCHEMA).parquet(f"{folder}/unigrams")
    shards = metadata["shards"]
    words = unigram_table.where(col("id") >= FIRST_WORD)
    contexts = unigram_table.select("id", "taken")
    unigram_model = _Unigrams(words, metadata["texts"], metadata["min_count"])
    vocabulary = _Vocabulary(words, metadata["max_vocabulary"])
    frequent = contexts.where(col("id") < vocabulary.n_ids).toArrow()
    discounted_counts = np.zeros(vocabulary.n_ids)
    discounted_counts[frequent["id"].to_numpy()] = frequent["taken"].to_numpy()
    unigrams = broadcast_by_value(spark, unigram_model)
    frequent_discounted_counts = spark.sparkContext.broadcast(discounted_counts)

    with written_steps(spark, "scoring") as scratch:
        rows = docs.select(col("doc_id").cast("long"), "text")
        encoded = _encode_documents(rows, words, vocabulary, scratch)
        resolve_lookups = partial(
            _resolve_trigram_lookups, folder=_trie_folder(spark, folder)
        )

        def look_up_trigrams(half: range) -> DataFrame:
            emit_lookups = partial(
                _emit_trigram_lookups, unigrams=unigrams, shards=shards, half=half
            )
            requests = encoded.select("chunk", "tokens").mapInArrow(
                emit_lookups, "chunk long, shard long, trigrams binary"
            )
            # Materialize the results so the request and result shuffles are never on disk at the same time.
            results = _sort_by_shard(requests).mapInArrow(
                resolve_lookups, "chunk long, shard long, codes binary"
            )
            return scratch.keep(results).rows

        lookup_results = reduce(
            DataFrame.union, map(look_up_trigrams, _split_shard_range(shards))
        )
        cogrouped = encoded.groupBy("chunk").cogroup(lookup_results.groupBy("chunk"))
        scored = cogrouped.applyInArrow(
            lambda chunk, results: _score_chunk(
                chunk, results, unigrams.value, frequent_discounted_counts.value, shards
            ),
            "doc_id long, n_tokens long, n_unknown long, base_score double, context_gain double",
        )
        score = col("base_score") + col("context_gain")
        scores = scored.select(
            "doc_id",
            "n_tokens",
            ((col("n_tokens") - col("n_unknown")) * min(metadata["texts"], 1)).alias(
                "n_known"
            ),
            lit(unigram_model.tokens).cast("long").alias("train_tokens"),
            "base_score",
            score.alias("score"),
            F.pow(10, -score / col("n_tokens")).alias("perplexity"),
        )
        return materialize(scores, "scores")
