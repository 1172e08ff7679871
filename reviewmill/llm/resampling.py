"""Select the documents most similar to a target by importance resampling on hashed n-grams (Xie et al., 2023).

Unigrams and bigrams are hashed into buckets with CRC-32. A bucket's gain is the log ratio of its frequency in the
target to its frequency in the corpus, and a document's weight is the mean gain of its features. Taking the highest
weights after adding Gumbel noise yields a sample without replacement.

A few frequent words make up most of a text, so their checksums and the buckets of frequent bigrams are precomputed
in a broadcast head vocabulary. Only tail features are hashed byte by byte, and a bigram's hash resumes from the CRC
state of its first word. Both paths give the same bucket, so the head vocabulary affects performance, never results.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    desc,
    floor,
    lit,
    log,
    sha2,
    substring,
    when,
)

from reviewmill.llm.ranking import add_global_row_number
from reviewmill.llm.staging import (
    DOCUMENT_KEY,
    join_on_document_key,
    select_with_document_key,
    staging,
    unique_column_name,
    with_struct_fields,
)
from reviewmill.llm.words import (
    ALPHANUMERIC_TRANSLATION,
    make_text_udf,
    iter_text_chunks,
)

BUCKETS = 10_000
SAMPLE_PERCENT = 25
MIN_WORDS = 20
SEED = 7

# Gains, weights and scores are fixed-point integers: natural logarithms multiplied by this scale.
FIXED_POINT_SCALE = 1000

# Maximum number of features in the head vocabulary and maximum bytes per word. Together they cap its size at 10 MB.
HEAD_FEATURES = 2**16
HEAD_WORD_BYTES = 32

# Bucket totals are collected to the driver and gains are sent to every task, at eight bytes per bucket.
MAX_BUCKETS = 2**22

# Minimum occurrences within a chunk (about 1 MB) for a feature to become a head vocabulary candidate.
_MIN_COUNT_PER_CHUNK = 3
_UNKNOWN_WORD_ID = -1


@dataclass(frozen=True, eq=False)
class HeadVocabulary:
    """Precomputed hash lookup tables for the most frequent features.

    ``numbers`` maps each word to its id. ``checksums[id]`` is the word's CRC, and ``states[id]`` is the CRC of the
    word followed by a space. ``pair_keys`` holds the bigram keys in ascending order, and ``pair_buckets`` their
    buckets. Every array ends with a sentinel entry that keeps out-of-vocabulary lookups in bounds.
    """

    buckets: int
    numbers: dict[bytes, int]
    checksums: np.ndarray
    states: np.ndarray
    pair_keys: np.ndarray
    pair_buckets: np.ndarray

    @classmethod
    def of(cls, features: Iterable[bytes], buckets: int = BUCKETS) -> HeadVocabulary:
        """Build a vocabulary from the given unigrams and bigrams, including each bigram's individual words."""
        if not 1 <= buckets <= MAX_BUCKETS:
            raise ValueError(f"buckets must lie between 1 and {MAX_BUCKETS}")
        ngrams = [feature.split() for feature in features]
        word_ids = {
            word: word_id
            for word_id, word in enumerate(dict.fromkeys(chain.from_iterable(ngrams)))
        }
        bucket_by_key = {
            _pair_key(*map(word_ids.get, words)): zlib.crc32(b" ".join(words)) % buckets
            for words in ngrams
            if len(words) == 2
        }
        keys = sorted(bucket_by_key)
        return cls(
            buckets,
            word_ids,
            checksums=np.array([*map(zlib.crc32, word_ids), 0]),
            states=np.array([*(zlib.crc32(word + b" ") for word in word_ids), 0]),
            pair_keys=np.array([*keys, np.iinfo(np.int64).max]),
            pair_buckets=np.array([*map(bucket_by_key.get, keys), 0]),
        )

    def hash(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word count per text, the unigram buckets and the bigram buckets, all in input order."""
        word_counts, words = _tokenize(texts)
        word_ids = np.fromiter(
            map(self.numbers.get, words, repeat(_UNKNOWN_WORD_ID)), np.int64, len(words)
        )
        checksums = self.checksums[word_ids]
        states = self.states[word_ids]
        misses = np.flatnonzero(word_ids == _UNKNOWN_WORD_ID)
        checksums[misses] = _compute_crc32(words[misses], np.zeros_like(misses))
        states[misses] = _compute_crc32(repeat(b" "), checksums[misses])

        starts = _pair_starts(word_counts)
        keys = _pair_key(word_ids[starts], word_ids[starts + 1])
        key_indices = np.searchsorted(self.pair_keys, keys)
        pair_buckets = self.pair_buckets[key_indices]
        misses = np.flatnonzero(self.pair_keys[key_indices] != keys)
        pair_buckets[misses] = (
            _compute_crc32(words[starts[misses] + 1], states[starts[misses]])
            % self.buckets
        )
        return word_counts, checksums % self.buckets, pair_buckets


@dataclass(frozen=True, eq=False)
class ImportanceModel:
    """Per-bucket feature counts for the corpus and the target. ``head`` broadcasts the ``HeadVocabulary`` fields."""

    head: Broadcast
    corpus_totals: np.ndarray
    target_totals: np.ndarray

    @property
    def gains(self) -> np.ndarray:
        """The log ratio of each bucket's target frequency to its corpus frequency, with add-one smoothing."""
        corpus_counts = self.corpus_totals + 1.0
        target_counts = self.target_totals + 1.0
        ratios = (
            target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
        )
        return np.array(
            [math.floor(FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
        )


def fit_head_vocabulary(
    documents: DataFrame, buckets: int = BUCKETS, size: int = HEAD_FEATURES
) -> HeadVocabulary:
    """Build a vocabulary of the approximate top ``size`` features by merging each partition's most frequent ones."""
    with staging(documents.sparkSession):
        candidates = _select_binary_text(documents).mapInArrow(
            partial(_count_frequent_features, size=size), "feature binary, n bigint"
        )
        totals = candidates.groupBy("feature").agg(F.sum("n").alias("n"))
        top_features = totals.orderBy(desc("n"), "feature").limit(size).toArrow()
    return HeadVocabulary.of(top_features["feature"].to_pylist(), buckets)


def fit_importance(
    documents: DataFrame, target: DataFrame, head: HeadVocabulary | None = None
) -> ImportanceModel:
    """Compute exact per-bucket feature counts over the ``text`` column of both DataFrames.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Features are all unigrams
    and bigrams, including repeats. ``head`` determines the number of buckets. By default it is fitted on the
    documents in a separate pass; supply one fitted on an earlier corpus to skip that pass.

    Null and empty texts have no features, duplicate rows are all counted, and either DataFrame may be empty.
    """
    head = head or fit_head_vocabulary(documents)
    head_broadcast = documents.sparkSession.sparkContext.broadcast(vars(head))

    def collect_bucket_counts(df: DataFrame) -> np.ndarray:
        partial_counts = _select_binary_text(df).mapInArrow(
            partial(_count_features_per_bucket, shared=head_broadcast),
            "bucket bigint, n bigint",
        )
        sparse_counts = (
            partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros(head.buckets, np.int64)
        counts[sparse_counts["bucket"].to_numpy()] = sparse_counts["n"].to_numpy()
        return counts

    with staging(documents.sparkSession):
        return ImportanceModel(
            head_broadcast,
            collect_bucket_counts(documents),
            collect_bucket_counts(target),
        )


def add_importance_weights(documents: DataFrame, model: ImportanceModel) -> DataFrame:
    """Add ``n_words``, ``n_features`` and ``weight`` (the mean feature gain, rounded down) without a shuffle.

    Texts are never truncated. All three columns are 0 for a text that is null or has no words.
    """
    schema = "n_words bigint, n_features bigint, weight bigint"
    weights_udf = make_text_udf(
        partial(_compute_weights, shared=model.head, gains=model.gains), schema
    )
    return with_struct_fields(documents, weights_udf(col("text")))


def sample_by_importance(
    weighted: DataFrame,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``score`` (weight plus noise) and, for sampled rows, a 1-based ``rank``.

    Takes the output of ``add_importance_weights``. Among rows with at least ``min_words`` words, the top ``percent``
    percent by score (rounded down) are sampled, with ties going to the smaller id. The noise depends only on the seed
    and the id. Rows with a null id have a null score and are ineligible. Duplicate rows count as separate documents.
    Every column goes through the sort, so drop unneeded ones first.
    """
    if not 0 <= percent <= 100:
        raise ValueError("percent must lie between 0 and 100")
    position_col = unique_column_name(weighted.columns, "position")
    is_eligible = (col("n_words") >= min_words) & col("score").isNotNull()
    scored = weighted.withColumn(
        "score", col("weight") + _gumbel_noise(col("doc_id"), seed)
    )
    ranked = add_global_row_number(
        scored, [is_eligible.desc(), desc("score"), col("doc_id")], position_col
    )
    sample_size = ranked.filter(is_eligible).count() * percent // 100
    return ranked.withColumn(
        "rank", when(col(position_col) < sample_size, col(position_col) + 1)
    ).drop(position_col)


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = SAMPLE_PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return the documents that ``sample_by_importance`` selects for this target, with their ``rank``.

    The text column does not go through the sort. Duplicate rows are kept or dropped together and share their best rank.
    """
    weighted = add_importance_weights(
        documents.select("doc_id", "text"), fit_importance(documents, target)
    )
    sampled = sample_by_importance(
        select_with_document_key(weighted, "n_words", "weight"),
        percent,
        min_words,
        seed,
    ).filter(col("rank").isNotNull())
    ranks = sampled.groupBy(*DOCUMENT_KEY).agg(F.min("rank").alias("rank"))
    return join_on_document_key(
        documents, ranks, lambda result: {"rank": result["rank"]}
    ).filter(col("rank").isNotNull())


def _gumbel_noise(doc_id: Column, seed: int) -> Column:
    digest = sha2(concat(lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("bigint") + 0.5) / 2**32
    return floor(-FIXED_POINT_SCALE * log(-log(uniform)))


def _select_binary_text(df: DataFrame) -> DataFrame:
    return df.select(col("text").cast("binary"))


def _tokenize(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count per text and a flat array of all words."""
    tokenized = [text.translate(ALPHANUMERIC_TRANSLATION).split() for text in texts]
    word_counts = np.fromiter(map(len, tokenized), np.int64, len(tokenized))
    return word_counts, np.fromiter(
        chain.from_iterable(tokenized), object, word_counts.sum()
    )


def _pair_starts(word_counts: np.ndarray) -> np.ndarray:
    """Return the start index of every bigram, i.e. every word except the last of each text."""
    return np.delete(
        np.arange(word_counts.sum()), np.cumsum(word_counts[word_counts > 0]) - 1
    )


def _pair_key(
    first_id: np.ndarray | int, second_id: np.ndarray | int
) -> np.ndarray | int:
    """Pack two word ids into one key. If either word is unknown, the key is negative and matches no entry."""
    return first_id << 32 | second_id


def _compute_crc32(data: Iterable[bytes], states: np.ndarray) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, data, states.tolist()), np.int64, len(states))


def _count_frequent_features(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    feature_counts = Counter()
    for texts in iter_text_chunks(batches):
        word_counts, words = _tokenize(texts)
        encoded = pa.array(words, pa.binary()).dictionary_encode()
        vocab, word_ids = encoded.dictionary.to_numpy(
            False
        ), encoded.indices.to_numpy().astype(np.int64)
        freqs = np.bincount(word_ids, minlength=len(vocab))
        is_candidate = (freqs >= _MIN_COUNT_PER_CHUNK) & (
            np.fromiter(map(len, vocab), int, len(vocab)) <= HEAD_WORD_BYTES
        )
        feature_counts.update(
            dict(zip(vocab[is_candidate], freqs[is_candidate].tolist()))
        )

        starts = _pair_starts(word_counts)
        first_ids = word_ids[starts]
        second_ids = word_ids[starts + 1]
        keys, freqs = np.unique(
            _pair_key(first_ids, second_ids)[
                is_candidate[first_ids] & is_candidate[second_ids]
            ],
            return_counts=True,
        )
        keys, freqs = (
            keys[freqs >= _MIN_COUNT_PER_CHUNK],
            freqs[freqs >= _MIN_COUNT_PER_CHUNK],
        )
        feature_counts.update(
            dict(
                zip(
                    map(b" ".join, zip(*(vocab[ids] for ids in divmod(keys, 2**32)))),
                    freqs.tolist(),
                )
            )
        )
        if len(feature_counts) > 2 * size:
            feature_counts = Counter(dict(feature_counts.most_common(size)))
    top_features = dict(feature_counts.most_common(size))
    yield pa.record_batch(
        {
            "feature": pa.array(top_features.keys(), pa.binary()),
            "n": pa.array(top_features.values(), "int64"),
        }
    )


def _count_features_per_bucket(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    head = HeadVocabulary(**shared.value)
    totals = np.zeros(head.buckets, np.int64)
    for texts in iter_text_chunks(batches):
        totals += np.bincount(
            np.concatenate(head.hash(texts)[1:]), minlength=head.buckets
        )
    nonempty_buckets = np.flatnonzero(totals)
    yield pa.record_batch({"bucket": nonempty_buckets, "n": totals[nonempty_buckets]})


def _compute_weights(
    texts: list[bytes], shared: Broadcast, gains: np.ndarray
) -> dict[str, np.ndarray]:
    n_words, word_buckets, pair_buckets = HeadVocabulary(**shared.value).hash(texts)
    n_pairs = np.maximum(n_words - 1, 0)
    total_gains = _segment_sums(gains[word_buckets], n_words) + _segment_sums(
        gains[pair_buckets], n_pairs
    )
    return {
        "n_words": n_words,
        "n_features": n_words + n_pairs,
        "weight": total_gains // np.maximum(n_words + n_pairs, 1),
    }


def _segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum ``values`` over consecutive segments of the given lengths."""
    return np.diff(
        np.concatenate([[0], np.cumsum(values)])[np.cumsum(lengths)], prepend=0
    )
