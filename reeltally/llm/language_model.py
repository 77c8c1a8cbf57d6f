"""A class-based bigram language model (Brown et al., 1992) for scoring texts by perplexity.

A token's probability is P(class | previous class) * P(word | class). Tokens are the case-folded
words of a text followed by an end-of-text token. Words are identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.numbers import coalesce_zero
from reeltally.llm.arrays import (
    Batches,
    make_batch,
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    sum_runs,
    split_text_batches,
)
from reeltally.llm.columns import limit_arrow_batch_size
from reeltally.llm.word_classes import (
    END,
    EncodedCorpus,
    exchange_classes,
    collect_shared_classes,
    unit_dtype,
)
from reeltally.llm.words import Words
from reeltally.sources.scratch import Workspace, materialize

_SUFFIX_BUCKETS = 4096
_FIRST_WORD_UNIT = 1 + _SUFFIX_BUCKETS
_WORD_COUNT_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class ClassModel:
    """A class-based bigram model fitted by :func:`train_class_model`.

    ``vocabulary`` holds the count of every training word and stays distributed; only
    ``common_words``, sorted by descending frequency, is broadcast. ``classes`` is indexed by
    clustering unit: the end token, the suffix buckets, then the individually clustered common
    words. ``joined_classes`` holds the ``class`` of every other individually clustered ``word``.
    """

    vocabulary: DataFrame
    common_words: np.ndarray
    common_counts: np.ndarray
    classes: np.ndarray
    joined_classes: DataFrame
    bigrams: np.ndarray
    class_words: np.ndarray

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.bigrams.sum())

    @property
    def n_texts(self) -> int:
        """The number of training texts, which equals the number of end tokens."""
        return int(self.bigrams[END].sum())

    @property
    def n_types(self) -> int:
        """The number of distinct training tokens."""
        return int(self.class_words.sum()) + (self.n_texts > 0)

    def emission_totals(self) -> np.ndarray:
        """Return the sum of ``count + 1`` over each class's words, plus one for unseen words."""
        return self.bigrams.sum(axis=0) + self.class_words + 1

    def transitions(self) -> np.ndarray:
        """Return class transition probabilities, smoothed towards the class unigram distribution."""
        totals = self.emission_totals()
        smoothed = self.bigrams + len(totals) * totals / totals.sum()
        return smoothed / smoothed.sum(axis=1, keepdims=True)


def train_class_model(
    docs: DataFrame,
    n_classes: int = 32,
    min_count: int = 20,
    tolerance: float = 5e-3,
    max_passes: int = 12,
    broadcast_words: int = 1 << 18,
) -> ClassModel:
    """Count all words in ``docs`` and assign each to a class by exchange clustering.

    Words that occur at least ``min_count`` times are clustered individually. Rarer words have too
    little context and are clustered in groups by suffix, which also gives unseen words a class.
    Every word keeps its own count. ``broadcast_words`` only controls how many counts and classes
    are looked up in a broadcast variable instead of through a join.

    Null or blank text counts as a single end token, and duplicate rows are counted each time. A
    model trained on empty input treats every token as unknown.
    """
    if n_classes < 2 or max_passes < 1:
        raise ValueError("at least two classes and one pass are needed")
    texts = limit_arrow_batch_size(docs.select("text"))
    sc = docs.sparkSession.sparkContext
    partial_counts = texts.mapInArrow(
        _count_words, "word long, ending long, count long"
    )
    vocabulary = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    top_words = _collect_top_words(vocabulary, max(broadcast_words, n_classes - 2))
    words = top_words["word"].to_numpy()
    counts = top_words["count"].to_numpy()
    frequent_words = words[counts >= min_count]
    is_frequent = F.col("count") >= min_count
    n_shared = _FIRST_WORD_UNIT + len(frequent_words)
    words_broadcast = sc.broadcast(frequent_words)

    with Workspace() as workspace:
        classes, corrections = (
            _initialize_classes(docs.sparkSession, frequent_words, n_classes),
            None,
        )
        overflow_words = _get_remaining_words(vocabulary, words, counts).where(
            is_frequent
        )
        if not overflow_words.isEmpty():
            unit = n_shared + F.monotonically_increasing_id()
            overflow_words = workspace.store(
                overflow_words.select(unit.alias("unit"), "word")
            )
            classes = classes.union(overflow_words.withColumn("class", F.lit(1)))
            corrections = workspace.store(
                _compute_bigram_corrections(texts, words_broadcast, overflow_words)
            )
        sequences = workspace.store(
            texts.mapInArrow(partial(_encode, words_broadcast), "units binary")
        )
        corpus, classes = EncodedCorpus(
            sequences, n_shared, corrections
        ), workspace.store(classes)
        classes, bigrams = exchange_classes(
            corpus, classes, n_classes, tolerance, max_passes
        )

    unit_classes = collect_shared_classes(classes, n_shared)
    class_words = np.zeros(n_classes, np.int64)
    for suffix, count in (
        vocabulary.where(~is_frequent).groupBy("ending").count().collect()
    ):
        class_words[unit_classes[suffix]] += count
    clustered_words = classes.where(F.col("unit") >= _FIRST_WORD_UNIT)
    for word_class, count in clustered_words.groupBy("class").count().collect():
        class_words[word_class] += count
    joined_classes = classes.where(F.col("unit") >= n_shared).select("word", "class")
    return ClassModel(
        vocabulary, words, counts, unit_classes, joined_classes, bigrams, class_words
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Compute the log probability and perplexity of each text under ``model``.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under a
    unigram model with add-one smoothing. Common words use a broadcast lookup and only the rest are
    joined, so the join has no hot keys.

    Null or blank text is scored as a single end token. Each row is scored independently and
    without truncation, even if its id is null or duplicated. Other columns are ignored. Empty
    input returns no rows.
    """
    transition_scores = np.log10(model.transitions() / model.emission_totals())
    classes = model.classes.astype(unit_dtype(len(transition_scores)))
    tables = model.common_words, np.log10(model.common_counts + 1), classes
    score_partition = partial(
        _score_batches, docs.sparkSession.sparkContext.broadcast(tables)
    )
    schema = (
        "doc_id long, n_tokens long, classes binary, log_counts double,"
        " rare array<struct<word: long, place: int>>"
    )

    @F.arrow_udf("double")
    def sum_transitions(classes: pa.Array, class_overrides: pa.Array) -> pa.Array:
        return pa.array(
            _sum_transition_scores(transition_scores, classes, class_overrides)
        )

    texts = limit_arrow_batch_size(docs.select(F.col("doc_id").cast("long"), "text"))
    with Workspace() as workspace:
        texts = texts.mapInArrow(score_partition, schema)
        texts = workspace.store(
            texts.withColumn("row", F.monotonically_increasing_id())
        )
        rare_words = texts.select("row", F.inline("rare"))
        with_counts = rare_words.join(model.vocabulary, "word")
        with_classes = with_counts.join(
            model.joined_classes.hint("shuffle_hash"), "word", "left"
        )
        class_override = F.when(F.col("class").isNotNull(), F.struct("place", "class"))
        rare_stats = with_classes.groupBy("row").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            F.collect_list(class_override).alias("joined"),
        )
        n_unknown = (
            F.size("rare") - coalesce_zero("rare_known") + int(model.n_texts == 0)
        )
        log_counts = (
            F.col("log_counts")
            + coalesce_zero("rare_logs")
            + float(np.log10(model.n_texts + 1))
        )
        unigram_log_norm = -F.col("n_tokens") * float(
            np.log10(model.n_tokens + model.n_types + 1)
        )
        scores = texts.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - n_unknown).alias("n_known"),
            (log_counts + unigram_log_norm).alias("base_score"),
            (log_counts + sum_transitions("classes", "joined")).alias("score"),
        )
        return materialize(
            scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
        )


def _collect_top_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Collect the ``limit`` most frequent words, using a histogram to find the count cutoff."""
    histogram = vocabulary.groupBy("count").agg(F.count("*").alias("words"))
    cutoff, cumulative_words = 1, 0
    for cutoff, n_words in histogram.orderBy(F.desc("count")).limit(limit).collect():
        if (cumulative_words := cumulative_words + n_words) >= limit:
            break
    candidates = vocabulary.where(F.col("count") >= cutoff)
    return candidates.orderBy(F.desc("count"), "word").limit(limit).toArrow()


def _get_remaining_words(
    vocabulary: DataFrame, words: np.ndarray, counts: np.ndarray
) -> DataFrame:
    """Return the vocabulary excluding the ``words`` selected by :func:`_collect_top_words`."""
    if not len(words):
        return vocabulary
    count, cutoff = F.col("count"), int(counts[-1])
    return vocabulary.where(
        (count < cutoff) | (count == cutoff) & (F.col("word") > int(words[-1]))
    )


def _initialize_classes(
    spark: SparkSession, own_words: np.ndarray, n_classes: int
) -> DataFrame:
    """Give the end token and the most frequent words a class each; put other units in class 1."""
    words = np.concatenate([np.arange(_FIRST_WORD_UNIT), own_words])
    classes = np.ones(len(words), np.int64)
    seed_ranks = np.arange(min(len(own_words), n_classes - 2))
    classes[END], classes[_FIRST_WORD_UNIT + seed_ranks] = END, 2 + seed_ranks
    units = pa.table({"unit": np.arange(len(words)), "word": words, "class": classes})
    return spark.createDataFrame(units)


def _compute_bigram_corrections(
    texts: DataFrame, own_words: Broadcast, overflow_words: DataFrame
) -> DataFrame:
    """Compute the bigram count deltas from replacing suffix units with overflow word units.

    ``overflow_words`` are clustered individually but did not fit in the broadcast. Replacement
    runs left to right: the previous token already has its final unit, while the next does not.
    """
    schema = "word long, ending int, before int, after int, word_before long"
    tokens = texts.mapInArrow(partial(_emit_suffix_tokens, own_words), schema)
    overflow_words = overflow_words.hint("shuffle_hash")
    # With no previous word to look up, use the word itself as the join key to avoid skew on null.
    tokens = tokens.join(overflow_words, "word").withColumn(
        "key", F.coalesce("word_before", "word")
    )
    tokens = tokens.join(overflow_words.toDF("unit_before", "key"), "key", "left")
    previous_unit = F.when(F.col("word_before").isNotNull(), F.col("unit_before"))
    unit_cols = {name: F.col(name).cast("long") for name in ("ending", "after")}
    deltas = tokens.withColumns(
        unit_cols | {"before": F.coalesce(previous_unit, "before")}
    ).selectExpr(
        "stack(4, before, unit, 1, before, ending, -1, unit, after, 1, ending, after, -1)"
        " as (first, second, count)"
    )
    return (
        deltas.groupBy("first", "second")
        .agg(F.sum("count").alias("count"))
        .where("count != 0")
    )


def _suffix_units(words: Words) -> np.ndarray:
    return 1 + (words.endings() % _SUFFIX_BUCKETS).astype(np.int64)


def _token_units(words: Words, ranks: np.ndarray, n_frequent: int) -> np.ndarray:
    """Map tokens to unit ids, given each word's rank among the common words (-1 if absent)."""
    is_frequent = (ranks >= 0) & (ranks < n_frequent)
    units = np.where(is_frequent, _FIRST_WORD_UNIT + ranks, _suffix_units(words))
    return np.insert(units, sizes_to_offsets(words.counts)[1:], END)


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(buffer: list[pa.RecordBatch]) -> Batches:
        groups = pa.Table.from_batches(buffer).group_by(
            ["word", "ending"], use_threads=False
        )
        counts = groups.aggregate([([], "count_all")])
        return counts.rename_columns({"count_all": "count"}).to_batches()

    buffer = []
    for batch in split_text_batches(batches):
        words = Words(batch["text"])
        buffer.append(
            make_batch(word=words.hashes().view(np.int64), ending=_suffix_units(words))
        )
        if sum(map(len, buffer)) >= _WORD_COUNT_BATCH_SIZE:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _encode(own_words: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    index = pd.Index(own_words.value)
    for batch in split_text_batches(batches):
        words = Words(batch["text"])
        units = _token_units(
            words, index.get_indexer(words.hashes().view(np.int64)), len(index)
        )
        units = units.astype(unit_dtype(_FIRST_WORD_UNIT + len(index)))
        yield make_batch(
            units=to_binary_array(units, sizes_to_offsets(words.counts + 1))
        )


def _emit_suffix_tokens(
    own_words: Broadcast, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each token that :func:`_encode` maps to a suffix unit, with its adjacent units."""
    index = pd.Index(own_words.value)
    for batch in split_text_batches(batches):
        words = Words(batch["text"])
        hashes = words.hashes().view(np.int64)
        units = _token_units(words, index.get_indexer(hashes), len(index)).astype(
            np.int32
        )
        tokens = np.insert(hashes, sizes_to_offsets(words.counts)[1:], END)
        is_suffix = (units != END) & (units < _FIRST_WORD_UNIT)
        positions = np.flatnonzero(is_suffix)
        yield make_batch(
            word=tokens[positions],
            ending=units[positions],
            before=units[positions - 1],
            after=units[positions + 1],
            word_before=pa.array(tokens[positions - 1], mask=~is_suffix[positions - 1]),
        )


def _score_batches(tables: Broadcast, batches: Batches) -> Iterator[pa.RecordBatch]:
    common_words, log_counts, unit_classes = tables.value
    index = pd.Index(common_words)
    log_counts = np.append(log_counts, 0.0)
    for batch in split_text_batches(batches):
        words = Words(batch["text"])
        hashes = words.hashes().view(np.int64)
        offsets = sizes_to_offsets(words.counts)
        ranks = index.get_indexer(hashes)
        classes = unit_classes[
            _token_units(words, ranks, len(unit_classes) - _FIRST_WORD_UNIT)
        ]
        rare_idx = np.flatnonzero(ranks < 0)
        rare_offsets = np.searchsorted(rare_idx, offsets).astype(np.int32)
        positions = (rare_idx - np.repeat(offsets[:-1], np.diff(rare_offsets))).astype(
            np.int32
        )
        rare_words = pa.StructArray.from_arrays(
            [hashes[rare_idx], positions], ["word", "place"]
        )
        yield make_batch(
            doc_id=batch["doc_id"],
            n_tokens=words.counts + 1,
            classes=to_binary_array(classes, sizes_to_offsets(words.counts + 1)),
            log_counts=sum_runs(log_counts[ranks], words.counts),
            rare=pa.ListArray.from_arrays(rare_offsets, rare_words),
        )


def _sum_transition_scores(
    scores: np.ndarray, sequences: pa.Array, class_overrides: pa.Array
) -> np.ndarray:
    """Sum the transition ``scores`` of each class sequence after applying ``class_overrides``."""
    data, offsets = flatten_bytes(sequences)
    classes = data.view(unit_dtype(len(scores))).copy()
    offsets = offsets // classes.itemsize
    positions, new_classes = (
        field.to_numpy() for field in class_overrides.flatten().flatten()
    )
    starts = np.repeat(
        offsets[:-1], class_overrides.value_lengths().fill_null(0).to_numpy()
    )
    classes[starts + positions] = new_classes
    # Every batch ends with an end token, which np.roll wraps around to precede the first text.
    return sum_runs(scores[np.roll(classes, 1), classes], np.diff(offsets))
