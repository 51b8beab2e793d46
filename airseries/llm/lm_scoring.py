"""Score documents with a recurrent language model trained on the same corpus.

The corpus is read in three passes: counting, training and scoring. Training is data-parallel: each
task starts from the broadcast weights and trains on its partition, and the results are averaged,
weighted by token count. Only the frequent tokens and model weights, both bounded in size, are
collected and broadcast. All other token counts stay in a table and are looked up with a join.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    xxhash64,
)

from airseries.llm.frames import select_id_and_text
from airseries.llm.gru import END, LanguageModel
from airseries.llm.vectors import sum_vectors
from airseries.llm.words import (
    CHUNK_BYTES,
    NON_SPACE,
    chunks,
    to_list_array,
    bounds_to_segment_ids,
    split_words,
    limit_arrow_batch_size,
)
from airseries.operators.vectorized import Batches
from airseries.sources.scratch import materialize

# Words are never empty, so the end token cannot collide with a real word.
_END_TOKEN_TEXT = ""
# Model token id for out-of-vocabulary (OOV) words. In-vocabulary word ids start after it.
_UNKNOWN_ID = END + 1
_MAX_VOCAB_WORD_BYTES = 64
_PARTIAL_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_listed long, listed_sum double, "
    "score double, unlisted array<string>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters."""

    hidden: int = 16
    vocabulary: int = 8_192
    classes: int = 64
    window: int = 32
    learning_rate: float = 0.2
    # Number of rounds in the single training epoch. Each round uses twice as much data as the
    # previous one and ends by averaging the weights across tasks.
    averagings: int = 3
    # Maximum number of word counts to broadcast. The rest are joined, so counts are unaffected.
    listed_words: int = 262_144


class _Vocabulary(NamedTuple):
    """The most frequent words in descending count order, with totals over all training tokens."""

    words: pa.Array
    counts: np.ndarray
    n_tokens: int
    # Add-one smoothed counts per model token. They sum to total tokens + distinct tokens + 1.
    masses: np.ndarray
    total_mass: int


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows where `held_out` is not true, and score all rows.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended.
    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    and two log10 probabilities for the full text. `base_score` uses an add-one smoothed unigram
    model with one bucket for unseen words. `score` uses the recurrent model, which predicts all
    out-of-vocabulary words as one token and splits its probability by the same smoothed counts.

    Null or empty text yields only the end token. Long texts are scored in full, in bounded memory.
    Duplicate rows and rows with null ids are each counted and returned. Without training data,
    `base_score` is 0 and the model is untrained. The weights, and therefore `score`, vary slightly
    with input partitioning; all other columns are exact.
    """
    limit_arrow_batch_size(docs.sparkSession)
    input_docs = select_id_and_text(docs, held_out=coalesce(held_out, lit(False)))
    train_docs = input_docs.filter("NOT held_out")
    token_counts = _count_tokens(train_docs)
    vocab = _build_vocabulary(token_counts, config)
    weights = _train(train_docs, vocab, config)

    partial_scores = materialize(
        _score(input_docs, vocab, weights, config).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    # An unseen word adds log10(0 + 1) to both sums, so an inner join is enough.
    rare_word_scores = (
        partial_scores.select("row", explode("unlisted").alias("token"))
        .join(token_counts, "token")
        .groupBy("row")
        .agg(
            count("*").alias("n_joined"), F.sum(log10(col("count") + 1)).alias("joined")
        )
    )
    rare_word_correction = coalesce("joined", lit(0.0))
    log_normalizer = col("n_tokens") * float(np.log10(vocab.total_mass))
    return partial_scores.join(rare_word_scores, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_listed") + coalesce("n_joined", lit(0))).alias("n_known"),
        lit(vocab.n_tokens).cast("long").alias("train_tokens"),
        (col("listed_sum") + rare_word_correction - log_normalizer).alias("base_score"),
        (col("score") + rare_word_correction).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary (end token first), dictionary-encoded tokens and text offsets."""
    words = split_words(texts, NON_SPACE)
    encoded = words.strings().dictionary_encode()
    distinct_tokens = pa.concat_arrays(
        [pa.array([_END_TOKEN_TEXT]), encoded.dictionary.cast(pa.string())]
    )
    codes = np.insert(encoded.indices.to_numpy() + 1, words.bounds[1:], 0)
    return distinct_tokens, codes, words.bounds + np.arange(len(words.bounds))


def _to_model_ids(ranks: np.ndarray, config: TrainingConfig) -> np.ndarray:
    """Map the vocabulary ranks of the distinct tokens from `_tokenize` to model token ids."""
    ids = np.where(
        (ranks >= 0) & (ranks < config.vocabulary), ranks + _UNKNOWN_ID + 1, _UNKNOWN_ID
    )
    ids[0] = END
    return ids


def _lookup_ranks(tokens: pa.Array, words: pa.Array) -> np.ndarray:
    return pc.index_in(tokens, words).fill_null(-1).to_numpy()


def _count_tokens(train_docs: DataFrame) -> DataFrame:
    def count_partition_tokens(batches: Batches) -> Batches:
        for chunk in chunks(batches, 2 * CHUNK_BYTES):
            distinct_tokens, codes, _ = _tokenize(chunk["text"])
            yield pa.record_batch(
                {"token": distinct_tokens, "count": np.bincount(codes)}
            )

    partial_counts = train_docs.select("text").mapInArrow(
        count_partition_tokens, "token string, count long"
    )
    return materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )


def _build_vocabulary(token_counts: DataFrame, config: TrainingConfig) -> _Vocabulary:
    """Select the most frequent words using a histogram of counts to avoid a global sort.

    Words with the same count are either all included or all excluded.
    """
    is_end = col("token") == _END_TOKEN_TEXT
    is_eligible = ~is_end & (octet_length("token") <= _MAX_VOCAB_WORD_BYTES)
    histogram = (
        token_counts.groupBy(
            "count", is_end.alias("is_end"), is_eligible.alias("listable")
        )
        .agg(count("*").alias("tokens"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies, end_mask, eligible_mask, n_distinct = (
        column.to_numpy() for column in histogram.columns
    )
    count_cutoff = frequencies[
        np.cumsum(n_distinct * eligible_mask) > config.listed_words
    ].max(initial=0)
    top_words = token_counts.filter(
        is_eligible & (col("count") > int(count_cutoff))
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("token", "ascending")])

    n_tokens = int(frequencies @ n_distinct)
    word_counts = top_words["count"].to_numpy()
    total_mass = n_tokens + int(n_distinct.sum()) + 1
    end_mass = frequencies @ end_mask + 1
    word_masses = word_counts[: config.vocabulary] + 1
    oov_mass = max(total_mass - end_mass - word_masses.sum(), 1)
    masses = np.concatenate([[end_mass, oov_mass], word_masses])
    return _Vocabulary(
        top_words["token"].combine_chunks(), word_counts, n_tokens, masses, total_mass
    )


def _train(
    train_docs: DataFrame, vocab: _Vocabulary, config: TrainingConfig
) -> np.ndarray:
    sc = train_docs.sparkSession.sparkContext
    model_words = pa.concat_arrays([vocab.words[: config.vocabulary]])

    def train_round(round_docs: DataFrame, initial_weights: np.ndarray) -> np.ndarray:
        model_broadcast = sc.broadcast((model_words, vocab.masses, initial_weights))

        def train_partition(batches: Batches) -> np.ndarray:
            words, masses, weights = model_broadcast.value
            model = LanguageModel(masses, config.hidden, config.classes, weights)
            n_tokens = 0
            for chunk in chunks(batches):
                distinct_tokens, codes, _ = _tokenize(chunk["text"])
                token_ids = _to_model_ids(
                    _lookup_ranks(distinct_tokens, words), config
                )[codes]
                model.train(token_ids, config.window, config.learning_rate)
                n_tokens += len(token_ids)
            return np.append(model.vector * n_tokens, n_tokens)

        sums = sum_vectors(
            round_docs.select("text"), train_partition, len(initial_weights) + 1
        )
        model_broadcast.unpersist()
        return (
            (sums[:-1] / sums[-1]).astype(np.float32) if sums[-1] else initial_weights
        )

    weights = LanguageModel(vocab.masses, config.hidden, config.classes).vector
    hash_bucket = pmod(xxhash64("doc_id"), lit(2**config.averagings - 1)) + 1
    for round_index in range(config.averagings):
        weights = train_round(
            train_docs.filter(shiftright(hash_bucket, round_index) == 1), weights
        )
    return weights


def _score(
    docs: DataFrame, vocab: _Vocabulary, weights: np.ndarray, config: TrainingConfig
) -> DataFrame:
    """Compute partial unigram and model scores, treating the counts of `unlisted` words as 0."""
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        (vocab.words, vocab.counts, vocab.masses, weights)
    )

    def score_partition(batches: Batches) -> Batches:
        words, word_counts, masses, model_weights = model_broadcast.value
        model = LanguageModel(masses, config.hidden, config.classes, model_weights)
        for chunk in chunks(batches, 2 * CHUNK_BYTES):
            distinct_tokens, codes, bounds = _tokenize(chunk["text"])
            ranks = _lookup_ranks(distinct_tokens, words)
            ids = _to_model_ids(ranks, config)
            counts = np.append(word_counts, 0)[ranks]
            counts[0] = masses[END] - 1
            log_counts = np.log10(counts + 1)
            oov_log_probs = np.where(
                ids == _UNKNOWN_ID, log_counts - np.log10(masses[_UNKNOWN_ID]), 0.0
            )
            model_log_probs = model.log_likelihoods(
                ids[codes], bounds, config.window
            ) / np.log(10)
            unlisted_positions = np.flatnonzero((counts == 0)[codes])
            unlisted_rows = bounds_to_segment_ids(bounds)[unlisted_positions]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "n_tokens": np.diff(bounds),
                    "n_listed": np.diff(bounds)
                    - np.bincount(unlisted_rows, minlength=len(chunk)),
                    "listed_sum": np.add.reduceat(log_counts[codes], bounds[:-1]),
                    "score": model_log_probs
                    + np.add.reduceat(oov_log_probs[codes], bounds[:-1]),
                    "unlisted": to_list_array(
                        unlisted_rows,
                        distinct_tokens.take(codes[unlisted_positions]),
                        len(chunk),
                    ),
                }
            )

    return docs.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)
