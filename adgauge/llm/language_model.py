"""Document scoring with a neural language model trained on the corpus itself.

Texts are ASCII-lowercased, split on whitespace and terminated with an end token. The vocabulary is
factored into word classes (symbols) rather than truncated, so the network stays small at any corpus size:

    P(word | previous two tokens) = P(word's symbol | previous two symbols) * P(word | word's symbol)

The most frequent words each have their own symbol, and the rest are grouped by byte prefix. The first
factor comes from the log-bilinear network. The second uses add-one smoothing: the word's count plus one,
divided by the total smoothed count of all words with that symbol and one unseen word.
"""

from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    substring,
    zeroifnull,
)

from adgauge.llm.documents import Columns, map_batches, texts
from adgauge.llm.log_bilinear import LogBilinear, Scorer, Trainer
from adgauge.llm.text import (
    Words,
    blocks,
    to_list_array,
    sizes_to_offsets,
    lookup_indices,
    row_sums,
)
from adgauge.sources.files import materialize

# The end token is the empty word, which cannot occur in any text. It is always symbol 0.
END, END_SYMBOL = b"", 0
WORD_SYMBOLS = 511
PREFIX_SYMBOLS = 511
PREFIX_BYTES = 3
# Counts for at most this many frequent words are sent to every task; the rest are looked up with a join.
MAX_BROADCAST_WORDS = 1 << 18
MAX_BROADCAST_WORD_BYTES = 64
COUNT_BLOCK_BYTES = 6 << 20
PARTIAL_SCORE_SCHEMA = """doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_shares double,
    rare_words array<binary>"""


class Alphabet(NamedTuple):
    """The network's symbols in ID order: ``words``, then ``prefixes``, then one catch-all symbol."""

    words: pa.Array
    prefixes: pa.Array

    def examples(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's two-symbol context and target symbol. Texts are left-padded with two end symbols."""
        prefix_ids = pc.index_in(
            pc.binary_slice(tokens, 0, PREFIX_BYTES), self.prefixes
        ).fill_null(len(self.prefixes))
        word_ids = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        symbols = np.where(
            word_ids >= 0, word_ids, len(self.words) + prefix_ids.to_numpy()
        ).astype(np.int64)
        previous = np.roll(symbols, 1)
        return (
            np.column_stack(
                [
                    np.where(previous == END_SYMBOL, END_SYMBOL, np.roll(previous, 1)),
                    previous,
                ]
            ),
            symbols,
        )


class LanguageModel(NamedTuple):
    """A materialized ``vocabulary`` (``word``, ``count``), its totals, and the network trained on its symbols."""

    vocabulary: DataFrame
    tokens: int
    distinct_tokens: int
    alphabet: Alphabet
    masses: np.ndarray
    network: LogBilinear


def fit_language_model(
    docs: DataFrame, epochs: int = 2, seed: int = 0
) -> LanguageModel:
    """Build the vocabulary and train the network on all tokens in ``docs``.

    In each epoch, every task trains a replica of the network on its partition, and the parameters are
    averaged, weighted by token count. Duplicate rows are counted each time they occur. Empty input
    produces a model with an empty vocabulary.
    """
    corpus_df = texts(docs).select("text")
    grouped_counts = map_batches(
        corpus_df, _count_tokens, "word binary, count bigint"
    ).groupBy("word")
    vocab_df = materialize(
        grouped_counts.agg(F.sum("count").alias("count")), "vocabulary"
    )
    n_tokens, vocab_size = vocab_df.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    alphabet, masses = _build_alphabet(vocab_df, n_tokens + vocab_size)

    network = LogBilinear.untrained(masses / masses.sum(), seed)
    for epoch in range(epochs if n_tokens else 0):
        train_fn = partial(
            _train_partition, network=network, alphabet=alphabet, seed=(seed, epoch)
        )
        replicas_df = map_batches(
            corpus_df, train_fn, "tokens bigint, parameters array<float>"
        )
        parameters_df = replicas_df.select(
            "tokens", posexplode("parameters").alias("index", "value")
        )
        weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum(
            "tokens"
        )
        averaged = (
            parameters_df.groupBy("index")
            .agg(weighted_mean.alias("value"))
            .toArrow()
            .sort_by("index")
        )
        network = network._replace(
            parameters=averaged["value"].to_numpy().astype(np.float32)
        )
    return LanguageModel(vocab_df, n_tokens, vocab_size, alphabet, masses, network)


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

    Both scores are log10 probabilities of the whole text: ``score`` comes from the model, and
    ``base_score`` from a unigram baseline with add-one smoothing. A null or empty text consists of just
    the end token. Duplicate rows and null IDs are scored normally, empty input returns no rows, and
    other columns are ignored. ``max_broadcast_words`` only affects performance, by shifting work
    between a map-side lookup and a join.
    """
    common = _approx_top_k_words(model.vocabulary, max_broadcast_words)
    score_fn = partial(
        _compute_partial_scores,
        network=model.network,
        alphabet=model.alphabet,
        masses=model.masses,
        common=common,
    )
    partial_scores_df = map_batches(
        texts(docs), score_fn, PARTIAL_SCORE_SCHEMA
    ).withColumn("row", monotonically_increasing_id())
    partial_scores_df = materialize(partial_scores_df, "summaries")

    rare_counts_df = partial_scores_df.select(
        "row", explode("rare_words").alias("word")
    ).join(model.vocabulary, "word")
    rare_scores_df = rare_counts_df.groupBy("row").agg(
        count("*").alias("n_rare"), expr("sum(log10(count + 1)) AS log_rare")
    )
    log_counts = col("log_counts") + zeroifnull("log_rare")
    return partial_scores_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + zeroifnull("n_rare")).alias("n_known"),
        (
            log_counts
            - col("n_tokens") * log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        (log_counts + col("log_shares")).alias("score"),
    )


def _filter_broadcastable_words(vocab_df: DataFrame) -> DataFrame:
    return vocab_df.filter(length("word") <= MAX_BROADCAST_WORD_BYTES)


def _top_k_words(vocab_df: DataFrame, limit: int) -> pa.Table:
    return (
        _filter_broadcastable_words(vocab_df)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _approx_top_k_words(vocab_df: DataFrame, at_most: int) -> pa.Table:
    """Return up to ``at_most`` frequent words, using a count threshold derived from a histogram.

    An exact top-k would transfer k rows from every partition, which is expensive for a k this large.
    """
    words_df = _filter_broadcastable_words(vocab_df)
    bucket = floor(4 * log2("count")).alias("level")
    histogram = sorted(words_df.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        row.level
        for row, total in zip(histogram, accumulate(row[1] for row in histogram))
        if total <= at_most
    ]
    return words_df.filter(bucket.isin(top_buckets)).toArrow().combine_chunks()


def _build_alphabet(
    vocab_df: DataFrame, smoothed_total: int
) -> tuple[Alphabet, np.ndarray]:
    """Return the alphabet and each symbol's unnormalised probability mass.

    The mass is the sum of its words' add-one counts, plus one if unseen words can map to the symbol.
    """
    end_row = vocab_df.filter(col("word") == lit(END)).first()
    top_words = _top_k_words(vocab_df.filter(col("word") != lit(END)), WORD_SYMBOLS)
    words = pa.array([END, *top_words["word"].to_pylist()], pa.binary())
    word_symbols_df = broadcast(
        vocab_df.sparkSession.createDataFrame(pa.table({"word": words}))
    )
    prefix_groups = vocab_df.join(word_symbols_df, "word", "left_anti").groupBy(
        substring("word", 1, PREFIX_BYTES).alias("word")
    )
    top_prefixes = _top_k_words(
        prefix_groups.agg(expr("sum(count + 1) AS count")), PREFIX_SYMBOLS
    )

    word_masses = top_words["count"].to_numpy() + 1
    prefix_masses = top_prefixes["count"].to_numpy()
    end_mass = end_row["count"] + 1 if end_row else 0
    remaining_mass = smoothed_total - end_mass - word_masses.sum() - prefix_masses.sum()
    masses = np.concatenate(
        [[max(end_mass, 1)], word_masses, prefix_masses + 1, [remaining_mass + 1]]
    )
    return Alphabet(words, top_prefixes["word"].combine_chunks()), masses.astype(
        np.float64
    )


def _tokenize(block: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize a block of texts into a flat token array and per-text offsets."""
    words = Words.of(pc.ascii_lower(block))
    with_end_tokens = words._replace(
        starts=np.insert(words.starts, words.offsets[1:], 0),
        ends=np.insert(words.ends, words.offsets[1:], 0),
    )
    return with_end_tokens.spellings(), words.offsets + np.arange(len(words.offsets))


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in blocks(batches, COUNT_BLOCK_BYTES):
        counts = _tokenize(block["text"])[0].value_counts()
        yield {"word": counts.field("values"), "count": counts.field("counts")}


def _train_partition(
    batches: Iterator[pa.RecordBatch],
    network: LogBilinear,
    alphabet: Alphabet,
    seed: tuple[int, int],
) -> Iterator[Columns]:
    trainer = Trainer(
        network, np.random.default_rng([*seed, TaskContext.get().partitionId()])
    )
    n_tokens = 0
    for block in blocks(batches):
        contexts, targets = alphabet.examples(_tokenize(block["text"])[0])
        trainer.learn(contexts, targets)
        n_tokens += len(targets)
    if n_tokens:
        yield {"tokens": [n_tokens], "parameters": [trainer.parameters]}


def _compute_partial_scores(
    batches: Iterator[pa.RecordBatch],
    network: LogBilinear,
    alphabet: Alphabet,
    masses: np.ndarray,
    common: pa.Table,
) -> Iterator[Columns]:
    """Compute each text's partial score from the ``common`` word counts, and emit other words for a later join."""
    scorer = Scorer(network)
    log_masses = np.log10(masses)
    log_counts = np.log10(np.append(common["count"].to_numpy(), 0) + 1)
    for block in blocks(batches):
        tokens, offsets = _tokenize(block["text"])
        contexts, symbols = alphabet.examples(tokens)
        log_shares = (
            scorer.log_probabilities(contexts, symbols) / np.log(10)
            - log_masses[symbols]
        )
        encoded = tokens.dictionary_encode()
        common_indices = lookup_indices(common["word"], encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        n_rare = row_sums(common_indices < 0, offsets, np.int64)
        yield {
            "doc_id": block["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets) - n_rare,
            "log_counts": row_sums(log_counts[common_indices], offsets),
            "log_shares": row_sums(log_shares, offsets),
            "rare_words": to_list_array(
                tokens.filter(common_indices < 0), sizes_to_offsets(n_rare)
            ),
        }
