"""Score texts with a backoff n-gram model (Katz, "Estimation of Probabilities from Sparse Data", 1987).

    P(w | h) = c*(h w) / c(h)            if h w was seen, with c* the Good-Turing discounted count
             = weight(h) * P(w | h')     otherwise, where h' is h without its first word

    weight(h) = (1 - sum of P(v | h)) / (1 - sum of P(v | h')), both sums over the words v seen after h

Each context's probabilities therefore sum to one over the vocabulary plus one unknown word, which receives the mass
discounted from the unigrams. If no discount applies to a context, its count is incremented by one to avoid zero
probabilities. An unseen context has weight one.

Texts are tokenised by splitting on ASCII whitespace, lowercasing A to Z and appending an end token. No words or
n-grams are pruned. They are stored in sharded tables; only a few totals per order are collected to the driver.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, inline

from stayscope.llm.count_tables import (
    Keys,
    Parts,
    Values,
    sum_by_key,
    sum_by_key_with_lookup,
    look_up,
    choose_shard_count,
    stage_parts,
)
from stayscope.llm.expressions import valid_text
from stayscope.llm.frames import limit_arrow_batch_size
from stayscope.llm.kernels import ngrams
from stayscope.llm.kernels.packets import DistinctKeys, Part
from stayscope.sources.storage import delete_staged

ORDER = 3
# Counts above this are reliable enough not to be discounted.
DISCOUNT_LIMIT = 5


@dataclass(frozen=True)
class KatzModel:
    """A model fitted on `n_tokens` tokens, `n_words` of them distinct. Its tables persist until the application ends.

    `counts`, `losses` and `contexts` are keyed by order. `counts` holds every n-gram, and `losses` the discount for
    each count. `contexts` holds each context's `total` and its backoff weight as two fixed-point integers: `freed`,
    the mass discounted from its n-grams, and `covered`, the mass of the same words in the lower-order context.
    `training` holds the training texts as word ids, and `training_counts` the response packets with their
    highest-order n-gram counts.
    """

    vocabulary: Parts
    training: Parts
    training_counts: DataFrame
    counts: Mapping[int, Parts]
    contexts: Mapping[int, Parts]
    losses: Mapping[int, np.ndarray]
    n_tokens: int
    n_words: int
    freed_by_words: int


@contextmanager
def _stage_word_blocks(
    docs: DataFrame, first_part: int = 0
) -> Iterator[tuple[Parts, int, int]]:
    """Stage the texts as blocks and yield the blocks, the token count and the sum of per-block distinct word counts."""
    texts = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long"), valid_text().alias("text")
    )
    blocks = stage_parts(
        texts.mapInArrow(ngrams.split_into_blocks, ngrams.WORD_BLOCK_SCHEMA), "words"
    )
    agg_exprs = (
        "sum(aggregate(n_tokens, 0L, (total, n) -> total + n))",
        "sum(n_words)",
        "max(task)",
        "max(place)",
    )
    n_tokens, n_words, max_task, max_block_index = (
        value or 0 for value in blocks.selectExpr(*agg_exprs).first()
    )
    numbered = blocks.withColumn(
        "part", expr(f"int({first_part} + place * {max_task + 1} + task)")
    )
    yield Parts(
        numbered, first_part + (max_block_index + 1) * (max_task + 1)
    ), n_tokens, n_words
    delete_staged(blocks)


def _count_words(blocks: Parts, n_shards: int) -> tuple[Parts, DataFrame]:
    def count_block_words(block: Part) -> tuple[Keys, Values]:
        return ngrams.word_keys(block), {"count": np.bincount(block["tokens"])}

    derived = {
        "id": lambda shard, sums: ngrams.assign_word_ids(shard, sums["count"], n_shards)
    }
    return sum_by_key_with_lookup(
        blocks,
        count_block_words,
        ngrams.WORD_KEY_WIDTH,
        ["count"],
        n_shards,
        derived,
        id="id",
        count="count",
    )


def _encode_blocks(
    blocks: Parts, vocabulary: Parts, order: int, *responses: DataFrame
) -> Parts:
    encode = partial(ngrams.with_ids, order=order, n_shards=vocabulary.count)
    encoded = stage_parts(
        blocks.receive(*responses).map(encode, ngrams.ID_BLOCK_SCHEMA), "ids"
    )
    delete_staged(*responses)
    return Parts(encoded, blocks.count)


def _num_passes(n: int, order: int) -> int:
    """Return the number of waves for order `n`. The highest order gets two, as its shuffles are by far the largest."""
    return 2 if n == order else 1


def _count_ngrams(
    blocks: Parts, order: int, n_shards: int
) -> tuple[dict[int, Parts], dict[int, DataFrame]]:
    """Return the n-gram count tables and their lookup responses, both keyed by order.

    Every token ends one n-gram of each order, so each lower order is aggregated from the table one order higher.
    Responses hold `count` for the blocks at the highest order, and otherwise `shorter` for the next higher order.
    """

    def extract_ngrams(block: Part) -> tuple[Keys, Values]:
        keys = ngrams.open_ngrams(block, order)
        return keys, {"count": np.ones(len(keys[0]), np.int8)}

    def extract_suffixes(shard: Part, n: int) -> tuple[Keys, Values]:
        return ngrams.endings(shard, n), {"count": shard["count"]}

    counts, responses = {}, {}
    counts[order], responses[order] = sum_by_key_with_lookup(
        blocks, extract_ngrams, order, ["count"], n_shards, count="count"
    )
    for n in range(order - 1, 0, -1):
        entries = partial(extract_suffixes, n=n)
        counts[n], responses[n] = sum_by_key_with_lookup(
            counts[n + 1], entries, n, ["count"], n_shards, shorter="count"
        )
    return counts, responses


def _counts_of_counts(
    counts: Mapping[int, Parts], max_count: int
) -> dict[int, dict[int, int]]:
    """Return a histogram of n-gram counts for each order. Counts of `max_count` or more share one bucket."""

    def build_histogram(shard: Part, n: int) -> Values:
        n_ngrams = np.bincount(np.minimum(shard["count"], max_count))
        return {
            "n": np.full(len(n_ngrams), n),
            "count": np.arange(len(n_ngrams)),
            "n_ngrams": n_ngrams,
        }

    shard_histograms = (
        table.map(partial(build_histogram, n=n), "n long, count long, n_ngrams long")
        for n, table in counts.items()
    )
    histograms = {n: {} for n in counts}
    for n, count, n_ngrams in (
        reduce(DataFrame.union, shard_histograms)
        .groupBy("n", "count")
        .sum("n_ngrams")
        .collect()
    ):
        histograms[n][count] = n_ngrams
    return histograms


def _compute_backoff_weights(
    counts: Mapping[int, Parts],
    shorter: DataFrame,
    losses: Mapping[int, np.ndarray],
    n: int,
) -> Parts:
    n_shards = counts[n].count
    n_waves = _num_passes(n, len(counts))

    def compute_masses(shard: Part) -> tuple[Keys, Values]:
        keys, count = shard.keys(n), shard["count"]
        covered = ngrams.kept(shard["shorter"], losses[n - 1])[
            DistinctKeys(keys[1:], n_shards).of_rows()
        ]
        return keys[:-1], {
            "total": count,
            "freed": ngrams.lost(count, losses[n]),
            "covered": covered,
        }

    pseudocount_columns = {
        "total": lambda _, sums: sums["total"] + (sums["freed"] == 0),
        "freed": lambda _, sums: np.where(
            sums["freed"] == 0, ngrams.FIXED_POINT_SCALE, sums["freed"]
        ),
    }
    names = ["total", "freed", "covered"]
    table = sum_by_key(
        counts[n].receive(shorter),
        compute_masses,
        n - 1,
        names,
        n_shards,
        pseudocount_columns,
        n_waves,
    )
    delete_staged(shorter)
    return table


def fit_katz(
    docs: DataFrame, order: int = ORDER, discount_limit: int = DISCOUNT_LIMIT
) -> KatzModel:
    """Count the n-grams of up to `order` tokens in all texts, and compute discounts and backoff weights.

    A null or empty text is a single end token, and duplicate rows are each counted. A model fitted on an empty
    table has an empty vocabulary, so it assigns every text probability one.
    """
    if order < 1 or discount_limit < 0:
        raise ValueError(
            f"The order must be at least 1 and the limit at least 0, not {order} and {discount_limit}"
        )
    with _stage_word_blocks(docs) as (word_blocks, n_tokens, n_block_words):
        vocabulary, word_ids = _count_words(
            word_blocks, choose_shard_count(docs.sparkSession, n_block_words)
        )
        blocks = _encode_blocks(word_blocks, vocabulary, order, word_ids)
    counts, responses = _count_ngrams(
        blocks, order, choose_shard_count(docs.sparkSession, n_tokens)
    )
    histograms = _counts_of_counts(counts, discount_limit + 2)
    losses = {
        n: ngrams.good_turing_discounts(histogram, discount_limit)
        for n, histogram in histograms.items()
    }
    contexts = {
        n: _compute_backoff_weights(counts, responses[n - 1], losses, n)
        for n in range(order, 1, -1)
    }
    unknown_mass = sum(
        histograms[1].get(count, 0) * discount
        for count, discount in enumerate(losses[1].tolist())
    )
    n_words = sum(histograms[1].values())
    return KatzModel(
        vocabulary,
        blocks,
        responses[order],
        counts,
        contexts,
        losses,
        n_tokens,
        n_words,
        unknown_mass,
    )


def _score_at_order(
    blocks: Parts, model: KatzModel, n: int, with_training: bool = False
) -> Parts:
    """Score pending tokens at order `n`. `with_training` adds the training blocks, reusing their top-order counts."""
    n_waves = _num_passes(n, len(model.counts))
    responses = look_up(
        blocks,
        partial(ngrams.open_ngrams, n=n),
        model.counts[n],
        n_waves,
        count="count",
    )
    training_responses = [model.training_counts] if with_training else []
    if with_training:
        blocks = Parts(blocks.rows.union(model.training.rows), blocks.count)
    if n in model.contexts:
        responses += look_up(
            blocks, partial(ngrams.open_contexts, n=n), model.contexts[n], total="total"
        )
    if n + 1 in model.contexts:
        weight_columns = {
            "longer_total": "total",
            "freed": "freed",
            "covered": "covered",
        }
        responses += look_up(
            blocks,
            partial(ngrams.open_contexts, n=n + 1),
            model.contexts[n + 1],
            **weight_columns,
        )
    root = (
        (model.n_tokens, model.freed_by_words)
        if model.freed_by_words
        else (model.n_tokens + 1, ngrams.FIXED_POINT_SCALE)
    )
    score_block = partial(
        ngrams.score_at_order,
        n=n,
        losses=model.losses,
        n_shards=model.counts[n].count,
        root=root,
    )
    scored = stage_parts(
        blocks.receive(*responses, *training_responses).map(
            score_block, ngrams.ID_BLOCK_SCHEMA
        ),
        "open-tokens",
    )
    delete_staged(*responses)
    return Parts(scored, blocks.count)


def _score_down_to_order(
    blocks: Parts, model: KatzModel, n: int, with_training: bool
) -> Parts:
    """Score every token that has a known n-gram of order `n` or higher, and return the updated blocks."""
    if n == len(model.counts):
        return _score_at_order(blocks, model, n, with_training)
    partially_scored = _score_down_to_order(blocks, model, n + 1, with_training)
    scored = _score_at_order(partially_scored, model, n)
    delete_staged(partially_scored.rows)
    return scored


def score_texts(
    docs: DataFrame, model: KatzModel, with_training: bool = False
) -> DataFrame:
    """Score each input row, returning `doc_id`, `n_tokens`, `n_known` (in-vocabulary tokens), `score` (log10
    probability), `perplexity` and `unigram_score` (an add-one smoothed unigram baseline).

    `with_training` also scores the training rows, without rereading their texts.

    A null or empty text is a single end token. Null and duplicate ids are preserved, and other columns are ignored.
    Texts are never truncated; a text over 6 MB gets its own block and must fit in a single task.
    """
    with _stage_word_blocks(docs, model.training.count if with_training else 0) as (
        word_blocks,
        _,
        _,
    ):
        word_ids = look_up(
            word_blocks, ngrams.word_keys, model.vocabulary, id="id", count="count"
        )
        encoded = _encode_blocks(
            word_blocks, model.vocabulary, len(model.counts), *word_ids
        )
    scored = _score_down_to_order(encoded, model, 1, with_training).rows.select(
        inline(arrays_zip(*ngrams.DOC_COLUMNS))
    )
    delete_staged(encoded.rows)
    unigram_score = col("log_counts") - col("n_tokens") * math.log10(
        model.n_tokens + model.n_words + 1
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        unigram_score.alias("unigram_score"),
        "score",
        perplexity.alias("perplexity"),
    )
