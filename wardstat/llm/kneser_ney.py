"""Trigram language models with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

One model per language is fitted on the whole corpus. At every order

    p(word | context) = share(context, word) + backoff(context) * p(word | shorter context)

where ``share`` is the discounted relative frequency and ``backoff`` is the probability mass freed by discounting
and pruning. The *weight* of an n-gram is the log of the factor by which its share increases the probability, plus
the log of its backoff as a context. The log probability of a text is then the sum of its n-gram weights.

The model grows with the corpus, so it is never collected to the driver. Weights are sharded into arrays sorted
by hash, and a text is scored by shuffling its trigrams to those shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.llm.arrays import (
    hash_bucket,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    sum_by_key,
)
from wardstat.llm.exchange import (
    MESSAGE_SCHEMA,
    Channel,
    Inbox,
    BucketRouter,
    shuffle_messages,
)
from wardstat.llm.ngram_counts import count_ngrams
from wardstat.llm.rows import total_bytes
from wardstat.llm.texts import BYTES_PER_WORD
from wardstat.llm.trigrams import (
    WORD_COLUMN_TYPES,
    TrigramPartitioner,
    hash_bigram,
    hash_trigram,
)
from wardstat.llm.workspace import Workspace
from wardstat.operators.joins import broadcast_if_small, local_table

# Weights are quantized to integer multiples of this many nats, so sums are independent of partitioning.
_QUANTIZATION_STEP = 2.0**-10
_FALLBACK_DISCOUNTS = "array(0.5D, 1D, 1.5D)"
_MIN_WORD_COUNT = 2
_DISCOUNTED_COUNT_EXPR = (
    "IF(is_barred = 0, count - discounts[int(least(count, 3)) - 1], 0)"
)
_MAX_HOT_SHARDS = 10_000
_PACKED_BYTES_PER_BATCH = 2 << 20

_WEIGHT_CHANNEL = Channel("weights", {"hash": "u8", "weight": "i4"}, ascending=["hash"])
_REQUEST_CHANNEL = Channel(
    "questions", {"key": "i8", **WORD_COLUMN_TYPES}, ascending=["key"]
)
_RESPONSE_CHANNEL = Channel(
    "answers", {"key": "i8", "n_tokens": "i8", "weight": "i8"}, ascending=["key"]
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted, sharded trigram model for each language.

    ``shards`` holds one message of sorted hashes and weights per shard, and ``word_weights`` holds the weights
    of words split across shards. ``floors`` holds the unknown-word probability for each language. ``copies``
    maps each hot shard to its number of extra replicas, so a very frequent bigram does not become a hot key.
    """

    sharding: TrigramPartitioner
    shards: DataFrame
    word_weights: np.ndarray
    floors: DataFrame
    copies: dict[int, int]
    workspace: Workspace


def fit_language_model(
    texts: DataFrame,
    workspace: Workspace,
    min_count: int = 3,
    n_words: int | None = None,
    ranked_words: int = 65536,
) -> LanguageModel:
    """Fit one model per ``language`` on the ``text`` column. The result is valid for the lifetime of the workspace.

    Counts and discounts use all n-grams of all texts. The model scores its own training data, so the following
    are pruned to prevent memorization, and their probability mass goes to the backoff:

    * bigrams and trigrams with counts below ``min_count``, and words with only one distinct predecessor. If the
      table has an ``is_original`` column, only original texts count towards ``min_count``;
    * bigrams preceded by the same word more than half the time, along with that trigram. This indicates a
      repeated passage, regardless of how many edited copies exist;
    * n-grams containing markup, which therefore scores as an unknown word.

    Pass ``n_words`` to skip estimating the table size. It and ``ranked_words`` only affect performance.
    """
    is_original = (
        F.col("is_original") if "is_original" in texts.columns else F.lit(True)
    )
    texts = texts.select(
        F.xxhash64("language").alias("language"),
        "text",
        is_original.alias("is_original"),
    )
    n_words = total_bytes(texts) // BYTES_PER_WORD if n_words is None else n_words
    partitioner = TrigramPartitioner.plan(texts, n_words, ranked_words)
    with Workspace(texts.sparkSession) as smoothing_workspace:
        counts = count_ngrams(texts, partitioner, min_count, smoothing_workspace)
        floors, weights = _smooth_counts(counts, min_count, smoothing_workspace)
        quantized = weights.select(
            "shard",
            "gram",
            F.expr(f"int(rint(weight / {_QUANTIZATION_STEP}D)) AS weight"),
        )
        is_split = F.col("gram").between(0, partitioner.split - 1)
        shards = (
            quantized.filter(~is_split)
            .groupBy("shard")
            .applyInArrow(_pack_sorted_shard, MESSAGE_SCHEMA)
        )
        rank, weight = (
            column.to_numpy()
            for column in quantized.filter(is_split).drop("shard").toArrow().columns
        )
        word_weights = np.bincount(rank, weight, partitioner.split).astype(np.int64)
        replica_counts = _copies(counts, n_words / partitioner.shards)
        return LanguageModel(
            partitioner,
            workspace.step(shards),
            word_weights,
            workspace.step(floors),
            replica_counts,
            workspace,
        )


def _smooth_counts(
    counts: DataFrame, min_count: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return each language's probability ``floor`` and the ``weight`` of each ``gram``, split over up to two rows."""
    unigram_keys = "order", "language", "shard", "gram", "is_barred"
    sum_exprs = (F.sum(name).alias(name) for name in ("count", "total"))
    with Workspace(counts.sparkSession) as unigram_workspace:
        unigrams = unigram_workspace.step(
            counts.filter("order = 1").groupBy(*unigram_keys).agg(*sum_exprs)
        )
        counts_of_counts = counts.filter("order < 0").selectExpr(
            "-order AS order", "language", "count", "total"
        )
        discounts = workspace.step(
            _estimate_discounts(
                counts_of_counts.union(
                    unigrams.selectExpr("order", "language", "count", "1")
                )
            )
        )
        is_known = f"(count >= {_MIN_WORD_COUNT} AND is_barred = 0)"
        discounted = unigrams.join(
            broadcast_if_small(discounts), ["order", "language"]
        ).withColumn("kept", F.expr(f"IF({is_known}, {_DISCOUNTED_COUNT_EXPR}, 0)"))
        floor = F.expr(
            f"(1 - sum(kept) / sum(count)) / (count_if({is_known}) + 1) AS floor"
        )
        language_stats = workspace.step(
            discounted.groupBy("language").agg(F.sum("count").alias("out_of"), floor)
        )
        retained = discounted.filter(f"{is_known} OR total >= {min_count}").join(
            broadcast_if_small(language_stats), "language"
        )
        lower_order = workspace.step(
            _interpolate_probabilities(
                retained.selectExpr(
                    "*", "kept / out_of AS share", "floor AS backed_off"
                )
            )
        )

    weight_dfs = [lower_order]
    smoothing_params = broadcast_if_small(
        discounts.join(language_stats.drop("out_of"), "language")
    )
    for order in (2, 3):
        ngrams = counts.filter(f"order = {order}").join(
            smoothing_params, ["order", "language"]
        )
        contexts, lower_order = _smooth_next_order(
            ngrams.withColumn("kept", F.expr(_DISCOUNTED_COUNT_EXPR)),
            lower_order,
            workspace,
        )
        weight_dfs += [contexts.withColumn("weight", F.log("backoff")), lower_order]
    nonzero_weights = (
        df.select("shard", "gram", "weight").filter("weight <> 0") for df in weight_dfs
    )
    return language_stats.select("language", "floor"), reduce(
        DataFrame.union, nonzero_weights
    )


def _estimate_discounts(counts_of_counts: DataFrame) -> DataFrame:
    """Estimate the ``discounts`` for counts of 1, 2, and 3 or more, per order and language."""
    count_exprs = [
        [f"sum(IF(order = {order} AND count = {n}, total, 0))" for n in range(1, 5)]
        for order in range(1, 4)
    ]
    map_entries = ", ".join(
        f"{order}, array({', '.join(sums)})"
        for order, sums in enumerate(count_exprs, 1)
    )
    scale = "try_divide(seen[0], seen[0] + 2 * seen[1])"
    estimates = ", ".join(
        f"{n} - {n + 1} * {scale} * try_divide(seen[{n}], seen[{n - 1}])"
        for n in range(1, 4)
    )
    is_valid = " AND ".join(
        f"estimates[{n - 1}] > 0 AND estimates[{n - 1}] < {n}" for n in range(1, 4)
    )
    return (
        counts_of_counts.groupBy("language")
        .agg(F.expr(f"map({map_entries}) AS orders"))
        .selectExpr("language", "explode(orders) AS (order, seen)")
        .selectExpr("*", f"array({estimates}) AS estimates")
        .selectExpr(
            "order",
            "language",
            f"IF({is_valid}, estimates, {_FALLBACK_DISCOUNTS}) AS discounts",
        )
    )


def _smooth_next_order(
    ngrams: DataFrame, lower_order: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the ``backoff`` of each lower-order context and the interpolated probabilities for this order."""
    discounted_totals = (
        ngrams.filter("kept > 0")
        .groupBy(F.col("context").alias("gram"))
        .agg(F.sum("kept").alias("spent"))
    )
    contexts = workspace.step(
        discounted_totals.join(lower_order.hint("merge"), "gram").selectExpr(
            "shard", "gram", "total", "1 - spent / total AS backoff"
        )
    )
    context_stats = contexts.selectExpr(
        "gram AS context", "total AS out_of", "backoff"
    ).hint("merge")
    shares = ngrams.join(context_stats, "context", "left").selectExpr(
        *("shard", "gram", "shorter", "total", "floor"),
        *(
            "float(coalesce(kept / out_of, 0)) AS share",
            "float(coalesce(backoff, 1)) AS backoff",
        ),
    )
    joined = shares.join(
        lower_order.selectExpr("gram AS shorter", "probability AS below").hint("merge"),
        "shorter",
        "left",
    )
    joined = joined.withColumn("backed_off", F.expr("backoff * coalesce(below, floor)"))
    return contexts, workspace.step(_interpolate_probabilities(joined))


def _interpolate_probabilities(ngrams: DataFrame) -> DataFrame:
    exprs = (
        "float(share + backed_off) AS probability",
        "float(log1p(share / backed_off)) AS weight",
    )
    return ngrams.selectExpr("shard", "gram", "total", *exprs)


def _pack_sorted_shard(rows: pa.Table) -> pa.Table:
    hashes, weight = sum_by_key(
        mix64(rows["gram"].to_numpy()), rows["weight"].to_numpy()
    )
    return pa.table(
        _WEIGHT_CHANNEL.send(
            np.full(len(hashes), rows["shard"][0].as_py()), hash=hashes, weight=weight
        )
    )


def _copies(counts: DataFrame, mean_load: float) -> dict[int, int]:
    """Return the extra replica count per hot shard. Only frequent bigrams cause skew, and all are in ``counts``."""
    shard_loads = (
        counts.filter("order = 2")
        .groupBy("shard")
        .agg(F.floor(F.sum("total") / max(mean_load, 1)).alias("copies"))
    )
    return dict(
        sorted(
            shard_loads.filter("copies > 0")
            .orderBy(F.desc("copies"))
            .head(_MAX_HOT_SHARDS)
        )
    )


class _WeightIndex:
    """Weight lookup over sorted hashes. Hashes are uniform, so their high bits locate the start of a linear probe."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        self._hashes = np.append(hashes, ~np.uint64(0))
        self._weights = np.append(weights, 0)
        self._shift = np.uint64(63 - len(hashes).bit_length())
        bucket_sizes = np.bincount(
            (hashes >> self._shift).view(np.int64),
            minlength=2 << len(hashes).bit_length(),
        )
        self._starts = lengths_to_offsets(bucket_sizes)

    def __getitem__(self, ngrams: np.ndarray) -> np.ndarray:
        query_hashes = mix64(ngrams)
        positions = self._starts[(query_hashes >> self._shift).view(np.int64)]
        pending = np.flatnonzero(self._hashes[positions] < query_hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._hashes[positions[pending]] < query_hashes[pending]]
        return self._weights[positions] * (self._hashes[positions] == query_hashes)


def score_texts(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens`` and per-token ``log_perplexity`` for rows of unique ``key``, ``language`` and ``text``.

    Tokens are all words, regardless of content, plus two end markers. For a language the model has not
    seen, every token is treated as the unknown word with probability 1.
    """
    texts, n_passes = (
        texts.select("key", F.xxhash64("language").alias("language"), "text"),
        model.sharding.passes,
    )
    subsets = (
        texts.filter(F.pmod(F.xxhash64("key"), F.lit(n_passes)) == pass_index)
        for pass_index in range(n_passes)
    )
    weight_sums = reduce(
        DataFrame.union,
        (model.workspace.step(_sum_text_weights(subset, model)) for subset in subsets),
    )
    floors = texts.drop("text").join(
        broadcast_if_small(model.floors), "language", "left"
    )
    log_perplexity_expr = f"-ln(coalesce(floor, 1)) - weight * {_QUANTIZATION_STEP}D / n_tokens AS log_perplexity"
    return floors.join(weight_sums.hint("merge"), "key").selectExpr(
        "key", "n_tokens", log_perplexity_expr
    )


def _sum_text_weights(texts: DataFrame, model: LanguageModel) -> DataFrame:
    spark = texts.sparkSession
    partitioner = model.sharding
    word_weights = model.word_weights
    hot_shards, replica_counts = np.array(
        [*model.copies.items(), (partitioner.shards, 0)]
    ).T
    replica_offsets = partitioner.shards + lengths_to_offsets(replica_counts)
    router = BucketRouter.to(spark, int(replica_offsets[-1]))

    def send_requests(
        next_router: BucketRouter, **requests: np.ndarray
    ) -> pa.RecordBatch:
        shard = partitioner.shard_of(requests)
        hot_rows = np.flatnonzero(np.isin(shard, hot_shards))
        hot_index = np.searchsorted(hot_shards, shard[hot_rows])
        replica = hash_bucket(requests["key"][hot_rows], replica_counts[hot_index] + 1)
        shard[hot_rows] = np.where(
            replica > 0, replica_offsets[hot_index] + replica - 1, hot_shards[hot_index]
        )
        return _REQUEST_CHANNEL.send(next_router.towards(shard), **requests)

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            send_requests(router, **trigrams)
            for trigrams in partitioner.trigrams(batches)
        )

    def relay_requests(
        next_router: BucketRouter, inbox: Inbox
    ) -> Iterator[pa.RecordBatch]:
        return (
            send_requests(next_router, **batch)
            for batch in inbox.read_in_parts(_REQUEST_CHANNEL, _PACKED_BYTES_PER_BATCH)
        )

    def look_up_weights(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        weight_index = _WeightIndex(*inbox.read(_WEIGHT_CHANNEL).values())
        partial_sums = []
        for requests in inbox.read_in_parts(_REQUEST_CHANNEL, _PACKED_BYTES_PER_BATCH):
            key, w1, w2, w3 = requests.values()
            bigram = hash_bigram(w2, w3)
            is_split = w2 < partitioner.split
            weight = weight_index[bigram] + weight_index[hash_trigram(w1, bigram)]
            weight[is_split] += word_weights[w2[is_split]]
            weight[~is_split] += weight_index[w2[~is_split]]
            run_starts = np.flatnonzero(run_start_mask(key))
            partial_sums.append(
                (
                    key[run_starts],
                    np.diff(run_starts, append=len(key)),
                    np.add.reduceat(weight, run_starts),
                )
            )
        if partial_sums:
            yield _send_sums(router, *map(np.concatenate, zip(*partial_sums)))

    def relay_sums(next_router: BucketRouter, inbox: Inbox) -> Iterator[pa.RecordBatch]:
        yield _send_sums(next_router, *inbox.read(_RESPONSE_CHANNEL).values())

    def aggregate_sums(inbox: Inbox) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            list(sum_by_key(*inbox.read(_RESPONSE_CHANNEL).values())),
            names=list(_RESPONSE_CHANNEL.columns),
        )

    replica_ranges = local_table(
        spark,
        zip(hot_shards, replica_offsets, replica_offsets[1:] - 1),
        "bucket int, first int, last int",
    )
    buckets_expr = "explode(IF(first IS NULL, array(bucket), array_append(sequence(first, last), bucket)))"
    shards = model.shards.join(
        F.broadcast(replica_ranges), "bucket", "left"
    ).selectExpr(buckets_expr, "channel", "payload")
    responses = shuffle_messages(
        router.relay(
            texts.mapInArrow(emit_requests, MESSAGE_SCHEMA), relay_requests
        ).union(shards),
        look_up_weights,
    )
    return shuffle_messages(
        router.relay(responses, relay_sums),
        aggregate_sums,
        "key long, n_tokens long, weight long",
    )


def _send_sums(router: BucketRouter, *columns: np.ndarray) -> pa.RecordBatch:
    sums = dict(zip(_RESPONSE_CHANNEL.columns, sum_by_key(*columns)))
    return _RESPONSE_CHANNEL.send(router.by_hash(sums["key"]), **sums)
