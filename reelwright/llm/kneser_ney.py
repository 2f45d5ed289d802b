"""Perplexity-based quality filtering with an interpolated modified Kneser-Ney model trained on trusted text.

The model is byte-level, so it covers every script without a tokenizer. Each n-gram is encoded losslessly in a long as
a leading 1 followed by its bytes. The byte 0xFF, which never occurs in UTF-8, marks the start and end of each text.

The model stays distributed: only its two lowest orders are collected and broadcast. For scoring, each block of
documents looks up its distinct n-grams in the model's shards, so even the most frequent n-gram costs one request
per block, and the compressed texts are shuffled only once. Shards are replicated for each range of blocks, so the
number of requests per task does not grow with the corpus.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    sliding_uint64_view,
    to_byte_buffer,
    mix64,
    pack_arrays,
    to_packed_batch,
    iter_group_indices,
    run_starts,
    iter_text_slices,
    unpack_arrays,
)
from reelwright.llm.corpus import (
    PARCELS,
    doc_id,
    choose_group_count,
    broadcast_model,
    short_lived_shuffles,
    sanitized_text,
)
from reelwright.operators.keyed import lookup, union_all
from reelwright.runtime.staging import materialize

BORDER = 0xFF
# Fallback discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
_PLAIN_DISCOUNTS = [0.5, 1.0, 1.5]
_BLOCK_BYTES = 1 << 25
_SORT_BYTES = 1 << 21
# Each shard replica serves the request volume that this many blocks generate across all shards.
_BLOCKS_PER_ANSWER = 2
# N-grams are sharded by their last three bytes, so all suffixes down to that length are in the same shard.
_SHARD_ORDER = 3


@dataclass(frozen=True)
class NgramModel:
    """A table of ``gram``, its length ``n``, its interpolated ``probability`` and its ``weight``.

    The weights include the backoff factors (Heafield, Koehn and Lavie, 2012): a text's log probability is the sum,
    over all positions, of the weight of the longest known n-gram ending at that position.
    """

    order: int
    grams: DataFrame


def _ending(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (1 << 8 * n) - 1 | 1 << 8 * n


def _suffix_sql(n: str) -> str:
    return f"(gram & (shiftleft(1L, 8 * ({n})) - 1) | shiftleft(1L, 8 * ({n})))"


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each byte and end-of-text marker, and the offset of each text's first n-gram."""
    data, offsets = to_byte_buffer(texts)
    stream = np.concatenate(
        [np.full(7, BORDER, np.uint8), np.insert(data, offsets[1:], BORDER)]
    )
    ngrams = _ending(sliding_uint64_view(stream, ">i8"), order)
    starts = offsets[:-1] + np.arange(len(texts))
    for position in range(order - 2):
        prefix_indices = starts[np.diff(offsets) >= position] + position
        ngrams[prefix_indices] = _ending(ngrams[prefix_indices], position + 2)
    return ngrams, starts


def _count_ngrams(slices: Iterable[pa.Array], order: int) -> pa.Table:
    partial_counts = []
    for texts in slices:
        ngrams = np.sort(_extract_ngrams(texts, order)[0])
        starts = run_starts(ngrams)
        partial_counts.append(
            pa.table(
                {"gram": ngrams[starts], "count": np.diff(starts, append=len(ngrams))}
            )
        )
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("gram", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"gram": totals["gram"], "count": totals["count_sum"]}).sort_by(
        "gram"
    )


def _adjusted_counts(trusted: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the longest n-grams and continuation counts (distinct preceding bytes) for shorter ones."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_slices(batch["text"], _BLOCK_BYTES):
                yield from _count_ngrams(
                    iter_text_slices(block, _SORT_BYTES), order
                ).to_batches()

    partial_counts = (
        trusted.select(sanitized_text().alias("text"))
        .where("text != ''")
        .mapInArrow(count_partition, "gram long, count long")
    )
    raw_counts = materialize(
        partial_counts.groupBy("gram").agg(F.sum("count").alias("count")), "seen-grams"
    )
    length_sql = "int(length(hex(gram)) / 2)"
    suffixes = raw_counts.selectExpr("gram", f"explode(sequence(2, {length_sql})) AS n")
    suffixes = suffixes.selectExpr(f"{_suffix_sql('n')} AS gram").distinct()
    continuations = suffixes.selectExpr(
        f"{_suffix_sql(f'{length_sql} - 1')} AS gram", "1L AS count"
    )
    all_unigrams = trusted.sparkSession.range(256, 512, numPartitions=1).selectExpr(
        "id AS gram", "0L AS count"
    )
    continuation_counts = (
        continuations.union(all_unigrams)
        .groupBy("gram")
        .agg(F.sum("count").alias("count"))
    )
    return materialize(
        raw_counts.union(continuation_counts).selectExpr(
            "gram", f"{length_sql} AS n", "count"
        ),
        "gram-counts",
    )


def _estimate_discounts(counts: DataFrame, order: int) -> Column:
    """Estimate each order's three discounts from its counts of counts (Chen and Goodman, 1998)."""
    histogram_df = (
        counts.where("count BETWEEN 1 AND 4")
        .groupBy("n", F.col("count").alias("times"))
        .count()
    )
    histogram = {
        (n, freq): num_ngrams for n, freq, num_ngrams in histogram_df.collect()
    }
    discount_table = []
    for n in range(1, order + 1):
        freq_counts = [histogram.get((n, freq), 0) for freq in range(5)]
        discounts = _PLAIN_DISCOUNTS
        if all(freq_counts[1:]):
            scale = freq_counts[1] / (freq_counts[1] + 2 * freq_counts[2])
            estimates = [
                freq - (freq + 1) * scale * freq_counts[freq + 1] / freq_counts[freq]
                for freq in (1, 2, 3)
            ]
            discounts = estimates if min(estimates) > 0 else discounts
        discount_table += [0.0, *discounts]
    return F.get(F.lit(discount_table), F.expr("int(4 * (n - 1) + least(count, 3))"))


def _interpolate_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Discount the counts and redistribute each context's discounted probability mass to the next lower order."""
    discounted = counts.withColumns(
        {
            "context": F.shiftright("gram", 8),
            "discount": _estimate_discounts(counts, order),
        }
    )
    total_sql = "sum(count) OVER (PARTITION BY context)"
    terms = discounted.selectExpr(
        "gram",
        "n",
        "context",
        f"coalesce(try_divide(count - discount, {total_sql}), 0) AS own",
        f"coalesce(try_divide(sum(discount) OVER (PARTITION BY context), {total_sql}), 1) AS handed_down",
    )
    terms = materialize(terms, "gram-terms")

    # ``carried`` sums, over an n-gram's suffixes, the suffix's log backoff as a context minus that of its own context.
    levels = []
    for n in range(1, order + 1):
        backoffs = (
            terms.where(f"n = {n + 1}")
            .selectExpr("context AS gram", "handed_down AS back_off")
            .distinct()
        )
        level = terms.where(f"n = {n}").withColumn(
            "ending", F.expr(_suffix_sql("n - 1"))
        )
        level = (
            level.join(backoffs, "gram", "left")
            if n < order
            else level.withColumn("back_off", F.lit(1.0))
        )
        if levels:
            level = level.join(
                levels[-1].selectExpr(
                    "gram AS ending", "probability AS lower", "carried"
                ),
                "ending",
            )
        else:
            level = level.withColumns(
                {"lower": F.lit(1 / 256), "carried": F.log("handed_down")}
            )
        level = level.selectExpr(
            "gram",
            "n",
            "own + handed_down * lower AS probability",
            "carried + ln(coalesce(back_off, 1) / handed_down) AS carried",
        )
        levels.append(materialize(level, "gram-level") if n < order else level)
    return union_all(levels).selectExpr(
        "gram", "n", "probability", "float(ln(probability) + carried) AS weight"
    )


def train_ngram_model(trusted: DataFrame, order: int = 5) -> NgramModel:
    """Train a model on the full ``text`` of every row in ``trusted``. With no text, the model is uniform over bytes.

    There are no hot keys: a context has at most 256 continuations, and an n-gram has at most 256 extensions.
    """
    if not _SHARD_ORDER <= order <= 7:
        raise ValueError(f"order must be between {_SHARD_ORDER} and 7")
    with short_lived_shuffles(trusted.sparkSession):
        return NgramModel(
            order,
            materialize(
                _interpolate_probabilities(_adjusted_counts(trusted, order), order),
                "ngram-model",
            ),
        )


def _pack_documents(rows: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition documents into blocks and serialize each batch into one compressed payload per block."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            payloads = {}
            documents = batch.drop_columns("block")
            for block_id, indices in iter_group_indices(batch["block"].to_numpy()):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(
                    sink, documents.schema, options=options
                ) as writer:
                    writer.write(documents.take(indices))
                payloads[block_id] = sink.getvalue().to_pybytes()
            yield to_packed_batch(payloads)

    return rows.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
    ).mapInArrow(pack_partition, PARCELS)


def _unpack_documents(packed_docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """Deserialize a block's documents a few megabytes at a time."""
    for chunk in iter_text_slices(
        packed_docs["parcel"].combine_chunks(), _SORT_BYTES // 2
    ):
        yield pa.concat_batches(
            [
                pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
                for payload in chunk
            ]
        )


def _answered(
    requests: DataFrame,
    shards: DataFrame,
    answer: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    return (
        requests.groupBy("group")
        .cogroup(shards.groupBy("group"))
        .applyInArrow(answer, PARCELS)
    )


def _join_block_weights(
    packed_docs: DataFrame, num_blocks: int, model: NgramModel
) -> DataFrame:
    """Join each block's distinct n-grams with the model's shards and return the packed n-grams and weights."""
    spark = packed_docs.sparkSession
    order = model.order
    num_shards = choose_group_count(spark, 12 * model.grams.count(), 1 << 25)
    blocks_per_replica = _BLOCKS_PER_ANSWER * num_shards
    low_order = (
        model.grams.where(f"n < {_SHARD_ORDER}").select("gram", "weight").toArrow()
    )
    low_order_broadcast = broadcast_model(
        spark, pack_arrays(low_order["gram"].to_numpy(), low_order["weight"].to_numpy())
    )

    def build_requests(block: pa.Table) -> pa.Table:
        slices = (
            texts
            for rows in _unpack_documents(block)
            for texts in iter_text_slices(rows["text"], _SORT_BYTES)
        )
        ngrams = _count_ngrams(slices, order)["gram"].to_numpy()
        by_shard = iter_group_indices(
            mix64(_ending(ngrams, _SHARD_ORDER)) % np.uint64(num_shards)
        )
        replica_offset = block["group"][0].as_py() // blocks_per_replica * num_shards
        requests = pa.table(
            to_packed_batch(
                {
                    replica_offset + shard_id: pack_arrays(ngrams[indices])
                    for shard_id, indices in by_shard
                }
            )
        )
        return requests.append_column(
            "block", pa.repeat(block["group"][0], len(requests))
        )

    def lookup_weights(requests: pa.Table, shard: pa.Table) -> pa.Table:
        known_ngrams, weights = unpack_arrays(
            [*shard["parcel"].to_pylist(), low_order_broadcast.value],
            np.int64,
            np.float32,
        )
        index, responses = pd.Index(known_ngrams), {}
        for block_id, payload in zip(
            requests["block"].to_pylist(), requests["parcel"].to_pylist(), strict=True
        ):
            (ngrams,) = unpack_arrays([payload], np.int64)
            positions = index.get_indexer(ngrams)
            for n in range(order - 1, 0, -1):
                missing = np.flatnonzero((positions < 0) & (ngrams >= 256 << 8 * n))
                if len(missing):
                    positions[missing] = index.get_indexer(_ending(ngrams[missing], n))
            responses[block_id] = pack_arrays(ngrams, weights[positions])
        return pa.table(to_packed_batch(responses))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("gram")
        return pa.table(
            to_packed_batch(
                {
                    shard["group"][0].as_py(): pack_arrays(
                        *map(np.asarray, shard.columns[1:])
                    )
                }
            )
        )

    def assign_shards(ngrams: pa.Array) -> pa.Array:
        return pa.array(
            (
                mix64(_ending(ngrams.to_numpy(), _SHARD_ORDER)) % np.uint64(num_shards)
            ).view(np.int64)
        )

    requests = packed_docs.groupBy("group").applyInArrow(
        build_requests, f"{PARCELS}, block long"
    )
    high_order = model.grams.where(f"n >= {_SHARD_ORDER}")
    sharded = high_order.select(
        F.arrow_udf(assign_shards, "long")("gram").alias("group"), "gram", "weight"
    )
    replicate_sql = f"explode(sequence(group, group + {(num_blocks - 1) // blocks_per_replica * num_shards}, {num_shards})) AS group"
    replicas = (
        sharded.groupBy("group")
        .applyInArrow(pack_shard, PARCELS)
        .selectExpr(replicate_sql, "parcel")
    )
    return _answered(requests, replicas, lookup_weights)


def perplexities(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``n_bytes`` and the per-byte ``perplexity`` of the full ``text`` for each row.

    The end-of-text marker is also scored. Null or empty text has null perplexity, and a null language becomes 'und'.
    """
    order = model.order
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    rows = docs.select(doc_id(), lang, sanitized_text().alias("text"))
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_blocks = choose_group_count(docs.sparkSession, total_bytes, _BLOCK_BYTES)
    packed_docs = _pack_documents(rows, num_blocks)

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        known_ngrams, weights = unpack_arrays(
            responses["parcel"].to_pylist(), np.int64, np.float32
        )
        index, scored_tables = pd.Index(known_ngrams), []
        for documents in _unpack_documents(block):
            log_probs = []
            for texts in iter_text_slices(documents["text"]):
                ngrams, starts = _extract_ngrams(texts, order)
                log_probs.append(
                    np.add.reduceat(
                        weights[index.get_indexer(ngrams)], starts, dtype=np.float64
                    )
                )
            byte_lengths = np.diff(to_byte_buffer(documents["text"])[1])
            perplexity = pa.array(
                np.exp(-np.concatenate(log_probs) / (byte_lengths + 1)),
                mask=byte_lengths == 0,
            )
            columns = [documents["doc_id"], documents["lang"], byte_lengths, perplexity]
            scored_tables.append(
                pa.table(columns, ["doc_id", "lang", "n_bytes", "perplexity"])
            )
        return pa.concat_tables(scored_tables)

    cogrouped = packed_docs.groupBy("group").cogroup(
        _join_block_weights(packed_docs, num_blocks, model).groupBy("group")
    )
    return cogrouped.applyInArrow(
        score_block, "doc_id long, lang string, n_bytes long, perplexity double"
    )


def compute_language_thresholds(scores: DataFrame, quantile: float) -> DataFrame:
    """Return the perplexity ``threshold`` at the given ``quantile`` for each ``lang``.

    Each task counts log perplexities in bins of width 0.001, so a language needs only a few thousand counters
    regardless of its size. The threshold is the exact quantile rounded up to a bin boundary.
    """
    bin_sql = f"percentile_disc({quantile}D) WITHIN GROUP (ORDER BY ceil(ln(perplexity) * 1000))"
    return scores.groupBy("lang").agg(
        F.expr(f"exp({bin_sql} / 1000 + 1e-12) AS threshold")
    )


def classify_quality(
    docs: DataFrame, model: NgramModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Return the output of :func:`perplexities` with the per-language ``threshold`` and a ``kept`` flag.

    A document is kept if its perplexity is at or below the ``keep_quantile`` threshold for its ``lang``, including
    ties. Null and empty texts are not kept and do not affect thresholds. IDs may be null, duplicate rows are counted
    separately, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < keep_quantile <= 1:
        raise ValueError("keep_quantile must be above 0 and at most 1")
    scores = materialize(perplexities(docs, model), "perplexities")
    with_thresholds = lookup(
        scores, compute_language_thresholds(scores, keep_quantile), ["lang"]
    )
    return with_thresholds.withColumn(
        "kept", F.expr("coalesce(perplexity <= threshold, false)")
    )
