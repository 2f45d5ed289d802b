"""Finding the documents that quote a benchmark item, word for word or with a few edits.

Tasks index the benchmark in blocks of a bounded size. One block at a time meets every document where it lies, and
only the matches are kept. See :mod:`reelwright.llm.cgk` for the search.

An item of more than 64 words is searched for by its passages. If the whole of it is quoted within the allowed share
of edits, then so is one of them, and each passage that is found leads to an exact comparison of the whole item.
"""

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwright.llm.arrays import (
    classify_characters,
    from_byte_buffer,
    to_byte_buffer,
    sizes_to_offsets,
    ragged_indices,
    iter_slice_bounds,
)
from reelwright.llm.cgk import (
    MAX_WORDS,
    STRIDE,
    PassageIndex,
    index_passages,
    long_edit_distance,
)
from reelwright.llm.corpus import (
    doc_id,
    row_key,
    broadcast_model,
    sanitized_text,
    drop_rows_by_key,
)
from reelwright.operators.keyed import lookup, union_all
from reelwright.runtime.staging import materialize, create_small_df

_IN_WORD, _OWN_WORD = 1, 2
_GAP = 2 * MAX_WORDS
_MATCHES = "row_key string, item_id long, distance int, dropped boolean"
# So much of the benchmark meets the corpus in one pass. Each Python worker holds its index.
BLOCK_BYTES = 1 << 24
# A short item takes as much room in the index as a full passage, so it counts as one.
_PASSAGE_BYTES = 4 * MAX_WORDS
# A stored index is cut into rows of this size.
_PART_BYTES = 1 << 13
# A word in the middle of a long item lies in so many passages.
_OVERLAP = 4
_WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]|[\pL\pN\pM&&[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}]]++"


@dataclass(frozen=True)
class MatchRule:
    """When a document quotes an item, and when it is dropped for that.

    Texts are compared as lower-cased runs of letters and digits; a Chinese or Japanese character is a word. An item of
    any length is quoted if at most the share ``max_error`` of its words must be inserted, deleted or replaced. Exact
    quotations are always found, and those with the most edits allowed with probability ``target_recall``. An item of
    more than 64 words is quoted *in part* if only one of its passages is; any 80 consecutive words hold a whole one.

    Every quotation is reported. An item of fewer than ``min_words`` words may be a mere phrase, so it gets a document
    dropped only if it makes up half of it. A partial quotation does so if ``drop_partial`` is on.
    """

    max_error: float = 0.15
    target_recall: float = 0.95
    min_words: int = 8
    drop_partial: bool = True

    def __post_init__(self):
        if not (
            0 <= self.max_error <= 0.5
            and 0 < self.target_recall < 1
            and 1 <= self.min_words
        ):
            raise ValueError(
                "Needs max_error up to 0.5, target_recall below 1 and min_words of at least 1"
            )


def _classify_word_chars(characters: pa.Array) -> np.ndarray:
    patterns = (r"[\p{Han}\p{Hiragana}\p{Katakana}]", r"[\pL\pN\pM]")
    return np.select(
        [pc.match_substring_regex(characters, pattern) for pattern in patterns],
        [_OWN_WORD, _IN_WORD],
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, and how many each text has."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    classes = classify_characters(data, _classify_word_chars)
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == _OWN_WORD) & (
        data[1:] >= 0xC0
    )
    begins[offsets] = True
    cuts = np.flatnonzero(begins)
    words = np.flatnonzero(classes[cuts[:-1]] > 0)
    return from_byte_buffer(data, cuts).take(words), np.diff(
        np.searchsorted(cuts[words], offsets)
    )


@dataclass(frozen=True)
class _Block:
    """A part of the benchmark: its distinct words, its items as numbers of those, and their indexed passages."""

    rule: MatchRule
    vocabulary: pa.Array
    item_ids: pa.Array
    item_symbols: np.ndarray
    item_bounds: np.ndarray
    index: PassageIndex
    passage_items: np.ndarray
    passage_starts: np.ndarray

    @staticmethod
    def build(items: pa.Table, rule: MatchRule) -> "_Block | None":
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words, counts = _words(items["text"].combine_chunks())
        parts = -(-counts // MAX_WORDS)
        item, part = ragged_indices(np.maximum(_OVERLAP * (parts - 1) + 1, 0))
        if not len(item):
            return None
        first, end = (
            counts[item] * bound // (_OVERLAP * parts[item])
            for bound in (part, part + _OVERLAP)
        )
        passage, place = ragged_indices(end - first)
        numbered = words.dictionary_encode()
        bounds = sizes_to_offsets(counts)
        symbols = numbered.indices.to_numpy() + 1
        passages = np.zeros((len(item), MAX_WORDS), np.int32)
        passages[passage, place] = symbols[(bounds[item] + first)[passage] + place]
        index = index_passages(passages, rule.max_error, rule.target_recall)
        return _Block(
            rule,
            numbered.dictionary,
            items["item_id"].combine_chunks(),
            symbols,
            bounds,
            index,
            item,
            first,
        )

    def _whole_distance(self, item: int, text: np.ndarray, cell: int) -> int | None:
        """Compare a long item with a text in which it would begin in this ``cell`` of its own length."""
        symbols = self.item_symbols[self.item_bounds[item] : self.item_bounds[item + 1]]
        allowed = int(len(symbols) * self.rule.max_error + 1e-9)
        stretch = text[
            max(cell * len(symbols) - allowed - _GAP, 0) : (cell + 2) * len(symbols)
            + allowed
            + _GAP
        ]
        if np.isin(symbols, stretch, invert=True).sum() > allowed:
            return None
        distance = long_edit_distance(symbols.tolist(), stretch.tolist())
        return distance if distance <= allowed else None

    def search(self, documents: pa.RecordBatch) -> pa.RecordBatch:
        """Return a row per quotation; rows may repeat. The ``distance`` of a partial one is null."""
        words, counts = _words(documents["text"])
        origins = np.cumsum(counts + _GAP) - counts
        text, place = ragged_indices(counts)
        symbols = np.zeros(len(words) + _GAP * (len(counts) + 1), np.int32)
        symbols[origins[text] + place] = (
            pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1
        )
        # A text may open with a quotation that lacks its first words, so windows start in the padding before it.
        early = -(-self.index.allowed.max() // STRIDE)
        text, window = ragged_indices(
            np.where(counts > 0, early - (-counts // STRIDE), 0)
        )
        passage, position, distance = self.index.search(
            symbols, origins[text] + STRIDE * (window - early)
        )
        text = np.searchsorted(origins - _GAP, position, side="right") - 1
        item = self.passage_items[passage]
        sizes = np.diff(self.item_bounds)
        is_long = sizes[item] > MAX_WORDS
        cell = (position - origins[text] - self.passage_starts[passage]) // sizes[item]
        text, item, cell, distance = np.unique(
            np.stack([text, item, cell * is_long, distance * ~is_long]), axis=1
        )
        distances = distance.tolist()
        for at in np.flatnonzero(sizes[item] > MAX_WORDS):
            whole_text = symbols[origins[text[at]] :][: counts[text[at]]]
            distances[at] = self._whole_distance(item[at], whole_text, cell[at])
        distances = pa.array(distances, pa.int32())
        dropped = (sizes[item] >= self.rule.min_words) | (
            2 * sizes[item] >= counts[text]
        )
        dropped &= distances.is_valid().to_numpy(False) | self.rule.drop_partial
        columns = [
            documents["row_key"].take(text),
            self.item_ids.take(item),
            distances,
            dropped,
        ]
        return pa.record_batch(columns, ["row_key", "item_id", "distance", "dropped"])


def _fetched(parts: DataFrame) -> _Block | None:
    stored = b"".join(parts.toArrow().sort_by("at")["part"].to_pylist())
    return pickle.loads(stored) if stored else None


def _iter_index_blocks(
    benchmark: DataFrame, rule: MatchRule, block_bytes: int
) -> Iterator[_Block]:
    """Deal the items into blocks of about ``block_bytes`` by hash, index them in tasks, and fetch one at a time."""

    def build(some: pa.Table) -> pa.Table:
        stored = cloudpickle.dumps(_Block.build(some, rule))
        offsets = range(0, len(stored), _PART_BYTES)
        parts = pa.array((stored[at : at + _PART_BYTES] for at in offsets), pa.binary())
        return pa.table(
            {
                "block": pa.repeat(some["block"][0], len(offsets)),
                "at": pa.array(offsets),
                "part": parts,
            }
        )

    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitized_text().alias("text")
    ).distinct()
    size = F.greatest(F.octet_length(sanitized_text()), F.lit(_PASSAGE_BYTES)).cast(
        "long"
    )
    size *= F.when(
        F.regexp_count(sanitized_text(), F.lit(_WORD)) > MAX_WORDS, _OVERLAP
    ).otherwise(1)
    count = math.ceil((benchmark.agg(F.sum(size)).first()[0] or 0) / block_bytes)
    if not count:
        return
    dealt = items.withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    ).repartition(count, "block")
    indexes = materialize(
        dealt.groupBy("block").applyInArrow(build, "block long, at long, part binary"),
        "indexes",
    )
    for number in range(count):
        if block := _fetched(indexes.filter(F.col("block") == number)):
            yield block


def _find_block_matches(docs: DataFrame, block: _Block) -> DataFrame:
    shared = broadcast_model(docs.sparkSession, block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in iter_slice_bounds(
                to_byte_buffer(batch["text"])[1], 1 << 21
            ):
                yield shared.value.search(batch[first:end])

    found = materialize(
        docs.select(row_key(), sanitized_text().alias("text")).mapInArrow(
            search, _MATCHES
        ),
        "quotations",
    )
    shared.destroy()
    return found


def _matches(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule, block_bytes: int
) -> DataFrame:
    found = [
        _find_block_matches(docs, block)
        for block in _iter_index_blocks(benchmark, rule, block_bytes)
    ]
    return (
        union_all(found) if found else create_small_df(docs.sparkSession, [], _MATCHES)
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search every whole ``text`` of ``docs`` for the items (``item_id``, ``text``) of ``benchmark``.

    Returns per row ``doc_id``, whether it is ``contaminated`` by a whole item, those sorted ``item_ids`` and their
    smallest ``edit_distance`` in words, the ``partial_item_ids`` of which it quotes only a part, and whether the rule
    has it ``dropped``. Null and empty texts match nothing, on either side. Ids may be null or repeated: each text is
    judged for itself. Other columns are ignored. An empty benchmark leaves all rows clean, and an empty table gives no
    rows.
    """

    def ids(condition: str) -> str:
        return f"sort_array(collect_set(struct(item_id)) FILTER (WHERE {condition})).item_id"

    found = (
        _matches(docs, benchmark, rule, block_bytes)
        .groupBy("row_key")
        .agg(
            F.expr(f"{ids('distance IS NOT NULL')} AS whole"),
            F.expr(f"{ids('distance IS NULL')} AS partial"),
            F.min("distance").alias("edit_distance"),
            F.max("dropped").alias("dropped"),
        )
    )
    return lookup(docs.select(doc_id(), row_key()), found, ["row_key"]).selectExpr(
        "doc_id",
        "edit_distance IS NOT NULL AS contaminated",
        "coalesce(whole, array()) AS item_ids",
        "edit_distance",
        "coalesce(array_except(partial, whole), array()) AS partial_item_ids",
        "coalesce(dropped, false) AS dropped",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows, with all their columns, that :func:`find_contamination` does not have dropped."""
    return drop_rows_by_key(
        docs, _matches(docs, benchmark, rule, block_bytes).filter("dropped")
    )
