"""Find and collapse consecutively repeated word sequences, which are common in generated text and spam.

A *run* is a maximal periodic span of words: no adjacent word continues its smallest period. Runs are built from the
squares (tandem repeats) reported by :mod:`reelwright.llm.squares`. Every short n-gram inside a run occurs at least
twice, so a prefilter passes only spans of repeated n-grams to the automaton without missing any run.
Each document is processed within its partition, with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelwright.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    cut_lists,
    to_byte_buffer,
    mix64,
    sizes_to_offsets,
    iter_slice_bounds,
)
from reelwright.llm.corpus import doc_id, sanitized_text
from reelwright.llm.squares import iter_squares

_OUTPUT_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@dataclass(frozen=True)
class RunRule:
    """Thresholds for reporting a run: at least ``min_words`` words and ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self):
        if self.min_repeats < 2 or self.min_words < 1:
            raise ValueError("A run needs at least one word and two periods")

    def shortest(self, period: int) -> int:
        """Return the minimum length of a run with this period."""
        return max(self.min_words, self.min_repeats * period)

    @property
    def window(self) -> int:
        """The largest n such that every n-gram in a run also occurs one period earlier or later in that run."""
        return min(
            self.shortest(period) - 2 * period + 1
            for period in range(1, self.min_words + 1)
        )


def find_runs(symbols: Sequence[int], rule: RunRule) -> list[tuple[int, int, int]]:
    """Return ``(start, length, period)`` for each run. A run's squares share its start; the last one gives its end."""
    lengths = {
        (start, period): end - start for start, end, period in iter_squares(symbols)
    }
    return [
        (start, length, period)
        for (start, period), length in lengths.items()
        if length >= rule.shortest(period)
    ]


def _iter_repetitive_spans(
    symbols: np.ndarray, doc_offsets: np.ndarray, rule: RunRule
) -> Iterator[tuple[int, int]]:
    """Yield maximal spans whose n-grams all repeat within their document. Hash collisions only add false positives."""
    n_windows = len(symbols) - rule.window + 1
    if n_windows < 2:
        return
    doc_idx = np.repeat(np.arange(len(doc_offsets) - 1), np.diff(doc_offsets))
    hashes = doc_idx[:n_windows].astype(np.uint64)
    symbol_hashes = mix64(symbols + 1)
    for offset in range(rule.window):
        hashes = (hashes ^ symbol_hashes[offset : offset + n_windows]) * GOLDEN_RATIO_64
    order = np.argsort(hashes)
    duplicate_idx = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_repeated = np.zeros(n_windows, bool)
    is_repeated[order[duplicate_idx]] = is_repeated[order[duplicate_idx + 1]] = True
    window_starts = np.flatnonzero(
        is_repeated & (doc_idx[:n_windows] == doc_idx[rule.window - 1 :])
    )
    # Adding the document index forces a break between documents, even if their windows are consecutive.
    breaks = np.flatnonzero(
        np.diff(window_starts + doc_idx[window_starts], prepend=-2, append=-2) != 1
    )
    starts = window_starts[breaks[:-1]]
    ends = window_starts[breaks[1:] - 1] + rule.window
    long_enough = ends - starts >= rule.shortest(1)
    yield from zip(
        starts[long_enough].tolist(), ends[long_enough].tolist(), strict=True
    )


def _collapse_runs(batch: pa.RecordBatch, rule: RunRule) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(batch["text"].cast(pa.string()))
    non_empty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(non_empty)
    doc_offsets = sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()]
    symbols = words.dictionary_encode().indices.to_numpy()
    sorted_runs = sorted(
        (span_start + start, period, length)
        for span_start, span_end in _iter_repetitive_spans(symbols, doc_offsets, rule)
        for start, length, period in find_runs(
            symbols[span_start:span_end].tolist(), rule
        )
    )
    keep_mask = np.ones(len(words), bool)
    for start, period, length in sorted_runs:
        keep_mask[start + period : start + length] = False
    start, period, length = np.array(sorted_runs, np.int64).reshape(-1, 3).T
    start_in_doc = (
        start - doc_offsets[np.searchsorted(doc_offsets, start, side="right") - 1]
    )
    runs = pa.StructArray.from_arrays(
        [start_in_doc, length, period], ["start", "length", "period"]
    )
    collapsed = pc.binary_join(
        cut_lists(words.filter(keep_mask), sizes_to_offsets(keep_mask)[doc_offsets]),
        " ",
    )
    columns = [
        batch["doc_id"],
        cut_lists(runs, np.searchsorted(start, doc_offsets)),
        collapsed,
    ]
    return pa.record_batch(columns, ["doc_id", "runs", "collapsed"])


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return each row's ``doc_id``, the ``runs`` in its full ``text``, and the ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run has a ``start``, ``length`` and
    ``period``; runs may nest and overlap, and are sorted by start and then period. Collapsing removes every word
    of a run after its first period and joins the remaining words with single spaces.

    Null or empty text has no runs and collapses to ''. Time and memory are roughly linear in text length.
    Ids may be null or duplicated: each row is processed independently. Other columns are ignored regardless of name,
    and empty input returns no rows.
    """

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(
                to_byte_buffer(batch["text"])[1], 4 * SLICE_BYTES
            ):
                yield _collapse_runs(batch[start:end], rule)

    return docs.select(doc_id(), sanitized_text().alias("text")).mapInArrow(
        collapse_batches, _OUTPUT_SCHEMA
    )


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each row of :func:`find_periodic_runs` as its run count, its most repeated run and two digests.

    The most repeated run has the highest length-to-period ratio, compared exactly. Ties go to the smallest start and
    then period, and its four columns are null if there are no runs. One digest covers a ``start,length,period`` line
    per run, and the other covers the collapsed text.
    """
    top_run_expr = """aggregate(runs, get(runs, 0),
        (best, run) -> if(run.length * best.period > best.length * run.period, run, best)) AS strongest"""
    lines_expr = "array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n'), '')"
    return runs_df.selectExpr("*", top_run_expr).selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "strongest.*",
        "1000 * strongest.length div strongest.period AS exponent_milli",
        f"sha2({lines_expr}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )
