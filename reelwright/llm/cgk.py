"""Approximate passage matching under word-level edit distance, using the CGK embedding.

The embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a string: each step emits the current
symbol and advances if a random bit determined by the step and symbol is set. Two walks misaligned by an edit tend to
realign, so a small edit distance maps to a small Hamming distance, for which sampling a few coordinates is a
locality-sensitive hash (LSH).

A walk never looks ahead, so the embedding of a short window is a prefix of the embedding of a longer one. One walk
per start offset therefore covers all passage lengths, each sampled only within the steps that its passage spans.
Passages that are too short to sample are looked up by exact segment matches instead.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from reelwright.llm.arrays import GOLDEN_RATIO_64, ragged_indices, iter_slice_bounds

# A passage's word positions and a symbol's random bits each fit in one 64-bit integer.
MAX_WORDS = 64
# Windows start at every fourth word, so each passage is indexed at its first four offsets, and at four more after
# skipping as many leading words as its edit budget allows.
STRIDE = 4
# Symbol for padding and out-of-vocabulary words.
NO_WORD = 0

_SPANS = np.array([4, 8, 16, 32, 64])
_SAMPLES = 4
_MIN_EMBEDDED_WORDS = 2 * STRIDE
_TABLES_PER_WALK = 6
_MAX_WALKS = 64
_RECALL_TRIALS = 4000
_WINDOW_BATCH_SIZE = 1 << 13
_CANDIDATE_BATCH_SIZE = 1 << 14
# A tile is at least as long as any text window that is compared with a passage.
_TILE_WORDS = 2 * (MAX_WORDS + STRIDE)


class _BloomFilter:
    """A blocked Bloom filter of at most 8 MB. Each key sets two bits of one byte, so a lookup is a single read."""

    def __init__(self, keys: np.ndarray):
        self._shift = 64 - min(len(keys).bit_length() + 7, 23)
        self._cells = np.zeros(1 << 64 - self._shift, np.uint8)
        np.bitwise_or.at(self._cells, keys >> self._shift, self._bits(keys))

    @staticmethod
    def _bits(keys: np.ndarray) -> np.ndarray:
        hash_byte = (keys >> 32).astype(np.uint8)
        return 1 << (hash_byte & 7) | 1 << (hash_byte >> 5)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the filter, including a few false positives."""
        cells = self._cells.take((keys >> self._shift).view(np.int64), mode="wrap")
        occupied = np.flatnonzero(cells != 0)
        return occupied[self._bits(keys[occupied]) & ~cells[occupied] == 0]


class _TileSymbolFilter:
    """Membership filter for the symbols in each text tile and the next. Has false positives but no false negatives."""

    def __init__(self, symbols: np.ndarray):
        positions = np.flatnonzero(symbols)
        self._shift = 64 - min(len(positions).bit_length() + 4, 28)
        self._present = np.zeros(1 << 64 - self._shift, bool)
        for tile_offset in (0, 1):
            self._present[
                self._cell(positions // _TILE_WORDS - tile_offset, symbols[positions])
            ] = True

    def _cell(self, tiles: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return (
            (tiles << 32 | symbols).view(np.uint64) * GOLDEN_RATIO_64 >> self._shift
        ).view(np.int64)

    def missing(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Count each passage's words that are definitely absent from its window: a lower bound on edit distance."""
        present = self._present.take(
            self._cell(starts[:, None] // _TILE_WORDS, passages), mode="wrap"
        )
        return (~present & (passages != NO_WORD)).sum(axis=1)


class _CgkEmbedding:
    """One random CGK embedding and the LSH tables that index the passages under it."""

    def __init__(
        self, passages: np.ndarray, sizes: np.ndarray, max_edits: np.ndarray, seed: int
    ):
        rng = np.random.default_rng(seed)
        # Bit j of a symbol's random code decides whether to advance at step j; the full code is its hash in keys.
        self._coins = rng.integers(1 << 64, size=passages.max() + 1, dtype=np.uint64)
        word_idx = np.arange(MAX_WORDS)
        max_skip = np.minimum(max_edits, sizes - _MIN_EMBEDDED_WORDS + 1)[:, None]
        is_start = (word_idx < STRIDE) | (max_skip <= word_idx) & (
            word_idx < max_skip + STRIDE
        )
        entries = np.flatnonzero(is_start & (sizes >= _MIN_EMBEDDED_WORDS)[:, None])
        passage, offset = np.divmod(entries, MAX_WORDS)
        symbols = np.pad(passages, ((0, 0), (0, MAX_WORDS))).ravel()
        starts = passage * 2 * MAX_WORDS + offset
        codes = self._coins[symbols]
        cursors = starts.copy()
        walk_lengths = np.zeros(len(starts), np.int64)
        for step in range(_SPANS[-1]):
            walk_lengths += symbols[cursors] != NO_WORD
            cursors += (codes[cursors] >> step & 1).view(np.int64)
        spans = _SPANS[np.searchsorted(_SPANS, walk_lengths, side="right") - 1]

        # Each table samples one step from each quarter of its span.
        table_spans = np.repeat(np.unique(spans), _TABLES_PER_WALK)[:, None]
        draws = np.arange(_SAMPLES) + rng.random((len(table_spans), _SAMPLES))
        sampled = (draws * table_spans / _SAMPLES).astype(np.int64)
        self._tables = len(table_spans)
        self._readers = [
            np.flatnonzero((sampled == step).any(axis=1)).tolist()
            for step in range(sampled.max() + 1)
        ]
        table, entry = np.nonzero(table_spans == spans)
        keys = self._keys(symbols, starts)[table, entry]
        order = np.argsort(keys)
        self._filed = keys[order]
        self._entries = entries[entry[order]].astype(np.int32)
        self._sieve = _BloomFilter(self._filed)

    def _keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Embed the windows at ``starts`` and return one row of LSH keys per table."""
        codes = self._coins.take(symbols)
        cursors = starts.copy()
        keys = np.repeat(
            np.arange(self._tables, dtype=np.uint64)[:, None], len(starts), axis=1
        )
        current = np.empty(len(starts), np.uint64)
        for step, tables in enumerate(self._readers):
            codes.take(cursors, out=current, mode="wrap")
            for table in tables:
                table_keys = keys[table]
                table_keys ^= current
                table_keys *= GOLDEN_RATIO_64
            current >>= step
            current &= 1
            cursors += current.view(np.int64)
        return keys

    def candidates(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield two-row arrays: the passages that share a key with a window, and their estimated start positions.

        Templated items can produce thousands of key collisions, so candidates are yielded in bounded batches.
        """
        for batch_offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = starts[batch_offset : batch_offset + _WINDOW_BATCH_SIZE]
            keys = self._keys(
                symbols[batch[0] : batch[-1] + MAX_WORDS], batch - batch[0]
            ).ravel()
            probe_idx = self._sieve.passing(keys)
            probe_idx = probe_idx[np.argsort(keys[probe_idx])]
            low, high = (
                np.searchsorted(self._filed, keys[probe_idx], side)
                for side in ("left", "right")
            )
            window_starts = batch[probe_idx % len(batch)]
            for begin, end in iter_slice_bounds(
                np.append(0, np.cumsum(high - low)), _CANDIDATE_BATCH_SIZE
            ):
                hit, bucket_offset = ragged_indices(high[begin:end] - low[begin:end])
                passage, offset = np.divmod(
                    self._entries[low[begin + hit] + bucket_offset], MAX_WORDS
                )
                yield np.stack([passage, window_starts[begin + hit] - offset])


class _Pieces:
    """Pigeonhole index: short passages are split into ``max_edits + 1`` segments, so any match has one unchanged."""

    def __init__(self, passages: np.ndarray, sizes: np.ndarray, max_edits: np.ndarray):
        passage, segment = ragged_indices(
            np.where(sizes < _MIN_EMBEDDED_WORDS, max_edits + 1, 0)
        )
        start, end = (
            sizes[passage] * bound // (max_edits[passage] + 1)
            for bound in (segment, segment + 1)
        )
        self._tables = {}
        for size in np.unique(end - start).tolist():
            entries = np.stack([passage, start])[:, end - start == size]
            keys = self._keys(
                passages.ravel(), entries[0] * MAX_WORDS + entries[1], size
            )
            order = np.argsort(keys)
            self._tables[size] = keys[order], entries[:, order]

    @staticmethod
    def _keys(symbols: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        keys = np.zeros(len(starts), np.uint64)
        for step in range(size):
            keys = (keys ^ symbols[starts + step].astype(np.uint64)) * GOLDEN_RATIO_64
        return keys

    def candidates(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Like :meth:`_CgkEmbedding.candidates`, but look up segments at every word position within each stride."""
        positions = (starts[:, None] + np.arange(STRIDE)).ravel()
        positions = positions[symbols[positions] != NO_WORD]
        for size, (sorted_keys, entries) in self._tables.items():
            keys = self._keys(symbols, positions, size)
            low, high = (
                np.searchsorted(sorted_keys, keys, side) for side in ("left", "right")
            )
            for begin, end in iter_slice_bounds(
                np.append(0, np.cumsum(high - low)), _CANDIDATE_BATCH_SIZE
            ):
                hit, bucket_offset = ragged_indices(high[begin:end] - low[begin:end])
                passage, offset = entries[:, low[begin + hit] + bucket_offset]
                yield np.stack([passage, positions[begin + hit] - offset])


def edit_distances(
    passages: np.ndarray, sizes: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    """Return the minimum edit distance between each passage and any substring of its window (Myers, 1999)."""
    last_bit = (sizes - 1).astype(np.uint64)
    vert_pos = np.full(len(sizes), ~np.uint64(0))
    vert_neg = np.zeros(len(sizes), np.uint64)
    distances = sizes.copy()
    min_distances = sizes.copy()
    for column in windows.T:
        match_mask = np.packbits(passages == column[:, None], bitorder="little").view(
            "<u8"
        )
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distances += (horiz_pos >> last_bit & 1).view(np.int64) - (
            horiz_neg >> last_bit & 1
        ).view(np.int64)
        vert_pos = horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)
        vert_neg = horiz_pos << 1 & diag_zero
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances


def long_edit_distance(item: list[int], window: list[int]) -> int:
    """Like :func:`edit_distances` for a single item of any length, using Python integers as bit vectors."""
    symbol_masks = defaultdict(int)
    full_mask = (1 << len(item)) - 1
    last_bit = len(item) - 1
    for position, symbol in enumerate(item):
        symbol_masks[symbol] |= 1 << position
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item)
    min_distance = len(item)
    for symbol in window:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos) ^ vert_pos | match_mask | vert_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero
        min_distance = min(min_distance, distance)
    return min_distance


@dataclass(frozen=True)
class PassageIndex:
    """Passages as rows of symbols, their edit budgets, and the embeddings that achieve the measured ``recall``."""

    passages: np.ndarray
    sizes: np.ndarray
    allowed: np.ndarray
    walks: list[_CgkEmbedding]
    recall: float
    pieces: _Pieces | None = None

    def search(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the windows' verified matches as three rows: passage index, approximate position and edit distance.

        Texts need ``2 * MAX_WORDS`` padding symbols between them and at both ends. Most candidates collide on a few
        common words; those missing more words than their edit budget are pruned before computing edit distances.
        """
        pair_batches = [np.zeros(0, np.int64)]
        tile_filter = _TileSymbolFilter(symbols)
        margin = self.allowed.max() + STRIDE
        for index in filter(None, [*self.walks, self.pieces]):
            for passage, position in index.candidates(symbols, starts):
                pairs = np.unique(passage << 32 | position // STRIDE)
                passage, stride_idx = np.divmod(pairs, 1 << 32)
                missing_counts = tile_filter.missing(
                    self.passages[passage], STRIDE * stride_idx - margin
                )
                pair_batches.append(pairs[missing_counts <= self.allowed[passage]])
        pairs = np.unique(np.concatenate(pair_batches))
        matches = [np.zeros((3, 0), np.int64)]
        for batch_offset in range(0, len(pairs), _CANDIDATE_BATCH_SIZE):
            passage, stride_idx = np.divmod(
                pairs[batch_offset : batch_offset + _CANDIDATE_BATCH_SIZE], 1 << 32
            )
            windows = symbols[
                STRIDE * stride_idx[:, None]
                + np.arange(-margin, self.sizes.max() + margin)
            ]
            distances = edit_distances(
                self.passages[passage], self.sizes[passage], windows
            )
            matches.append(
                np.stack([passage, STRIDE * stride_idx, distances])[
                    :, distances <= self.allowed[passage]
                ]
            )
        return np.hstack(matches)


def _generate_edited_samples(
    passages: np.ndarray, sizes: np.ndarray, max_edits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return randomly sampled passage indices and a padded copy of each passage with its full edit budget applied.

    The first half of the rows have edits at random positions. The second half simulate a text that starts with the
    passage minus its leading words.
    """
    rng = np.random.default_rng(0)
    sample_ids = rng.choice(
        np.flatnonzero(sizes >= _MIN_EMBEDDED_WORDS), size=2 * _RECALL_TRIALS
    )
    samples = np.zeros((len(sample_ids), 4 * MAX_WORDS), np.int32)
    for trial, (sample, passage) in enumerate(zip(samples, sample_ids, strict=True)):
        words = passages[passage, : sizes[passage]].tolist()
        if trial < _RECALL_TRIALS:
            for position_draw, edit_draw in rng.random(
                (max_edits[passage], 2)
            ).tolist():
                position = int(position_draw * len(words))
                words[position : position + (edit_draw > 1 / 3)] = [NO_WORD] * (
                    edit_draw < 2 / 3
                )
        else:
            words[: max_edits[passage]] = [NO_WORD] * max_edits[passage]
        start = MAX_WORDS + (
            rng.integers(STRIDE)
            if trial < _RECALL_TRIALS
            else -max_edits[passage] % STRIDE
        )
        sample[start : start + len(words)] = words
    return sample_ids, samples


def index_passages(
    passages: np.ndarray, max_error: float, target_recall: float
) -> PassageIndex:
    """Index passages (rows of symbols), adding embeddings until ``target_recall`` is reached.

    Recall is the lower of two measurements on maximally edited copies: edits at random positions, and edits all at
    the start. Every embedding finds exact copies, and matches of passages under eight symbols are never missed.
    """
    sizes = (passages != NO_WORD).sum(axis=1)
    max_edits = (sizes * max_error + 1e-9).astype(np.int64)
    segment_index = (
        _Pieces(passages, sizes, max_edits)
        if sizes.min() < _MIN_EMBEDDED_WORDS
        else None
    )
    if sizes.max() < _MIN_EMBEDDED_WORDS:
        return PassageIndex(passages, sizes, max_edits, [], 1, segment_index)
    sample_ids, samples = _generate_edited_samples(passages, sizes, max_edits)
    window_offsets = np.arange(
        MAX_WORDS - STRIDE, MAX_WORDS + 3 * STRIDE + max_edits.max(), STRIDE
    )
    missed = np.arange(len(samples))
    embeddings = []
    recall = 0
    while not embeddings or recall < target_recall:
        if len(embeddings) == _MAX_WALKS:
            raise ValueError(
                f"{_MAX_WALKS} walks do not reach a recall of {target_recall}; lower it or max_error"
            )
        embeddings.append(
            _CgkEmbedding(passages, sizes, max_edits, seed=len(embeddings))
        )
        starts = (missed[:, None] * samples.shape[1] + window_offsets).ravel()
        latest_index = PassageIndex(passages, sizes, max_edits, embeddings[-1:], 0)
        passage, position, _ = latest_index.search(samples.ravel(), starts)
        trial = position // samples.shape[1]
        missed = np.setdiff1d(missed, trial[sample_ids[trial] == passage])
        recall = (
            1
            - np.bincount(missed // _RECALL_TRIALS, minlength=1).max() / _RECALL_TRIALS
        )
    return PassageIndex(passages, sizes, max_edits, embeddings, recall, segment_index)
