"""Byte-level BPE tokenizer that encodes shared word prefixes only once.

Every prefix of a BPE encoding is itself the encoding of its bytes. So the encoding of a string is that of a
shorter prefix plus one last token: the only token that ends there and is compatible with that prefix's own last
token (van Antwerpen and Neubeck, 2024). Each task builds a trie of the distinct words in a block of texts and
computes the last token at each node in a depth-first traversal. No shuffle is needed.
"""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelwright.llm.arrays import (
    SLICE_BYTES,
    classify_characters,
    from_byte_buffer,
    to_byte_buffer,
    iter_slice_bounds,
)
from reelwright.llm.corpus import doc_id, broadcast_model, sanitized_text

_BLOCK_BYTES = 1 << 25
_WORDS_PER_TRIE = 4096
_MAX_SHARED_LENGTH = 256
_PAIR_CACHE_SIZE = 1 << 19
_ROOT = -1
_SPACE = 3
# Contraction suffixes that the byte-level pre-tokenizer keeps together with their leading apostrophe.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def _build_byte_decoder() -> dict[int, int]:
    """Map a vocabulary file's code points to bytes. Printable bytes map to themselves; the rest start at 256."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


class Vocabulary:
    """Tokens and merges loaded from a byte-level BPE file in the ``tokenizers`` library's format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self._check(config)
        model = config["model"]
        byte_decoder = _build_byte_decoder()
        token_to_id = model["vocab"]
        self.special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {token: text for text, token in self.special.items()}
        id_to_bytes |= {
            token: text.translate(byte_decoder).encode("latin-1")
            for text, token in token_to_id.items()
            if token not in id_to_bytes
        }
        self.spellings = pa.array(
            [id_to_bytes.get(token, b"") for token in range(max(id_to_bytes) + 2)],
            pa.binary(),
        )
        self.tokens = {
            bytes([byte]): token_to_id[chr(code_point)]
            for code_point, byte in byte_decoder.items()
        }
        self._ranks: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = dict.fromkeys(
            self.tokens.values(), (-1, 0, 0)
        )
        for rank, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right, token = (
                token_to_id[pair[0]],
                token_to_id[pair[1]],
                token_to_id[pair[0] + pair[1]],
            )
            # A merge whose parts are never adjacent is unreachable, so its token must not become a candidate.
            if (
                left in self._parts
                and right in self._parts
                and self.compatible(left, right)
            ):
                self._ranks[left, right], self._parts[token] = rank, (rank, left, right)
                self.tokens[id_to_bytes[token]] = token

    @staticmethod
    def _check(config: dict) -> None:
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported = [
            config["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        unsupported += map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        )
        unsupported += (
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        if (
            model["type"] != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(unsupported)
        ):
            raise ValueError("Only plain byte-level BPE vocabularies are supported")

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to exactly those two tokens.

        Undoes their merges in reverse rank order, checking that no merge across the boundary would have applied first.
        """
        rank_limit = float("inf")
        while self._ranks.get((left, right), rank_limit) >= rank_limit:
            (left_rank, _, inner_left), (right_rank, inner_right, _) = (
                self._parts[left],
                self._parts[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, inner_left
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, inner_right
            else:
                return True
        return False

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode lists of token ids to strings. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        data, offsets = to_byte_buffer(
            self.spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        bounds = np.cumsum([0, *token_ids.value_lengths().fill_null(0).to_pylist()])
        text_bytes = from_byte_buffer(data, offsets[bounds])
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()],
                pa.string(),
            )


def _classify_split_chars(characters: pa.Array) -> np.ndarray:
    """Classify characters as letter, number, whitespace or other. The four ASCII separators are not whitespace here."""
    is_space = pc.and_not(
        pc.utf8_is_space(characters),
        pc.match_substring_regex(characters, r"[\x1c-\x1f]"),
    )
    return np.select(
        [pc.utf8_is_alpha(characters), pc.utf8_is_numeric(characters), is_space],
        [1, 2, _SPACE],
    )


def split_words(
    texts: pa.Array, special_tokens: list[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts as the byte-level pre-tokenizer does; return all words and each text's offsets into them.

    A word is a special token, a contraction, whitespace, or a run of letters, digits or other symbols with an
    optional leading space.
    """
    data, offsets = to_byte_buffer(texts)
    raw = data.tobytes()
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = True
    special_spans = []
    if any(token in raw for token in special_tokens):
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        )
        bounds = zip(offsets[:-1], offsets[1:], strict=True)
        special_spans = [
            match.span()
            for start, end in bounds
            for match in pattern.finditer(raw, start, end)
        ]
        is_hard_boundary[np.array(special_spans, np.int64)] = True

    classes = classify_characters(data, _classify_split_chars)
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (data[:-1] != ord(" "))
    # Split off the last whitespace character before a word. It can be up to three bytes long.
    last_spaces = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
    )
    for _ in range(2):
        last_spaces -= data[last_spaces] >> 6 == 2
    is_word_start[last_spaces] = True
    for start, end in map(re.Match.span, _CONTRACTION.finditer(raw)):
        if (
            is_word_start[start]
            and not is_hard_boundary[start + 1]
            and not is_hard_boundary[end - 1]
        ):
            is_word_start[start + 1], is_word_start[end] = False, True
    for start, end in special_spans:
        is_word_start[start + 1 : end] = False
    split_offsets = np.flatnonzero(is_word_start)
    return from_byte_buffer(data, split_offsets), np.searchsorted(
        split_offsets, offsets
    )


class _SuffixState(dict):
    """Automaton state for the longest input suffix that is a token prefix. Maps the next byte to the next state."""

    __slots__ = ("text", "tokens")


class _LazyTriePath(NamedTuple):
    """A separate trie branch for a very long word, whose nodes are created lazily during traversal."""

    word: bytes
    number: int
    depth: int = 0

    def items(self) -> list[tuple]:
        if self.depth == len(self.word):
            return [(None, self.number)]
        return [
            (
                self.word[self.depth],
                _LazyTriePath(self.word, self.number, self.depth + 1),
            )
        ]


class TrieEncoder:
    """Encodes words by a depth-first traversal of their trie, using bounded caches shared across words."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._beginnings = {
            text[:end] for text in vocabulary.tokens for end in range(len(text) + 1)
        }
        self._forget()

    def _forget(self) -> None:
        self._endings: dict[bytes, _SuffixState] = {}
        self._offers: dict[int, tuple[int, int, bytes, dict[int, bool]]] = {}
        self._remembered = 0

    def _ending(self, text: bytes) -> _SuffixState:
        """Return the state after ``text``, which lists the candidate tokens ending there, longest first."""
        self._remembered += 1
        while text not in self._beginnings:
            text = text[1:]
        if text not in self._endings:
            state = self._endings[text] = _SuffixState()
            state.text, state.tokens = text, []
            for size in range(len(text), 0, -1):
                if (token := self._vocabulary.tokens.get(text[-size:])) is not None:
                    candidate = (
                        token,
                        size,
                        token.to_bytes(4, "little"),
                        {_ROOT: True},
                    )
                    state.tokens.append(self._offers.setdefault(token, candidate))
        return self._endings[text]

    def _walk(self, words: list[bytes]) -> list[bytes]:
        """Return each word's token ids as little-endian bytes."""
        trie: dict = {}
        roots = [trie]
        for word_index, word in enumerate(words):
            if len(word) > _MAX_SHARED_LENGTH:
                roots.append(_LazyTriePath(word, word_index))
                continue
            node = trie
            for byte in word:
                if byte not in node:
                    node[byte] = {}
                node = node[byte]
            node[None] = word_index

        # The last token and full encoding of each prefix on the path to the current node, indexed by depth.
        num_levels = max(map(len, words)) + 1
        last_tokens = [_ROOT] * num_levels
        encodings = [b""] * num_levels
        results = [b""] * len(words)
        stack = [(root, self._ending(b""), 0) for root in roots]
        while stack:
            node, state, depth = stack.pop()
            for token, size, packed, compatibility_cache in state.tokens:
                prev_token = last_tokens[depth - size]
                if (is_compatible := compatibility_cache.get(prev_token)) is None:
                    is_compatible = compatibility_cache[prev_token] = (
                        self._vocabulary.compatible(prev_token, token)
                    )
                    self._remembered += 1
                if is_compatible:
                    last_tokens[depth] = token
                    # For long words, copying the encoding at every byte would be quadratic in the word's length.
                    encodings[depth] = (
                        encodings[depth - size] + packed
                        if depth <= _MAX_SHARED_LENGTH
                        else None
                    )
                    break
            for byte, child in node.items():
                if byte is None:
                    results[child] = encodings[depth] or self._trace_back(
                        last_tokens, encodings, depth
                    )
                else:
                    if (next_state := state.get(byte)) is None:
                        next_state = state[byte] = self._ending(
                            state.text + bytes([byte])
                        )
                    stack.append((child, next_state, depth + 1))
        return results

    def _trace_back(
        self, last_tokens: list[int], encodings: list[bytes | None], depth: int
    ) -> bytes:
        tail = []
        while encodings[depth] is None:
            _, size, packed, _ = self._offers[last_tokens[depth]]
            tail.append(packed)
            depth -= size
        return encodings[depth] + b"".join(reversed(tail))

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words as little-endian bytes, encoding them in sorted batches."""
        order = pc.sort_indices(words)
        special_encodings = {
            text: token.to_bytes(4, "little")
            for text, token in self._vocabulary.special.items()
        }
        chunks = [pa.array([], pa.binary())]
        for start in range(0, len(words), _WORDS_PER_TRIE):
            if self._remembered > _PAIR_CACHE_SIZE:
                self._forget()
            batch = (
                words.take(order[start : start + _WORDS_PER_TRIE])
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            chunks.append(
                pa.array(
                    list(map(special_encodings.get, batch, self._walk(batch))),
                    pa.binary(),
                )
            )
        return pa.concat_arrays(chunks).take(pc.sort_indices(order))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
        """Encode a block of texts, yielding the start row index and token id lists of each slice."""
        bounds = list(iter_slice_bounds(to_byte_buffer(texts)[1], 4 * SLICE_BYTES))
        pre_tokenized = [
            split_words(texts[start:end], list(self._vocabulary.special))
            for start, end in bounds
        ]
        dict_encoded = (
            pa.chunked_array([words for words, _ in pre_tokenized])
            .dictionary_encode()
            .combine_chunks()
        )
        encodings = self.encode_words(dict_encoded.dictionary)
        word_indices = dict_encoded.indices
        for (start, _), (words, word_offsets) in zip(
            bounds, pre_tokenized, strict=True
        ):
            data, offsets = to_byte_buffer(encodings.take(word_indices[: len(words)]))
            word_indices = word_indices[len(words) :]
            yield start, pa.ListArray.from_arrays(
                (offsets[word_offsets] // 4).astype(np.int32), data.view("<i4")
            )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id``, ``token_ids`` and optionally the ``decoded`` text.

    No special tokens are added, but any that appear literally in a text map to their ids. Null and empty texts have
    no tokens. Document ids may be null or duplicated, other columns are ignored, and empty input produces no rows.
    """
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TrieEncoder(broadcast_vocab.value)
        for batch in batches:
            for start, end in iter_slice_bounds(
                to_byte_buffer(batch["text"])[1], _BLOCK_BYTES
            ):
                for row_offset, ids in encoder.encode(batch["text"][start:end]):
                    columns = {
                        "doc_id": batch["doc_id"].slice(start + row_offset, len(ids)),
                        "token_ids": ids,
                    }
                    yield pa.record_batch(
                        columns
                        | (
                            {"decoded": broadcast_vocab.value.decode(ids)}
                            if with_decoded
                            else {}
                        )
                    )

    output_schema = "doc_id long, token_ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return docs.select(doc_id(), sanitized_text().alias("text")).mapInArrow(
        encode_batches, output_schema
    )


def decode_documents(encoded_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``. A null list decodes to an empty string."""
    broadcast_vocab = broadcast_model(encoded_docs.sparkSession, vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(
                batch["token_ids"].offsets.to_numpy(), SLICE_BYTES
            ):
                rows = batch[start:end]
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "text": broadcast_vocab.value.decode(rows["token_ids"]),
                    }
                )

    return encoded_docs.select(doc_id(), "token_ids").mapInArrow(
        decode_batches, "doc_id long, text string"
    )
