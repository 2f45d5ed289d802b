"""A common interface over ``tokenizers`` and ``sentencepiece`` models that exposes the bytes of each token.

Both encode a text with one leading space, and neither lets a token span a non-whitespace character and the space
after it. A block of texts can therefore be split at those positions, so that each distinct word is encoded only once.
"""

import os
import re
from functools import cached_property
from pathlib import Path
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from reelwright.llm.arrays import (
    classify_characters,
    from_byte_buffer,
    cut_lists,
    to_byte_buffer,
    sizes_to_offsets,
    iter_text_slices,
)
from reelwright.llm.bpe import Vocabulary

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_ENCODE_BATCH_BYTES = 1 << 14
_MAX_CACHE_BYTES = 1 << 25


class Tokenizer(Protocol):
    """Tokenizer interface for alignment: provides the bytes of each token id and encodes space-prefixed texts."""

    spellings: pa.Array

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, without special tokens. Special-token strings are encoded as plain text."""


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` file. The file content is serialized with the job."""

    def __init__(self, path: str):
        self._content = Path(path).read_text(encoding="utf-8")
        self.spellings = Vocabulary(path).spellings

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        # Avoid oversubscribing the CPU: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_str(self._content)
        model.encode_special_tokens = True
        model.no_padding()
        model.no_truncation()
        return model

    def encode(self, texts: pa.Array) -> pa.Array:
        # One call is far cheaper than one per text. Encoding is lossless, so the ids can be split by byte offset.
        (encoded,) = self._model.encode_batch_fast(
            [texts.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoded.ids, np.int32)
        token_offsets = sizes_to_offsets(
            pc.binary_length(self.spellings).to_numpy()[ids]
        )
        return cut_lists(ids, np.searchsorted(token_offsets, to_byte_buffer(texts)[1]))


class SentencePieceTokenizer:
    """A SentencePiece model that adds the leading space itself and preserves all other spaces.

    The file content is serialized with the job.
    """

    def __init__(self, path: str):
        self._content = Path(path).read_bytes()
        model = sentencepiece.SentencePieceProcessor(model_proto=self._content)
        pieces = model.id_to_piece(list(range(model.get_piece_size())))
        spans_words = re.compile(f"[^{_SPACE_MARK}]{_SPACE_MARK}").search
        if model.normalize(" a  b ").replace(_SPACE_MARK, " ") != "  a  b " or any(
            map(spans_words, pieces)
        ):
            raise ValueError(
                "Only models that keep white space, and whose pieces stay within a word, are supported"
            )
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for token_id, piece in enumerate(pieces)
        ]
        self.spellings = pa.array(token_bytes, pa.binary())

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    def encode(self, texts: pa.Array) -> pa.Array:
        unprefixed_texts = pc.utf8_slice_codeunits(texts, 1).to_pylist()
        return pa.array(
            self._model.encode(unprefixed_texts, num_threads=1), pa.list_(pa.int32())
        )


class WordBlock(NamedTuple):
    """The dictionary-encoded words of a block of texts.

    ``distinct`` is the dictionary, ``numbers`` holds each word's index into it, and ``bounds`` delimits the texts.
    """

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


def _split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    is_space = classify_characters(
        data, lambda characters: pc.utf8_is_space(characters).to_numpy(False)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (is_space[:-1] == 0)
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, offsets)
    )


def split_into_words(texts: pa.Array) -> WordBlock:
    """Prefix each text with a space and split it before every space that follows a non-whitespace character.

    A trailing space stays attached to the last word, since some tokenizers cannot encode it alone.
    """
    words, word_counts = zip(
        *map(_split_at_spaces, iter_text_slices(texts)), strict=True
    )
    encoded_chunks = pa.chunked_array(words).dictionary_encode().chunks
    word_idx = np.concatenate([chunk.indices for chunk in encoded_chunks])
    return WordBlock(
        encoded_chunks[-1].dictionary,
        word_idx,
        sizes_to_offsets(np.concatenate(word_counts)),
    )


class WordEncoder:
    """Encodes words with several tokenizers, keeping a size-limited cache of results for subsequent blocks."""

    def __init__(self, *tokenizers: Tokenizer):
        self.tokenizers = tokenizers
        self._known: pa.RecordBatch | None = None

    def _encoded(self, words: pa.Array) -> pa.RecordBatch:
        encodings = [
            tokenizer.encode(words.cast(pa.string())) for tokenizer in self.tokenizers
        ]
        is_lossless = True
        for tokenizer, ids in zip(self.tokenizers, encodings, strict=True):
            data, offsets = to_byte_buffer(tokenizer.spellings.take(ids.flatten()))
            is_lossless = pc.and_(
                is_lossless,
                pc.equal(
                    from_byte_buffer(data, offsets[ids.offsets.to_numpy()]), words
                ),
            )
        return pa.record_batch(
            [words, is_lossless, *encodings],
            ["word", "exact", *map(str, range(len(encodings)))],
        )

    def encode(self, words: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        """Return each tokenizer's ids for distinct words, and whether each word round-trips through all tokenizers."""
        cached = [] if self._known is None else [self._known]
        indices = (
            pc.index_in(words, cached[0]["word"] if cached else words[:0])
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        misses = np.flatnonzero(indices < 0)
        encoded = pa.concat_batches(
            [
                *cached,
                *map(
                    self._encoded,
                    iter_text_slices(words.take(misses), _ENCODE_BATCH_BYTES),
                ),
            ]
        )
        indices[misses] = np.arange(len(encoded) - len(misses), len(encoded))
        if encoded.nbytes <= _MAX_CACHE_BYTES:
            self._known = encoded
        _, is_lossless, *encodings = encoded.take(indices).columns
        return encodings, is_lossless.to_numpy(False)
