"""Batch tokenization using a tokenizer file from the `tokenizers` library."""

import os
import string
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from earshot.llm.batches import (
    to_byte_buffers,
    from_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
)
from earshot.llm.word_memory import WordCache

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Above this many cached words, the encoder evicts half of them. This leaves room for the next
# slice's new words in the cache, whose size is fixed at 48 MB regardless of the input.
MAX_REMEMBERED_WORDS = 3 << 18
_WORD_CACHE_CAPACITY = 1 << 20
_WORDS_PER_TEXT, _TEXTS_PER_CALL = 64, 64
_IS_BREAK_BYTE = np.isin(np.arange(256), list(f" {string.punctuation}".encode()))
_IS_LETTER_BYTE = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Synthetic text with every kind of word boundary, used to check that per-word encoding is safe.
_PROBE_TEXT = "It's  a test. Of (the) x-ray's 12 345 ,\n words\t and  é ́x \n\n  they 've  ΟΔΟΣ Σ end  "


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word.

    Most words in a corpus repeat, so caching avoids re-encoding them. This is only correct if the
    tokenizer never merges across word boundaries, which is checked with a probe text. Tokenizers
    that fail the check encode whole texts instead.
    """

    def __init__(self, definition: str):
        # Import lazily so that the other operators work without this optional dependency.
        from tokenizers import Tokenizer

        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = True
        # Without special tokens, the post-processor would only trim the offsets.
        self._tokenizer.post_processor = None
        probe_ids, _ = _encode_words(
            self._tokenizer, _pretokenize(pa.array([_PROBE_TEXT]))[0], join=False
        )
        self.by_word = probe_ids.tolist() == self._tokenizer.encode(_PROBE_TEXT).ids
        self._memory = WordCache(_WORD_CACHE_CAPACITY)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if not self.by_word:
            ids, lengths = _encode_words(self._tokenizer, texts, join=False)
            return ids, lengths_to_offsets(lengths)
        if len(self._memory) > MAX_REMEMBERED_WORDS:
            self._memory.forget_half()
        words, text_offsets = _pretokenize(texts)
        dict_encoded = pc.dictionary_encode(words)
        is_cached, ids, lengths = self._memory.recall(dict_encoded.dictionary)
        new_words = dict_encoded.dictionary.filter(~is_cached)
        new_ids, new_lengths = _encode_words(self._tokenizer, new_words, join=True)
        self._memory.remember(new_words, new_ids, new_lengths)
        ids = np.concatenate([ids, new_ids])
        lengths = np.concatenate([lengths, new_lengths])
        positions = (
            np.where(
                is_cached, np.cumsum(is_cached), is_cached.sum() + np.cumsum(~is_cached)
            )
            - 1
        )
        entries = positions[dict_encoded.indices.to_numpy()]
        counts = lengths[entries]
        return (
            ids[concat_ranges(lengths_to_offsets(lengths)[entries], counts)],
            lengths_to_offsets(counts)[text_offsets],
        )


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and its end-of-document token id."""

    shared: Broadcast
    end_id: int

    def encoder(self) -> CachingEncoder:
        """Return this process's encoder, cached on the broadcast value so later tasks reuse it."""
        value = self.shared.value
        if "encoder" not in value:
            value["encoder"] = CachingEncoder(value["definition"])
        return value["encoder"]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_vocabulary(spark: SparkSession, path: str, end_id: int) -> Vocabulary:
    """Read a tokenizer file on the driver and broadcast it, so executors need no local copy."""
    definition = Path(path).read_text(encoding="utf-8")
    return Vocabulary(spark.sparkContext.broadcast({"definition": definition}), end_id)


def encode_batches(
    vocabulary: Vocabulary, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield (batch, token ids, offsets) per batch slice, appending the end id to each `text`.

    No other special tokens are added. Special token strings in a text are encoded as plain text.
    """
    for batch in slice_batches(batches):
        ids, offsets = vocabulary.encoder().encode(batch["text"])
        pa.default_memory_pool().release_unused()
        yield batch, np.insert(
            ids, offsets[1:], vocabulary.end_id
        ), offsets + np.arange(len(offsets))


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of word starts over the bytes of UTF-8 text, plus the end position.

    A word starts at a space after a visible character, or at punctuation after an ASCII letter.
    """
    is_start = np.zeros(len(data) + 1, bool)
    candidates = 2 + np.flatnonzero(_IS_BREAK_BYTE[data[2:]])
    prev_byte = data[candidates - 1]
    prev2_byte = data[candidates - 2]
    # Visible ASCII, or a character from U+00C0 to U+07FF, none of which is whitespace.
    is_visible = ((prev_byte > 0x20) & (prev_byte < 0x7F)) | (
        (prev2_byte >= 0xC3) & (prev2_byte <= 0xDF)
    )
    is_start[candidates] = np.where(
        data[candidates] == ord(" "), is_visible, _IS_LETTER_BYTE[prev_byte]
    )
    return is_start


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words; return the words and each text's offset into them."""
    data, offsets = to_byte_buffers(texts)
    is_start = _word_start_mask(data)
    is_start[offsets] = True
    word_offsets = np.flatnonzero(is_start)
    return from_byte_buffers(data, word_offsets, pa.string()), np.searchsorted(
        word_offsets, offsets
    )


def _encode_words(
    tokenizer: "Tokenizer", words: pa.Array, join: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all words and the token count of each word.

    The tokenizer's per-text overhead exceeds the cost of encoding a word. With `join`, adjacent
    words that would split at the same boundary again are encoded as one text, and the token offsets
    map each token back to its word.
    """
    data, offsets = to_byte_buffers(words)
    is_text_start = (
        ~_word_start_mask(data)[offsets] if join else np.ones(len(offsets), bool)
    )
    is_text_start[::_WORDS_PER_TEXT] = is_text_start[-1] = True
    text_offsets = np.flatnonzero(is_text_start)
    texts = from_byte_buffers(data, offsets[text_offsets], pa.string()).to_numpy(
        zero_copy_only=False
    )
    ids = array("i")
    token_starts = array("q")
    counts = []
    for batch_start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[batch_start : batch_start + _TEXTS_PER_CALL].tolist()
        for encoding in tokenizer.encode_batch(batch, add_special_tokens=False):
            ids.fromlist(encoding.ids)
            token_starts.fromlist([start for start, _ in encoding.offsets])
            counts.append(len(encoding))
    char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    positions = np.repeat(char_offsets[text_offsets[:-1]], counts) + np.array(
        token_starts, np.int64
    )
    word_indices = np.searchsorted(char_offsets, positions, "right") - 1
    word_indices = np.minimum(word_indices, np.repeat(text_offsets[1:] - 1, counts))
    return np.array(ids, np.int32), np.bincount(word_indices, minlength=len(words))
