"""Test that word splitting ignores buffer contents past the end of a batch."""

import numpy as np
import pyarrow as pa

from earshot.llm.batches import from_byte_buffers
from earshot.llm.words import split_words


def test_strips_trailing_space_from_last_word_regardless_of_next_byte():
    for next_byte in range(256):
        data = np.frombuffer(b"to tell " + bytes([next_byte] * 4), np.uint8)
        words, _ = split_words(from_byte_buffers(data, np.array([0, 8]), pa.string()))
        assert words.to_pylist() == ["to", "tell"]
