"""Build word n-grams from literal text and from templates with typed number, name and unit slots."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from earshot.llm.batches import to_byte_buffers, run_start_mask
from earshot.llm.words import (
    hash_strings,
    mix64,
    split_words,
    window_hashes,
    same_row_window_mask,
    replace_punctuation,
)

WORD, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, currency, etc. Plurals with "s" are also matched.
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile mg g kg gram kilogram ounce oz pound lb ton tonne
    ml l milliliter millilitre liter litre cup pint quart gallon
    ms sec second min minute h hr hour day week month year mph kph
    cent dollar euro yen rupee usd eur gbp percent degree celsius fahrenheit kelvin
    watt kw kwh volt joule calorie byte kb mb gb
""".split()
# Common sentence-initial English words, never treated as names regardless of capitalisation.
SENTENCE_STARTERS = """
    a an the this that these those each every all some any no both another
    i you he she it we they my your his her its our their there here
    who whom whose what which when where why how
    is are was were do does did has have had can could shall should would must
    and but or so if then because although while as after before since until now
    in on at by for from to of with about during
    find give name list write explain describe show prove solve compute calculate suppose let
    question answer
""".split()
# Regex for phrase-ending punctuation, and the sentinel token that replaces it for slot detection.
_PAUSE, _MARK = r"""[.,;:!?]["')\]]*\s""", "\x01"


class TokenStream(NamedTuple):
    """The concatenated tokens of a batch of texts."""

    templated: bool
    rows: np.ndarray  # row index of each token's source text
    tokens: np.ndarray  # hash of the word, or of the slot type
    values: np.ndarray  # hash of the slot value; 0 for a plain word

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each `size`-token window and a mask of windows within one text."""
        keys = window_hashes(self.tokens, size)
        return mix64(keys + np.uint64(2 * size + self.templated)), same_row_window_mask(
            self.rows, size
        )


def build_token_streams(texts: pa.Array) -> Iterator[TokenStream]:
    """Yield a stream of lowercased words without punctuation, then a templated stream.

    A number is digits or a number word, a unit is a known unit directly after a number, and a name
    is any other capitalised word not in `SENTENCE_STARTERS`. Adjacent tokens of the same type, as
    in "Mary Jane" or "1,200", are merged into one slot unless a phrase boundary separates them.
    """
    spaced_texts = pc.replace_substring_regex(texts, "([0-9])([A-Za-z])", r"\1 \2")
    delimited_texts = pc.replace_substring_regex(spaced_texts, _PAUSE, f" {_MARK} ")
    words, rows = split_words(replace_punctuation(delimited_texts))
    is_word = _to_numpy_mask(pc.not_equal(words, _MARK))
    words = words.filter(is_word)
    rows = rows[is_word]
    phrase_ids = np.cumsum(~is_word)[is_word]
    lowercased = pc.utf8_lower(words)
    hashes = hash_strings(lowercased)
    yield TokenStream(False, rows, hashes, np.zeros_like(hashes))

    data, offsets = to_byte_buffers(words)
    first_bytes = data[offsets[:-1]]
    token_types = np.where(
        _to_numpy_mask(pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1))),
        NAME,
        WORD,
    )
    capitalised_idx = np.flatnonzero(token_types)
    token_types[
        capitalised_idx[
            _to_numpy_mask(
                pc.is_in(lowercased.take(capitalised_idx), pa.array(SENTENCE_STARTERS))
            )
        ]
    ] = WORD
    is_digit = (first_bytes >= ord("0")) & (first_bytes <= ord("9"))
    token_types[
        is_digit | _to_numpy_mask(pc.is_in(lowercased, pa.array(NUMBER_WORDS)))
    ] = NUMBER
    after_number_idx = 1 + np.flatnonzero(
        (token_types[:-1] == NUMBER) & (rows[:-1] == rows[1:])
    )
    units = pa.array(UNITS + [f"{unit}s" for unit in UNITS])
    token_types[
        after_number_idx[
            _to_numpy_mask(pc.is_in(lowercased.take(after_number_idx), units))
        ]
    ] = UNIT

    starts = np.flatnonzero(
        run_start_mask(rows, phrase_ids, token_types) | (token_types == WORD)
    )
    value_hashes = np.add.reduceat(hashes, starts)
    token_types = token_types[starts]
    is_slot = token_types != WORD
    tokens = np.where(is_slot, mix64(token_types.astype(np.uint64)), value_hashes)
    yield TokenStream(True, rows[starts], tokens, value_hashes * is_slot)


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)
