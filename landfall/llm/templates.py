"""Convert texts to templates in which numbers, names and units are slots that match any value."""

from enum import IntEnum
from functools import cache

import numpy as np
import pandas as pd
import regex

from landfall.llm.ragged import Ragged, lengths_to_offsets
from landfall.llm.text import DIGIT, LETTER, MARK, UPPER, Texts, spell, window_hashes

# English words for numbers.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen"""
# Units of length, mass, volume, time, speed, money and proportion. Plurals in -s also match.
_UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer metre kilometre
    inch inches ft foot feet yard mile
    mg g kg gram kilogram ton tonne oz ounce lb pound
    ml l milliliter liter litre cup pint quart gallon
    ms sec second min minute h hr hour day week month year
    mph kph knot
    cent dollar euro yen rupee usd eur gbp
    percent degree"""
# Common English sentence starters, which are not treated as names when capitalised.
_SENTENCE_STARTERS = """
    a after all an and as at before but by calculate do does each every find for from he her his how
    if in is it its of on she so suppose that the their then there these they this to we what when
    where which while who why with you"""
# Scripts written without spaces, keyed by the approximate letter equivalent of one character.
_UNSPACED_SCRIPT_PATTERNS = {
    1: r"[\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]+",
    2: r"[\p{Hiragana}\p{Katakana}ー]+",
    3: r"\p{Han}+",
}
_LETTERS_PER_WORD = 6


class Slot(IntEnum):
    """The slot type of a template token."""

    FIXED = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


@cache
def _build_word_index(words: str, endings: tuple[str, ...] = ("",)) -> pd.Index:
    forms = {word + ending for word in words.split() for ending in endings}
    return pd.Index(spell(sorted(forms)).hashes())


@cache
def _unspaced_script_weights() -> np.ndarray:
    """Return each code point's weight in letters if its script is unspaced, otherwise 0."""
    all_chars = (
        np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )
    weights = np.zeros(len(all_chars), np.uint8)
    for weight, pattern in _UNSPACED_SCRIPT_PATTERNS.items():
        for match in regex.finditer(pattern, all_chars):
            weights[match.start() : match.end()] = weight
    return weights


def is_mostly_slots(slot_count: int | np.ndarray, width: int) -> bool | np.ndarray:
    """Return whether more than two thirds of a window's tokens are slots.

    Such a window, for example a row of numbers, would match almost anything as a template.
    """
    return 3 * slot_count > 2 * width


class Templates:
    """A tokenised batch of texts, with each token's position, lower-case hash and ``Slot``.

    Tokens are words, numerals and individual characters of unspaced scripts; punctuation and
    whitespace are ignored. Any capitalised word other than a common sentence starter is treated as
    a name. Units are only recognised directly after a number.
    """

    def __init__(self, texts: list[str]) -> None:
        batch = Texts(texts)
        is_digit = batch.has(DIGIT)
        is_upper = batch.has(UPPER)
        is_numeral = is_digit | (
            batch.among(".,") & np.roll(is_digit, 1) & np.roll(is_digit, -1)
        )
        classes = batch.has(LETTER | MARK) + 2 * is_numeral.astype(np.uint8)
        weights = _unspaced_script_weights().take(batch.codes) * (classes == 1)
        unspaced_indices = np.flatnonzero(weights)
        # Alternate the classes of adjacent characters so that each becomes a separate token.
        classes[unspaced_indices] = 3 + unspaced_indices % 2
        tokens = batch.runs(classes)
        self._unspaced = weights[tokens.starts] > 0
        self.letters = np.maximum(tokens.ends - tokens.starts, weights[tokens.starts])
        self.values = batch.hashes(tokens)

        def is_in(words: pd.Index) -> np.ndarray:
            return words.get_indexer(self.values) >= 0

        by_text = Ragged(self.values, tokens.offsets)
        self.owners = by_text.owners
        self.places = by_text.positions()
        self.lengths = by_text.lengths
        self.by_text = by_text
        is_number = is_digit[tokens.starts] | is_in(_build_word_index(_NUMBER_WORDS))
        is_unit = (
            np.roll(is_number, 1)
            & (self.places > 0)
            & is_in(_build_word_index(_UNIT_WORDS, ("", "s")))
        )
        is_name = (
            is_upper[tokens.starts]
            & ~is_upper[tokens.ends - 1]
            & ~is_in(_build_word_index(_SENTENCE_STARTERS))
        )
        slot_types = [Slot.NUMBER, Slot.UNIT, Slot.NAME]
        self.slots = np.select([is_number, is_unit, is_name], slot_types, Slot.FIXED)
        text_offsets = batch.offsets[self.owners]
        self.starts = tokens.starts - text_offsets
        self.ends = tokens.ends - text_offsets

    def words(self) -> np.ndarray:
        """Return each text's word count. Unspaced-script characters count as fractional words."""
        letters = np.where(self._unspaced, self.letters, _LETTERS_PER_WORD)
        return self.by_text.sums(letters) / _LETTERS_PER_WORD

    def _firsts(self, width: int) -> np.ndarray:
        return np.flatnonzero(self.places + width <= self.lengths[self.owners])

    def literal_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start index and a case-insensitive hash of its literal tokens."""
        starts = self._firsts(width)
        return starts, window_hashes(self.values, width)[starts]

    def template_windows(self, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, hash and ``is_mostly_slots`` flag of each window with a slot."""
        starts = self._firsts(width)
        is_slot = self.slots != Slot.FIXED
        slots_before = lengths_to_offsets(is_slot)
        slot_counts = slots_before[starts + width] - slots_before[starts]
        starts = starts[slot_counts > 0]
        slot_counts = slot_counts[slot_counts > 0]
        hashes = window_hashes(np.where(is_slot, self.slots, self.values), width)
        return starts, hashes[starts], is_mostly_slots(slot_counts, width)

    def whole_texts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each text with exactly ``width`` tokens.

        These hashes are distinct from window hashes, even for the same tokens.
        """
        starts = self.by_text.offsets[:-1][self.lengths == width]
        return starts, Ragged.cut(self.values, starts, starts + width).hashes()
