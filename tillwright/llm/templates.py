"""Convert texts to templates: token sequences with typed slots for numbers, names and units."""

import unicodedata
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillwright.llm.support.arrays import lengths_to_offsets, mix64, span_hashes
from tillwright.llm.support.texts import Texts
from tillwright.llm.text_statistics import STOP_WORDS

# Token types. Every type except WORD is a template slot.
WORD, NUMBER, NAME, UNIT = range(4)

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency, etc. Plurals with an added "s" also match.
UNITS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
    inch inches ft foot feet yard mile mg g kg gram kilogram ton tonne oz ounce lb pound
    ml l milliliter liter millilitre litre cup pint quart gallon
    sec second min minute h hr hour day week month year mph kph knot
    cent dollar euro yen peso rupee usd eur gbp percent degree watt volt joule kb mb gb tb
""".split()

# Common sentence-initial words in questions. Like stop words, they are never classified as names.
SENTENCE_OPENERS = """
    after an at each every find he her his how i if she then there they we what when where which
    who why you
""".split()

_OTHER, _SEPARATOR, _DIGIT, _LETTER, _CAPITAL = range(5)


class Template(NamedTuple):
    """Tokens of a batch of texts. Text ``i`` has tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def with_placeholders(self) -> np.ndarray:
        """Return the token hashes, replacing each slot with a placeholder hash for its type."""
        return np.where(
            self.kinds == WORD, self.values, mix64(np.arange(4))[self.kinds]
        )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return _CAPITAL
    if category[0] in "LM":
        return _LETTER
    return _DIGIT if category == "Nd" else _SEPARATOR if character in ".," else _OTHER


class Canonicaliser:
    """Tokenizes texts into numbers and runs of letters, ignoring case, punctuation and whitespace.

    Numbers may contain decimal and thousands separators. A name is any capitalised word that is not
    a number word, unit, sentence opener or stop word. Characters outside the Unicode Basic
    Multilingual Plane (BMP) are treated as delimiters.
    """

    def __init__(
        self, number_words: Iterable[str] = NUMBER_WORDS, units: Iterable[str] = UNITS
    ):
        bmp_chars = [chr(code_point) for code_point in range(1 << 16)]
        self._classes = np.array(
            [_classify_character(character) for character in bmp_chars], np.uint8
        )
        self._lower = np.array(
            [ord(character.lower()[0]) for character in bmp_chars], np.uint16
        )
        vocab = {form: UNIT for unit in units for form in (unit, f"{unit}s")}
        vocab |= dict.fromkeys(number_words, NUMBER)
        vocab |= dict.fromkeys([*STOP_WORDS, *SENTENCE_OPENERS], WORD)
        sizes = 2 * np.array([len(word) for word in vocab])
        vocab_bytes = np.frombuffer("".join(vocab).encode("utf-16-le"), np.uint8)
        self._listed = pd.Index(
            span_hashes(vocab_bytes, lengths_to_offsets(sizes)[:-1], sizes)
        )
        self._listed_kinds = np.array(list(vocab.values()), np.uint8)

    def __call__(self, texts: Texts) -> Template:
        decoded = [
            texts.data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(texts.bounds[:-1], texts.bounds[1:])
        ]
        code_points = np.frombuffer(
            "".join(decoded).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        char_classes = self._classes.take(code_points, mode="clip")
        is_numeric = char_classes == _DIGIT
        is_numeric[1:-1] |= (
            (char_classes[1:-1] == _SEPARATOR) & is_numeric[:-2] & is_numeric[2:]
        )
        run_labels = (char_classes >= _LETTER).view(np.int8) - is_numeric.view(np.int8)
        edges = np.flatnonzero(np.diff(run_labels, prepend=np.int8(0)) != 0)
        start_indices = np.flatnonzero(run_labels[edges] != 0)
        starts = edges[start_indices]
        ends = edges[start_indices + 1]
        lowercase_bytes = self._lower.take(code_points, mode="clip").view(np.uint8)
        token_hashes = span_hashes(lowercase_bytes, 2 * starts, 2 * (ends - starts))
        token_types = np.array([WORD, WORD, NUMBER, WORD, NAME], np.uint8)[
            char_classes[starts]
        ]
        vocab_indices = self._listed.get_indexer(token_hashes)
        token_types = np.where(
            vocab_indices < 0, token_types, self._listed_kinds[vocab_indices]
        )
        text_starts = lengths_to_offsets(np.array([len(text) for text in decoded]))
        return Template(token_hashes, token_types, np.searchsorted(starts, text_starts))
