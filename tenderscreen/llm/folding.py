"""Normalise obfuscated spellings to plain lower case, so one lexicon entry matches all variants."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenderscreen.llm.batches import code_points, lengths_to_offsets

# Digits, symbols and Cyrillic and Greek letters that resemble each Latin letter. Since 1 and a
# capital I can represent either i or l, both letters are folded to i.
HOMOGLYPHS = {
    "a": "4@аАαΑ",
    "b": "8ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "3еЕΕ",
    "g": "9ɡ",
    "h": "һНΗ",
    "i": "1lıіІιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
# Standalone numbers and runs of symbols are not treated as obfuscated letters.
_NOT_LETTERS = r"\b[0-9]+\b|[@$]{3,}"
_SPACE, _INVISIBLE = ord(" "), 0


@cache
def _build_folding_table() -> np.ndarray:
    to_latin = {
        glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
    }

    def fold_character(character: str) -> str:
        category = unicodedata.category(character)
        if category[0] == "C":
            return chr(_INVISIBLE) if category == "Cf" else " "
        normalised = unicodedata.normalize("NFKC", character)
        normalised = normalised if len(normalised) == 1 else character
        for variant in (normalised, normalised.lower(), normalised.upper()):
            if variant in to_latin:
                return to_latin[variant]
        return (
            normalised.lower()[0] if normalised.isalnum() or category[0] == "M" else " "
        )

    return code_points(
        "".join(map(fold_character, map(chr, range(sys.maxunicode + 1))))
    )


def fold(texts: pa.Array) -> list[str]:
    """Return each text as normalised words, with a single space before, between and after them.

    Folds case, width and other compatibility forms and :data:`HOMOGLYPHS`, and removes invisible
    characters. Accents are preserved because they distinguish words.
    """
    cleaned = pc.replace_substring_regex(texts, _NOT_LETTERS, " ").to_pylist()
    codes = _build_folding_table()[
        code_points("".join(f" {text}  " for text in cleaned))
    ]
    codes[lengths_to_offsets([len(text) + 3 for text in cleaned])[1:] - 1] = ord("\n")
    codes = codes[codes != _INVISIBLE]
    is_space = codes == _SPACE
    codes = codes[~(is_space & np.roll(is_space, 1))]
    return codes.tobytes().decode("utf-32-le").split("\n")[:-1]
