"""Normalize text to a canonical skeleton so that obfuscated words match their plain spelling."""

from __future__ import annotations

import re
import unicodedata

# Latin letters and their Cyrillic and Greek lookalikes. Variants of a Latin letter, such as
# accented and full-width forms, are handled by Unicode decomposition.
_HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВвЬьΒβ",
    "c": "Ссϲ",
    "d": "ԁ",
    "e": "ЕеΕε",
    "h": "НнһΗ",
    "i": "ІіӏΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Maps leetspeak digits and symbols to letters. Since 1 can mean i or l, l is also folded to i.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")
_LEETSPEAK_RUN = re.compile(r"[0-9@$!]+")


class _SkeletonTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __missing__(self, code: int) -> str | None:
        character = _HOMOGLYPH_TO_LATIN.get(chr(code), chr(code))
        category = unicodedata.category(character)
        if category in ("Mn", "Me", "Cf"):
            self[code] = None
        elif category[0] in "LMN":
            self[code] = character.casefold().replace("l", "i")
        else:
            self[code] = " "
        return self[code]


_SKELETON_TABLE = _SkeletonTable()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode a run adjacent to a letter, leaving word-final symbols and standalone numbers as is."""
    text = run.string
    start = run.start()
    end = run.end()
    if text[end : end + 1].isalpha():
        return run[0].translate(_LEETSPEAK_TABLE)
    if start and text[start - 1].isalpha():
        digits = run[0].rstrip("@$!")
        return digits.translate(_LEETSPEAK_TABLE) + run[0][len(digits) :]
    return run[0]


def normalize_words(text: str) -> list[str]:
    """Split text into words, normalizing case, accents, invisible characters, homoglyphs and leetspeak."""
    decomposed = unicodedata.normalize("NFKD", text)
    return (
        _LEETSPEAK_RUN.sub(_decode_leetspeak, decomposed)
        .translate(_SKELETON_TABLE)
        .split()
    )
