"""Fold homoglyphs and leetspeak to a canonical form (skeleton), so that obfuscated words match their plain spelling."""

from __future__ import annotations

import re
import unicodedata

import regex

from casewright.llm.words import ASCII_SEPARATORS

# Cyrillic and Greek homoglyphs, paired by position with their Latin equivalents, and invisible characters.
_CYRILLIC_HOMOGLYPHS = (
    "АВЕКМНОРСТУХЅІЈавекмнорстухѕіјԁ",
    "ABEKMHOPCTYXSIJabekmhopctyxsijd",
)
_GREEK_HOMOGLYPHS = ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ", "ABEZHIKMNOPTYXaeikvoptux")
_INVISIBLE_CHARS = (
    "\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}\N{WORD JOINER}"
    "\N{ZERO WIDTH NO-BREAK SPACE}"
)
# Leetspeak digits and the letters they replace. A "1" can mean "i" or "l", so all three fold to "i".
_LEET_DIGITS = (b"01345789l", b"oieastbgi")
# Leetspeak symbols and the letters they replace. At the end of a word they are treated as punctuation.
_LEET_SYMBOLS = {b"@": b"a", b"$": b"s", b"!": b"i"}

_HOMOGLYPHS = str.maketrans(
    _CYRILLIC_HOMOGLYPHS[0] + _GREEK_HOMOGLYPHS[0],
    _CYRILLIC_HOMOGLYPHS[1] + _GREEK_HOMOGLYPHS[1],
    _INVISIBLE_CHARS,
)
_NOT_PLAIN_LATIN = re.compile(r"[^\x00-\x7fÀ-ÖØ-öø-ÿ]")
_WIDE_SEPARATOR = regex.compile(r"[^\x00-\x7f\p{L}\p{M}\p{N}]")
_INNER_SYMBOLS = re.compile(rb"[@$!](?<![^a-z0-9]!)[@$!]{0,2}+(?=[a-z0-9])")
_SKELETON = bytes.maketrans(
    _LEET_DIGITS[0] + ASCII_SEPARATORS, _LEET_DIGITS[1] + b" " * len(ASCII_SEPARATORS)
)
_SPACES = re.compile(rb"  +")


def fold_text(text: str) -> str:
    """Return the folded words separated by single spaces, with a leading and trailing space. Accents are preserved."""
    if _NOT_PLAIN_LATIN.search(text):
        text = _WIDE_SEPARATOR.sub(
            " ", unicodedata.normalize("NFKC", text).translate(_HOMOGLYPHS)
        )
    data = f" {text.lower()} ".encode()
    if any(symbol in data for symbol in _LEET_SYMBOLS):
        data = _INNER_SYMBOLS.sub(
            lambda match: b"".join(_LEET_SYMBOLS[bytes([code])] for code in match[0]),
            data,
        )
    return _SPACES.sub(b" ", data.translate(_SKELETON)).decode()
