"""Normalize text to plain lowercase words so that obfuscated words match their usual spelling."""

import re
import unicodedata
from collections.abc import Callable

# Map Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPHS = {
    **dict(
        zip("АВЕКМНОРСТУХЅІЈавекмнорстухѕіјԁԛԝ", "abekmhopctyxsijabekmhopctyxsijdqw")
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεικνορτυχ", "abezhikmnoptyxabeikvoptux")),
}
# Map leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("0134578@$!", "oieastbasi")

_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!][^ ]*")
_NUMBER_PATTERN = re.compile(r"[0-9@$!]*")


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __init__(self, rule: Callable[[str], str]):
        self._rule = rule

    def __missing__(self, codepoint: int) -> str:
        return self.setdefault(codepoint, self._rule(chr(codepoint)))


def _strip_invisible_chars(text: str) -> str:
    return "".join(c for c in text if unicodedata.category(c) not in ("Mn", "Cf"))


def _normalize_char(char: str) -> str:
    letters = _strip_invisible_chars(_HOMOGLYPHS.get(char, char).casefold())
    return "".join(c if c.isalnum() or c in "@$!" else " " for c in letters)


_NORMALIZATION_TABLE = _LazyTranslationTable(_normalize_char)
_UNACCENT_TABLE = _LazyTranslationTable(
    lambda char: "".join(map(_normalize_char, unicodedata.normalize("NFD", char)))
)


def normalize_words(text: str) -> list[str]:
    """Split text into words, normalizing case, invisible characters, homoglyphs and leetspeak.

    Numbers are preserved, and trailing symbols are treated as punctuation rather than letters.
    Accents are also preserved, because they distinguish words in many languages.
    """
    normalized = unicodedata.normalize("NFKC", f" {text}").translate(
        _NORMALIZATION_TABLE
    )
    return _LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalized).split()


def strip_accents(normalized: str) -> str:
    """Remove accents from text that is already normalized."""
    return normalized if normalized.isascii() else normalized.translate(_UNACCENT_TABLE)


def _decode_leetspeak(found: re.Match) -> str:
    suffix = found[0].rstrip("@$!")
    if found.string[found.start() - 1] == " " and _NUMBER_PATTERN.fullmatch(suffix):
        return suffix
    return suffix.translate(_LEETSPEAK_TABLE)
