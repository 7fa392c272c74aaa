"""Normalize obfuscated spellings and match weighted terms with an Aho-Corasick automaton."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Maps each Latin letter to its Cyrillic, Greek and digit homoglyphs. The digit 1 can represent
# either i or l, so both letters normalize to i.
HOMOGLYPHS = {
    "a": "аАαΑ4",
    "b": "вВьβΒ8",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һнНΗ",
    "i": "іІιΙıӏl1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Symbols treated as letters only inside a word; elsewhere they are punctuation.
SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i", "|": "i"}

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SYMBOL_TABLE = str.maketrans(SYMBOL_SUBSTITUTIONS)
_SYMBOLS_IN_WORDS = re.compile(r"(?:[@$]|[!|](?<=\w.))[@$!|]?(?=\w)")


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        normalized = ""
        for char in unicodedata.normalize(
            "NFKD", _HOMOGLYPH_TO_LETTER.get(chr(code), chr(code))
        ):
            if char.isalnum():
                normalized += "".join(
                    _HOMOGLYPH_TO_LETTER.get(c, c)
                    for c in _HOMOGLYPH_TO_LETTER.get(char, char).casefold()
                )
            elif unicodedata.category(char) not in ("Mn", "Mc", "Me", "Cf"):
                normalized += " "
        self[code] = normalized
        return normalized


_NORMALIZATION_TABLE = _LazyTranslationTable()


def normalize_words(text: str) -> list[str]:
    """Tokenize text, normalizing case and homoglyphs and removing accents and invisible characters."""
    if any(symbol in text for symbol in SYMBOL_SUBSTITUTIONS):
        text = _SYMBOLS_IN_WORDS.sub(
            lambda match: match[0].translate(_SYMBOL_TABLE), text
        )
    return text.translate(_NORMALIZATION_TABLE).split()


class LexiconMatcher:
    """Matches whole words and phrases; a term ending in `*` is matched as a prefix.

    Overlapping matches resolve to the highest weight. Matches inside an exception phrase are ignored.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(weights.items(), key=lambda entry: entry[::-1])
        for term, weight in [
            *terms_by_weight,
            *((phrase, None) for phrase in exceptions),
        ]:
            if words := normalize_words(term):
                pattern = " ".join(["", *words])
                suffix = "" if term.endswith("*") else " "
                self._automaton.add_word(
                    pattern + suffix, (len(pattern), suffix, term, weight)
                )
        self._automaton.make_automaton()

    def find(self, words: list[str]) -> list[tuple[str, float]]:
        """Return (term, weight) matches in text order, after resolving exceptions and overlaps."""
        if not len(self._automaton):
            return []
        spans = [
            (
                last_idx + 1 - len(suffix) - length,
                -length,
                weight is not None,
                term,
                weight,
            )
            for last_idx, (length, suffix, term, weight) in self._automaton.iter(
                f" {' '.join(words)} "
            )
        ]
        matches, exception_end, match_end = [], 0, 0
        for start, negative_length, is_term, term, weight in sorted(spans):
            end = start - negative_length
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                if start >= match_end:
                    matches.append((term, weight))
                elif weight > matches[-1][1]:
                    matches[-1] = term, weight
                match_end = max(match_end, end)
        return matches
