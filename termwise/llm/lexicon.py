"""Weighted lexicon matching with Aho-Corasick, on text normalized to undo obfuscation."""

import math
import re
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import ahocorasick

# Lowercase Cyrillic, Greek and phonetic letters that resemble Latin letters in either lower or upper case.
_HOMOGLYPHS = str.maketrans(
    "авекмнорстухѕіјһԁԛԝαβεικνορτυχıɑɡ", "abekmhopctyxsijhdqwabeikvoptuxiag"
)

# The soft hyphen and zero-width spaces and joiners.
_INVISIBLE_CHARS = dict.fromkeys([0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])

# Digits and symbols that replace letters in leetspeak.
_LEET_SUBSTITUTIONS = str.maketrans("0134578@$!", "oieastbasi")

_LOOKALIKES = _HOMOGLYPHS | _INVISIBLE_CHARS
_LOOKALIKE_PATTERN = re.compile(f"[{''.join(map(chr, _LOOKALIKES))}]+")
_LEET_PATTERN = re.compile(r"[0-9@$!]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")

# Smoothing term added to each text's word count, so that one match does not give a very short text a high density.
LENGTH_PRIOR = 100


def fold(text: str) -> str:
    """Normalize ``text`` to lowercase, deobfuscated words, each with a single space before and after it.

    Accents are preserved because they distinguish words. Digits not adjacent to a letter are also preserved.
    """
    text = unicodedata.normalize("NFKC", text).lower()
    text = _LOOKALIKE_PATTERN.sub(lambda run: run[0].translate(_LOOKALIKES), text)
    return " ".join(
        ["", *_WORD_PATTERN.findall(_LEET_PATTERN.sub(_decode_leet, text)), ""]
    )


def _decode_leet(run: re.Match) -> str:
    follows_letter = run.string[max(run.start() - 1, 0) : run.start()].isalpha()
    if run.string[run.end() : run.end() + 1].isalpha():
        return run[0].translate(_LEET_SUBSTITUTIONS)
    # Treat symbols at the end of a word as punctuation.
    return (
        run[0].rstrip("@$!").translate(_LEET_SUBSTITUTIONS)
        if follows_letter
        else run[0]
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, allowlisted phrases in which they are ignored, and parameters that map density to a score.

    A term is a word or phrase, or a stem if it ends in ``*``. Density is the matched weight per word.
    A text scores 0.5 at density ``midpoint``, and its odds grow with the density to the power ``steepness``.
    """

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()
    midpoint: float = 0.01
    steepness: float = 2.0

    def score(self, density: float) -> float:
        if density <= 0:
            return 0.0
        return 0.5 + 0.5 * math.tanh(
            0.5 * self.steepness * math.log(density / self.midpoint)
        )


class LexiconMatcher:
    """Matches all of a lexicon's terms and exceptions with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        entries = {**lexicon.weights, **dict.fromkeys(lexicon.exceptions)}
        patterns = {
            fold(entry).removesuffix(" " * entry.endswith("*")): weight
            for entry, weight in entries.items()
        }
        # The digit 1 is normalized to "i" but replaces "l" just as often, so match both spellings.
        variants = {key.replace("l", "i"): weight for key, weight in patterns.items()}
        self.automaton = ahocorasick.Automaton()
        for key, weight in (variants | patterns).items():
            self.automaton.add_word(key, (len(key), weight))
        self.automaton.make_automaton()

    def matches(self, normalized_text: str) -> Iterator[tuple[int, float]]:
        """Yield each term's start and weight in :func:`fold` output, unless a longer term or exception covers it."""
        raw_matches = (
            self.automaton.iter(normalized_text) if len(self.automaton) else ()
        )
        spans = [
            (end + 1 - length, end, weight) for end, (length, weight) in raw_matches
        ]
        max_end = -1
        for start, end, weight in sorted(spans, key=lambda span: (span[0], -span[1])):
            if end > max_end and weight is not None:
                yield start, weight
            max_end = max(max_end, end)

    def density(self, normalized_text: str) -> float:
        return sum(weight for _, weight in self.matches(normalized_text)) / (
            normalized_text.count(" ") - 1 + LENGTH_PRIOR
        )
