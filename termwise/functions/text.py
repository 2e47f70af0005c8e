"""Text normalization: case folding, accent stripping and punctuation removal.

Spark has no Unicode normalization function, so a per-character mapping for "lowercase, decompose,
drop nonspacing marks" is built once from ``unicodedata`` and passed to ``translate``. This
keeps text cleaning in the JVM and independent of the executors' locale.

Most values are plain ASCII and only need trimming and lowercasing. Nearly all others are Latin-1,
which takes a single ``translate`` call at about a third of the cost of the full Unicode path.
"""

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwise.records import UNKNOWN_TEXT

# Unicode whitespace plus the separators U+001C to U+001F.
_WHITESPACE_PATTERN = r"[\x1c-\x1f\p{IsWhite_Space}]"
_OUTER_WHITESPACE_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)
_SPECIAL_CHARS_PATTERN = rf"[^a-z0-9{_WHITESPACE_PATTERN}]+"

# Printable Latin-1 characters. Their only whitespace is the ASCII space, which ``trim`` handles.
_LATIN1_CHARS = tuple(map(chr, (*range(0x20, 0x7F), *range(0xA1, 0x100))))
_ALL_LATIN1_PATTERN = r"\A[\x20-\x7e\xa1-\xff]*+\z"

# Fast path for text that only needs case folding. Spark lowercases ASCII identically in every locale.
_ALL_ALPHANUMERIC_PATTERN = r"\A[ 0-9A-Za-z]*+\z"
_ALL_ASCII_PATTERN = r"\A[\x20-\x7e]*+\z"

# Code points at or above this limit have no case mapping or canonical decomposition.
_FOLDABLE_CODE_POINT_LIMIT = 0x30000

# Hangul syllables decompose algorithmically into a leading consonant, a vowel and an optional trailing consonant.
_HANGUL_SYLLABLES = range(0xAC00, 0xD7A4)
_HANGUL_LEADING_CONSONANTS = "".join(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_HANGUL_TRAILING_CONSONANTS = "".join(map(chr, range(0x11A8, 0x11C3)))


def normalize_text(col_name: str) -> Column:
    """Trim, lowercase and strip accents from a column, then keep only a-z, 0-9 and whitespace."""
    return _normalize(col_name, col_name, _SPECIAL_CHARS_PATTERN, plain_only=True)


def normalize_address(col_name: str) -> Column:
    """Trim, lowercase and strip accents from a column, preserving punctuation and non-Latin scripts."""
    return _normalize(
        col_name, _expand_compound_chars(col_name), r"\p{Mn}+", plain_only=False
    )


def fill_unknown(text: Column | str) -> Column:
    """Replace null or empty text with the sentinel label."""
    return F.ifnull(F.nullif(text, F.lit("")), F.lit(UNKNOWN_TEXT))


def clean_label(col_name: str) -> Column:
    """Normalize a raw text column into a warehouse label, using the sentinel for null or empty results."""
    return fill_unknown(normalize_text(col_name))


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = (
        f"\\u{ord(char):04x}" if char in "'\\$" or char < " " else char for char in text
    )
    return f"'{''.join(escaped)}'"


def _normalize(
    col_name: str, fallback_expr: str, removal_pattern: str, plain_only: bool
) -> Column:
    stripped = f"regexp_replace({fallback_expr}, r'{_OUTER_WHITESPACE_PATTERN}', '')"
    return F.expr(f"""
        CASE WHEN octet_length({col_name}) = length({col_name})
            AND {col_name} RLIKE r'{_ALL_ALPHANUMERIC_PATTERN if plain_only else _ALL_ASCII_PATTERN}' THEN lower(trim({col_name}))
        WHEN {col_name} RLIKE r'{_ALL_LATIN1_PATTERN}' THEN translate(trim({col_name}), {_latin1_translate_args(plain_only)})
        ELSE regexp_replace(translate({stripped}, {_unicode_translate_args(plain_only)}), r'{removal_pattern}', '') END
    """)


def _is_alnum_or_space(char: str) -> bool:
    return char in string.ascii_lowercase or char in string.digits or char.isspace()


@cache
def _build_folding_map() -> dict[str, str]:
    """Map each character changed by lowercasing or decomposition to its folded form."""
    folding_map = {}
    for code_point in range(_FOLDABLE_CODE_POINT_LIMIT):
        char = chr(code_point)
        decomposed = unicodedata.normalize("NFD", char.lower())
        if decomposed != char and code_point not in _HANGUL_SYLLABLES:
            folding_map[char] = "".join(
                part for part in decomposed if unicodedata.category(part) != "Mn"
            )
    return folding_map


@cache
def _unicode_translate_args(plain_only: bool) -> str:
    """Return the one-to-one character mappings as the last two SQL arguments of ``translate``."""
    one_to_one = {
        char: folded
        for char, folded in _build_folding_map().items()
        if len(folded) == 1
    }
    mapping = {
        char: folded
        for char, folded in one_to_one.items()
        if _is_alnum_or_space(folded) or not plain_only
    }
    return f"{sql_literal(''.join(mapping))}, {sql_literal(''.join(mapping.values()))}"


@cache
def _latin1_translate_args(plain_only: bool) -> str:
    """Return the ``translate`` arguments for Latin-1. Characters listed without a replacement are deleted."""
    folded = {char: _build_folding_map().get(char, char) for char in _LATIN1_CHARS}
    deleted = [
        char
        for char in _LATIN1_CHARS
        if plain_only and not _is_alnum_or_space(folded[char])
    ]
    changed = [
        char for char in _LATIN1_CHARS if folded[char] != char and char not in deleted
    ]
    return f"{sql_literal(''.join(changed + deleted))}, {sql_literal(''.join(map(folded.get, changed)))}"


def _expand_compound_chars(col_name: str) -> str:
    """Build SQL for the cases ``translate`` cannot handle: one-to-many decompositions and word-final sigma.

    Only values that contain such a letter are processed character by character.
    """
    compounds = {
        char: folded for char, folded in _build_folding_map().items() if len(folded) > 1
    }
    map_entries = ",".join(f"{char}:{folded}" for char, folded in compounds.items())
    first_syllable = chr(_HANGUL_SYLLABLES[0])
    last_syllable = chr(_HANGUL_SYLLABLES[-1])
    index = f"(ascii(letter) - {_HANGUL_SYLLABLES[0]})"
    trailing_count = len(_HANGUL_TRAILING_CONSONANTS) + 1
    return f"""
        CASE WHEN {col_name} RLIKE '[Σ{first_syllable}-{last_syllable}{"".join(compounds)}]'
        THEN array_join(transform(regexp_extract_all(lower({col_name}), '(?s).', 0), letter ->
            CASE WHEN letter >= '{first_syllable}' AND letter <= '{last_syllable}'
            THEN substr('{_HANGUL_LEADING_CONSONANTS}', {index} div {len(_HANGUL_VOWELS) * trailing_count} + 1, 1)
                || substr('{_HANGUL_VOWELS}', {index} div {trailing_count} % {len(_HANGUL_VOWELS)} + 1, 1)
                || if({index} % {trailing_count} = 0, '', substr('{_HANGUL_TRAILING_CONSONANTS}', {index} % {trailing_count}, 1))
            ELSE coalesce(try_element_at(str_to_map('{map_entries}'), letter), letter) END), '')
        ELSE {col_name} END
    """
