"""Regex patterns and column expressions for parsing words, headings, sentences and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    regexp_substr,
    rtrim,
    split,
    substr,
    substring_index,
    try_element_at,
    when,
)

# Letters, marks, digits and underscores, with internal apostrophes. The group uses a possessive
# quantifier so that an arbitrarily long word cannot overflow the regex engine's stack.
WORD = r"[\p{L}\p{M}\p{N}_]+(?:['’][\p{L}\p{M}\p{N}_]+)*+"

# A word or any other non-whitespace character. Emoticons become short sequences of these tokens.
TOKEN = rf"{WORD}|\P{{IsWhite_Space}}"

# A candidate abbreviation: a word with any internal and trailing periods, without emphasis marks.
WORD_WITH_PERIODS = r"[\p{L}\p{M}\p{N}]++(?:['’.][\p{L}\p{M}\p{N}]++)*+\.*+"

# The part of a word that is compared between authors: no emphasis marks, digits or accents.
ASCII_WORD = r"[a-z']+"

# Chapter detection patterns: a numbered heading, any heading, and an inline delimiter.
NUMBERED_HEADING = r"(?i)^chapter [0-9ivxlc]"
PREFIXED_HEADING = r"(?i)^chapter "
CHAPTER_DELIMITER = r"Chapter|CHAPTER [0-9IVXLC]"

# Quotes and brackets may follow a sentence's final punctuation or precede its initial capital.
SENTENCE_CLOSERS = r"""["'’”)\]]*+"""
SENTENCE_START = r"""["'‘“(\[_]*+\p{Lu}"""

_SENTENCE_END = (
    rf"[!?]{SENTENCE_CLOSERS}(?= ++[^ ])|\.{SENTENCE_CLOSERS}(?= ++{SENTENCE_START})"
)
_SENTENCE = rf"(?:\A|(?!\z))(?:[^.!?]++|(?!{_SENTENCE_END})[.!?])*+(?:{_SENTENCE_END})?"

_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def words(text: Column | str, pattern: str = WORD) -> Column:
    """Tokenize text into an array of lowercase words."""
    return regexp_extract_all(lower(text), lit(pattern), 0)


def extract_ascii_word(word: Column | str) -> Column:
    """Extract the first ``ASCII_WORD`` match: ``_any_`` gives ``any`` and ``1811`` gives null."""
    return regexp_substr(word, lit(ASCII_WORD))


def is_heading(text: Column | str, pattern: str = NUMBERED_HEADING) -> Column:
    """Return whether a line is a chapter heading. Null (unreadable) lines return false."""
    return coalesce(regexp_like(text, lit(pattern)), lit(False))


def section_index(line_number_col: str, section_size: int) -> Column:
    """Return a line's section index. Line numbers are 1-based, so section 0 is one line short."""
    if section_size < 1:
        raise ValueError(f"a section must hold at least one line, not {section_size}")
    return floor(col(line_number_col) / section_size)


def sentence_pieces(text: Column | str) -> Column:
    """Split text at sentence boundaries, replacing whitespace characters with spaces.

    ``!`` and ``?`` end a sentence before a space; a period also requires a following capital.
    Segments are untrimmed and concatenate back to the text. Only blank text yields a blank segment.
    """
    normalized = regexp_replace(text, r"[\t\n\x0B\f\r]", " ")
    return regexp_extract_all(normalized, lit(_SENTENCE), 0)


def extract_last_word(text: Column) -> Column:
    """Return the lowercase ``WORD_WITH_PERIODS`` that ends the right-trimmed text, or null."""
    last_token = lower(substring_index(rtrim(text), " ", -1))
    word = try_element_at(
        regexp_extract_all(last_token, lit(WORD_WITH_PERIODS), 0), lit(-1)
    )
    return when(last_token.endswith(word), word)


def split_lines(content: Column) -> Column:
    """Split file content on LF or CRLF. A trailing newline does not add an empty line."""
    return when(
        content != "", split(regexp_replace(content, _LINE_END + r"\z", ""), _LINE_END)
    )


def strip_byte_order_mark(content: Column) -> Column:
    """Remove the leading byte order mark (BOM) that some editors add to a file."""
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    return when(has_bom, substr(content, lit(2))).otherwise(content)
