"""Default word segmentation from Unicode Standard Annex 29 (UAX #29), as a single Java regex.

Unlike ``text.WORD``, this treats ``2.75``, ``4,000`` and ``q.r.s`` as single words, and each Han
ideograph as its own word. Character classes follow Unicode 16 for code points the JVM supports.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    lit,
    lower,
    regexp_extract_all,
    transform,
)


def _format_code_points(code_points: str) -> str:
    """Format hexadecimal code points and ranges as the body of a regex character class."""
    return re.sub(r"([0-9A-F]+)\s*", r"\\x{\1}", code_points.strip())


def _build_char_class(ascii_part: str, non_ascii_part: str) -> str:
    """Build a character class in which ASCII characters skip the expensive non-ASCII checks."""
    return rf"[{ascii_part}[\P{{ASCII}}&&[{non_ascii_part}]]]"


# Scripts that need dictionary-based segmentation, plus kana. Their letters don't join into words.
_UNSPACED_SCRIPTS = (
    "Thai Lao Myanmar Khmer Tai_Le New_Tai_Lue Tai_Tham Tai_Viet Ahom Hiragana"
)

# Non-letter characters that are treated as letters, from Table 3 of UAX #29.
_LETTER_LIKE = """02C2-02C5 02D2-02D7 02DE-02DF 02E5-02EB 02ED 02EF-02FF 055A-055C 055E 058A 05F3
    070F A708-A716 A720-A721 A789-A78A AB5B"""

# Format characters that prefix a number and are treated as part of it.
_NUMBER_SIGNS = "0600-0605 06DD 0890-0891 08E2 110BD 110CD"

# The Extended_Pictographic property, which Java 17 does not support.
_PICTOGRAPHS = """00A9 00AE 203C 2049 2122 2139 2194-2199 21A9-21AA 231A-231B 2328 2388 23CF
    23E9-23F3 23F8-23FA 24C2 25AA-25AB 25B6 25C0 25FB-25FE 2600-2605 2607-2612 2614-2685 2690-2705
    2708-2712 2714 2716 271D 2721 2728 2733-2734 2744 2747 274C 274E 2753-2755 2757 2763-2767
    2795-2797 27A1 27B0 27BF 2934-2935 2B05-2B07 2B1B-2B1C 2B50 2B55 3030 303D 3297 3299
    1F000-1F0FF 1F10D-1F10F 1F12F 1F16C-1F171 1F17E-1F17F 1F18E 1F191-1F19A 1F1AD-1F1E5 1F201-1F20F
    1F21A 1F22F 1F232-1F23A 1F23C-1F23F 1F249-1F3FA 1F400-1F53D 1F546-1F64F 1F680-1F6FF 1F774-1F77F
    1F7D5-1F7FF 1F80C-1F80F 1F848-1F84F 1F85A-1F85F 1F888-1F88F 1F8AE-1F8FF 1F90C-1F93A 1F93C-1F945
    1F947-1FAFF 1FC00-1FFFD"""

_KATAKANA = r"\p{IsKatakana}" + _format_code_points(
    "3031-3035 309B-309C 30A0 30FC FF70"
)
_MARKS = r"\p{M}" + _format_code_points("FF9E-FF9F 1F3FB-1F3FF")
_UNSPACED_SCRIPT_CHARS = "".join(
    rf"\p{{Is{script}}}" for script in _UNSPACED_SCRIPTS.split()
)

# Word_Break property values. Values that always appear together in the rules share one class.
CHAR_CLASSES = {
    "letter": _build_char_class(
        "a-zA-Z",
        rf"[\p{{IsAlphabetic}}&&[^\p{{IsIdeographic}}{_UNSPACED_SCRIPT_CHARS}{_KATAKANA}{_MARKS}]]"
        + _format_code_points(_LETTER_LIKE),
    ),
    "hebrew": _build_char_class("", r"\p{Lo}&&\p{IsHebrew}"),
    "katakana": _build_char_class("", _KATAKANA),
    "numeric": _build_char_class(
        "0-9", r"\p{Nd}" + _format_code_points(f"066B 19DA {_NUMBER_SIGNS}")
    ),
    "connector": _build_char_class("_", r"\p{Pc}" + _format_code_points("202F")),
    "mid_letter": _build_char_class(
        "'.:",
        _format_code_points(
            "00B7 0387 055F 05F4 2018 2019 2024 2027 FE13 FE52 FE55 FF07 FF0E FF1A"
        ),
    ),
    "mid_number": _build_char_class(
        "',.;",
        _format_code_points(
            "037E 0589 060C 060D 066C 07F8 2018 2019 2024 2044 FE50 FE52 FE54"
        )
        + _format_code_points("FF07 FF0C FF0E FF1B"),
    ),
    "ignored": _build_char_class(
        "",
        rf"{_MARKS}[\p{{Cf}}&&[^{_format_code_points(f'070F 200B {_NUMBER_SIGNS}')}]]",
    ),
    "space": _build_char_class(
        " ", _format_code_points("1680 2000-2006 2008-200A 205F 3000")
    ),
    "line_end": _build_char_class(r"\n-\r", _format_code_points("0085 2028 2029")),
    "flag": _build_char_class("", _format_code_points("1F1E6-1F1FF")),
    "pictograph": _build_char_class("", _format_code_points(_PICTOGRAPHS)),
}

# A unit is zero or more no-break patterns, each forbidding a break after it, then an end pattern.
_NO_BREAK_PATTERNS = (
    "{letter}{ignored}*+(?=[{letter}{numeric}{connector}])",  # WB5, WB9, WB13a
    "{letter}{ignored}*+{mid_letter}{ignored}*+(?={letter})",  # WB6, WB7
    '{hebrew}{ignored}*+"{ignored}*+(?={hebrew})',  # WB7b, WB7c
    "{numeric}{ignored}*+(?=[{letter}{numeric}{connector}])",  # WB8, WB10, WB13a
    "{numeric}{ignored}*+{mid_number}{ignored}*+(?={numeric})",  # WB11, WB12
    "{katakana}{ignored}*+(?=[{katakana}{connector}])",  # WB13, WB13a
    "{connector}{ignored}*+(?=[{letter}{numeric}{katakana}{connector}])",  # WB13a, WB13b
    "{space}(?={space})",  # WB3d
)
_END_PATTERNS = (
    "{hebrew}{ignored}*+'",  # WB7a
    "{flag}{ignored}*+{flag}",  # WB15, WB16
    "(?!{line_end})(?s:.)",  # WB999
)
_UNIT = (
    f"(?:{'|'.join(_NO_BREAK_PATTERNS)})*+(?:{'|'.join(_END_PATTERNS)}){{ignored}}*+"
)

# The group repeats only when a zero-width joiner links a unit to a following pictograph (WB3c).
_SEGMENT = rf"(?:(?:\G|(?<=\u200D)(?={{pictograph}})){_UNIT})++"

# The first two alternatives are only fast paths for ASCII words and the spaces between them.
_SEGMENT_PATTERN = rf"[a-zA-Z]++(?= |\z)| ++(?=[!-~])|{_SEGMENT}|(?s:.)".format(
    **CHAR_CLASSES
)


def extract_unicode_words(text: Column | str) -> Column:
    """Split text at word boundaries and return the lowercase segments with a letter or number."""
    segments = regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0)
    words = F.filter(
        array_remove(segments, " "), lambda segment: segment.rlike(r"[\p{L}\p{N}]")
    )
    return transform(words, lambda word: lower(word))
