"""Language data for Arabic text processing, held as plain values.

Every rule in :mod:`qalam.functions.text` and :mod:`qalam.functions.stylometry`
is built from these values, so callers can extend a list without touching
code. Patterns are Java regular expressions, as Spark evaluates them.
"""

from __future__ import annotations

import sys
import unicodedata

# Whitespace: the space and these, exactly the characters for which Python's str.isspace() is true.
# Java's \s misses several of them (no-break space, U+001C-001F, U+0085), so the
# class is spelled out.
OTHER_WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
WHITESPACE_CLASS = r"\x{20}" + OTHER_WHITESPACE_CLASS

# Whitespace Python's int() allows around a number: the set above without the
# information separators U+001C-U+001F, which int() rejects.
INT_WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

# What separates words besides the space. Most characters are Arabic letters or
# spaces, and the pattern passes over these at once.
OTHER_WHITESPACE_PATTERN = rf"(?![\x{{0621}}-\x{{064A}}\x{{20}}])[{OTHER_WHITESPACE_CLASS}]"

# Arabic diacritics removed by cleaning: fathatan through sukun, U+064B-U+0652.
DIACRITIC_PATTERN = r"[\x{064B}-\x{0652}]"

# A cleaning token: a maximal run of letters, marks, digits and '_', or a
# maximal run of any other non-whitespace characters (punctuation runs).
# Arabic letters are named first, as most characters then need no look at the other classes.
WORD_CHARS = r"\p{L}\p{M}\p{N}_"
TOKEN_PATTERN = rf"[\x{{0621}}-\x{{064A}}[{WORD_CHARS}]]+|[^{WORD_CHARS}{WHITESPACE_CLASS}]+"

# Light stemming affixes (Light10 affix rules, without letter normalisation).
# The conjunction waw is stripped first, if at least 3 characters remain.
STEM_CONJUNCTION = "و"
STEM_CONJUNCTION_MIN_REST = 3
# Then the first of these prefixes that begins the token, if at least 2 remain.
STEM_PREFIXES = ("وال", "بال", "كال", "فال", "ال", "لل")
STEM_PREFIX_MIN_REST = 2
# Then, in this order and in one pass, each suffix that ends it, if at least 2 remain.
STEM_SUFFIXES = ("ها", "ان", "ات", "ون", "ين", "يه", "ية", "ه", "ة", "ي")
STEM_SUFFIX_MIN_REST = 2

# Rule-based part-of-speech hints used by the stylometric features.
# Noun: begins with an article form, or ends with ta marbuta, a tanween mark
# (fathatan, dammatan, kasratan) or a plural ending.
NOUN_PREFIXES = ("ال", "بال", "كال", "فال", "لل")
NOUN_SUFFIXES = ("ة", "ً", "ٌ", "ٍ", "ات", "ين", "ون")
# Verb: begins with a future or imperfect prefix, or ends with a past or plural ending.
VERB_PREFIXES = ("سي", "ست", "سن", "سأ", "يت", "يست")
VERB_SUFFIXES = ("وا", "تم", "نا", "ت")

# What is left out when the letters-to-characters ratio counts Arabic letters:
# all but U+0621-U+064A (tatweel U+0640 included).
NO_ARABIC_LETTERS = r"[^\x{0621}-\x{064A}]+"

# Letters counted as syllable nuclei: alif, waw, ya, alif maqsura, alif madda,
# alif with hamza below, ya with hamza, waw with hamza (alif with hamza above
# is not one of them).
VOWEL_LETTERS = "اويىآإئؤ"

# Fathatan (tanween fath), counted by the accusative feature when a word
# character stands directly before and after it.
FATHATAN = "ً"
WORD_CHAR_CLASS = r"\p{L}\p{N}_"


def decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, as two aligned strings.

    Built from the Unicode database rather than listed: Python's ``int``
    accepts a digit of any script, and word-count lines may carry them.
    """
    source, target = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if ch.isdecimal() and not ("0" <= ch <= "9"):
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)
