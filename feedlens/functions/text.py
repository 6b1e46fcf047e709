"""Tokenizing and cleaning of post texts, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points, as a regex class body (Java and RE2 syntax).
WHITE_SPACE = ("\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
               "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}")

# Emoji and every code point from U+24C2 up, plus four lower emoji code points.
EMOJI_PATTERN = "[\\x{24C2}-\\x{10FFFF}\\x{200D}\\x{231A}\\x{23CF}\\x{23E9}]"

# The eighteen punctuation marks that cleaning turns into spaces (newline is added).
PUNCTUATION_MARKS = ",.¿?¡!:;^()…#*_&%$"

# Separators of trend tokens and hashtag pieces: space, newline, comma and period.
TOKEN_SEPARATORS = "[ \n,.]"

# The truncated link stub that trend tokens drop.
LINK_STUB = "https://t"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text) -> Column:
    """Split on every single space, keeping case and empty words; '' gives ['']."""
    text = _col(text)
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.split(text, " ", -1))


def trend_tokens(text) -> Column:
    """Split on space, newline, comma and period, drop empty pieces and the link
    stub, then upper-case (full Unicode mapping, so 'ß' becomes 'SS')."""
    pieces = F.split(_col(text), TOKEN_SEPARATORS, -1)
    kept = F.filter(pieces, lambda p: (p != "") & (p != LINK_STUB))
    return F.transform(kept, lambda p: F.upper(p))


def extract_hashtags(text) -> Column:
    """Hashtags in order of occurrence. Tokens split as for trend tokens; a token
    holding '#' is split on every '#', and each non-empty piece s becomes '#' +
    upper(s). So 'foo#bar' gives '#FOO', '#BAR' and a lone '#' gives nothing."""
    pieces = F.split(_col(text), TOKEN_SEPARATORS, -1)
    tagged = F.filter(pieces, lambda p: p.contains("#"))
    per_piece = F.transform(
        tagged,
        lambda p: F.transform(F.filter(F.split(p, "#", -1), lambda s: s != ""),
                              lambda s: F.concat(F.lit("#"), F.upper(s))))
    return F.flatten(per_piece)


def strip_emoji(text) -> Column:
    """Delete emoji and every other code point at or above U+24C2."""
    return F.regexp_replace(_col(text), EMOJI_PATTERN, "")


def strip_urls(text) -> Column:
    """Delete 'http' and the run of non-white-space characters after it (unanchored)."""
    return F.regexp_replace(_col(text), f"http[^{WHITE_SPACE}]*", "")


def strip_mentions(text) -> Column:
    """Delete '@' and the run of non-white-space characters after it (unanchored)."""
    return F.regexp_replace(_col(text), f"@[^{WHITE_SPACE}]*", "")


def strip_punctuation(text) -> Column:
    """Turn newlines and the eighteen marks into spaces; the length is unchanged."""
    marks = PUNCTUATION_MARKS + "\n"
    return F.translate(_col(text), marks, " " * len(marks))


def normalize_text(text) -> Column:
    """Collapse runs of spaces, lower-case, and trim Unicode white space at both ends."""
    collapsed = F.lower(F.regexp_replace(_col(text), " {2,}", " "))
    return F.regexp_replace(collapsed, f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")


def remove_stop_words(text, words) -> Column:
    """Drop empty words and stop words (exact match) and join the rest with spaces.

    ``words`` is a Python collection of bounded size; it becomes an IN-set literal
    evaluated inside the row's own task, so no shuffle is needed.
    """
    words = sorted(set(words))
    tokens = F.split(_col(text), " ", -1)
    if words:
        kept = F.filter(tokens, lambda w: (w != "") & ~w.isin(words))
    else:
        kept = F.filter(tokens, lambda w: w != "")
    return F.array_join(kept, " ")


def pre_stop_word_clean(text) -> Column:
    """All cleaning steps that come before stop-word removal, in their order."""
    return normalize_text(strip_punctuation(strip_mentions(strip_urls(strip_emoji(text)))))


def clean_text(text, stop_words) -> Column:
    """Emoji, links, mentions, punctuation, spacing and case, then stop words."""
    return remove_stop_words(pre_stop_word_clean(text), stop_words)
