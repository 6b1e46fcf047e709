"""The pieces into which byte-level tokenizers cut a text before they merge bytes."""

from __future__ import annotations

import re

import regex

# Contractions; words, numbers and other marks, each with a space before it; white space.
PIECE = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# The same for texts of Latin letters, digits and common punctuation, on which the standard
# library's classes agree with the Unicode ones; it takes half the time.
LATIN_TEXT = re.compile(r"[^\x1c-\x1f²³¹¼½¾ɐ-‏ -\U0010ffff]*")
LATIN_PIECE = re.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")


def pieces(text: str) -> list[str]:
    return (LATIN_PIECE if LATIN_TEXT.fullmatch(text) else PIECE).findall(text)


def byte_letters() -> dict[str, int]:
    """The letter by which vocabulary files write each byte: itself if it is visible in
    Latin-1, else the next free letter from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + n): b for n, b in enumerate(hidden)}
