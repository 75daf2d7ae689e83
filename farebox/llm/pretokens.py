"""Splitting texts into pre-tokens, the units within which byte-pair merges happen."""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

#: Letters and numbers that Unicode 16 added, as code point ranges; older Python tables lack them.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5),
    (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
)
NEW_NUMBERS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
    (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA),
)
#: Unicode white space.
SPACE = r"\t-\r \x85\xa0  -     　"
#: Texts are taken apart in pieces of about this many characters, so a very long one needs little memory.
PIECE_CHARS = 1 << 20


def _class(major: str, top: int, added: tuple[tuple[int, int], ...]) -> str:
    """The characters below ``top`` whose general category begins with ``major``, for use inside ``[]``."""
    members = {c for c in range(top) if unicodedata.category(chr(c))[0] == major}
    members.update(c for low, high in added for c in range(low, high + 1) if c < top)
    ranges: list[list[int]] = []
    for c in sorted(members):
        if ranges and ranges[-1][1] == c - 1:
            ranges[-1][1] = c
        else:
            ranges.append([c, c])
    return "".join(f"\\U{low:08x}-\\U{high:08x}" for low, high in ranges)


@cache
def _pattern(top: int) -> re.Pattern[str]:
    """Contractions, words, numbers and other signs, each with one leading space, and runs of white space."""
    letter, number = _class("L", top, NEW_LETTERS), _class("N", top, NEW_NUMBERS)
    return re.compile(
        rf" ?[{letter}]+|'(?:[stmd]|re|ve|ll)| ?[{number}]+| ?[^{SPACE}{letter}{number}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
    )


def split(text: str) -> list[str]:
    """All pre-tokens of ``text``; joined, they give the text again."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return _pattern(sys.maxunicode + 1).findall(text)
    return _pattern(0x100).findall(text)  # a small character class matches much faster


def pieces(text: str, chars: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces whose pre-tokens together are those of the whole.

    A cut comes only where white space follows something else, which is always
    a boundary; a text without such places stays whole.
    """
    cut, begun = re.compile(rf"(?<=[^{SPACE}])(?=[{SPACE}])"), 0
    while len(text) - begun > chars and (found := cut.search(text, begun + chars)):
        yield text[begun : found.start()]
        begun = found.start()
    yield text[begun:] if begun else text
