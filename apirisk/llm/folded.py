"""Words of UTF-8 texts by byte tables, for rules that fold only A-Z and split at ASCII characters."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, digits


def folding(kept: str) -> bytes:
    """A byte table for ``bytes.translate``: A-Z becomes a-z, other ASCII outside ``kept`` a space.

    Bytes of letters beyond ASCII stay, so ``translate(...).split()`` gives whole words.
    """
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for c in kept:
        table[ord(c)] = ord(c)
    for upper, lower in zip(ascii_uppercase, ascii_lowercase):
        table[ord(upper)] = table[ord(lower)]
    return bytes(table)


LETTERS = folding(ascii_lowercase)
LETTERS_AND_DIGITS = folding(ascii_lowercase + digits)


def split_words(texts: list[bytes | None], table: bytes) -> list[list[bytes]]:
    """The words of each text in order; none for null."""
    return [t.translate(table).split() if t else [] for t in texts]
