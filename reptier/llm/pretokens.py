"""The split that byte-level BPE vocabularies make before merging: words, numbers, signs, spaces."""

from __future__ import annotations

import re

import regex

#: The split pattern of the vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
FULL = regex.compile(SPLIT)

# Most texts hold only ASCII and Latin letters; for these the standard library's engine finds
# the same pieces three times as fast with explicit character ranges.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
OTHER_CHARACTERS = re.compile(f"[^\t\n\r -~{LETTERS}]")
LATIN = re.compile(rf" ?[{LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")


def pretokens(text: str) -> list[str]:
    """The pieces of ``text`` that are encoded one by one; joined, they are the text."""
    return (FULL if OTHER_CHARACTERS.search(text) else LATIN).findall(text)
