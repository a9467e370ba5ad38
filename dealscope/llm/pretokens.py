"""Cut texts into units that a byte-level BPE tokenizer encodes independently.

The tokenizer never merges across its pre-tokens, and a white-space character that
stands alone between two words always starts a new one. A text without neighbouring
white space can therefore be cut before every space and newline, and each unit (a word
with the white space before it) be encoded once and remembered.
"""

from __future__ import annotations

import re

import regex

END_OF_TEXT = "<|endoftext|>"
# The split pattern of the byte-level vocabulary.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_NOT_SIMPLE = re.compile(r"\s\s|[^\S \n]|<\|endoftext\|>")


def simple_units(text: str) -> list[str] | None:
    """Units of a text whose white space is single spaces and newlines, else None.

    A unit stands for itself with a space before it, unless it starts with a newline. A
    text's first word has no white space before it, which a leading ``"\\r"`` marks (no such
    text holds that character). ``unit_text`` gives the piece of text back.
    """
    if _NOT_SIMPLE.search(text):
        return None
    units = text.replace("\n", " \n").split(" ")
    if units[0]:
        units[0] = "\r" + units[0]
    else:
        del units[0]
    return units


def unit_text(unit: str) -> str:
    """The piece of text that a unit of ``simple_units`` stands for."""
    if unit[:1] == "\r":
        return unit[1:]
    return unit if unit[:1] == "\n" else " " + unit


def pretokens(text: str) -> list[str]:
    """Pre-tokens of any text, each special string kept whole."""
    out: list[str] = []
    for i, piece in enumerate(text.split(END_OF_TEXT)):
        if i:
            out.append(END_OF_TEXT)
        out.extend(PRETOKEN.findall(piece))
    return out
