"""Splits a web page into the blocks of text that a reader sees, with where they stand.

A block is the text between the borders of block elements; inline elements and line breaks
do not end it. Markup is read as browsers do it where that matters for text: comments,
scripts and their like hold none, end tags may be missing, and references are decoded.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

# Elements whose content is not text of the page.
_HIDDEN = "script|style|title|noscript|template|iframe|textarea|svg|object|noframes"
_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)"
    rf"|<({_HIDDEN})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>(?:.*?</\1\s*+[^>]*+>|.*)"
    r"|<(/?)([a-z][a-z0-9-]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?/][^>]*+>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")
# Elements that do not end a block.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q "
    "ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("hr input meta link area base col embed param source track".split())
# Start tags that end an element of the same kind without its end tag.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
         "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}

PLACES = 2048


class Block(NamedTuple):
    """Text with the hashed names of the elements around it."""

    text: str
    places: tuple[int, ...]


@lru_cache(maxsize=1 << 16)
def _place(name: str) -> int:
    return crc32(name.encode()) % PLACES


@lru_cache(maxsize=1 << 14)
def _element(tag: str, attributes: str) -> tuple[int, ...]:
    """Hashes of an element's tag and of the words in its class, id and role."""
    words = [w for found in _NAMES.findall(attributes) for w in _NAME.findall("".join(found).lower())]
    return (_place(f"<{tag}"), *(_place(w) for w in dict.fromkeys(words)))


def page_blocks(page: str | None) -> list[Block]:
    """Blocks with text in page order, white space as single spaces; none for a null page."""
    blocks: list[Block] = []
    # Tags of the open elements, with the places of all of them up to there.
    opened: list[tuple[str, tuple[int, ...]]] = [("", ())]
    texts: list[str] = []
    linked = in_link = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            size, share = min(len(text), 1 << 10).bit_length(), min(4 * linked // len(text), 4)
            tag, around = opened[-1]
            blocks.append(Block(text, (*around, _place(f"in {tag}"), _place(f"size {size}"),
                                       _place(f"links {share}"))))
        texts.clear()
        linked = 0

    at = 0
    page = page or ""
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            text = html.unescape(page[at:found.start()])
            texts.append(text)
            linked += len(text) * in_link
        at = found.end()
        hidden, end, tag, attributes = found.groups()
        if hidden or not tag:
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = not end
            elif tag == "br":
                texts.append(" ")
            continue
        end_block()
        if end:
            for depth in range(len(opened) - 1, 0, -1):
                if opened[depth][0] == tag:
                    del opened[depth:]
                    break
            in_link = 0
        elif tag not in _VOID:
            ended = _ENDS.get(tag, {"p"})
            while opened[-1][0] in ended:
                opened.pop()
            around = opened[-1][1]
            new = tuple(p for p in _element(tag, attributes) if p not in around)
            opened.append((tag, around + new))
    texts.append(html.unescape(page[at:]))
    end_block()
    return blocks
