"""Text blocks of html pages: the leaf sequence that the block labeller reads.

A block is the text between two block-level tags, with inline markup dropped, character references
decoded and white space turned into single spaces. Each block carries the tags, classes and ids of the
elements around it. Scripts, styles, comments and the document's head are not text.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

#: Elements that run inside a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
HIDDEN = frozenset("head iframe noscript object script style svg template textarea title".split())
#: Hidden elements in which markup has no meaning: they run up to their own end tag.
RAW = frozenset("iframe noscript script style template textarea title".split())
#: Elements that an opening tag of the same group ends.
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
          "th": {"td", "th", "p"}, "option": {"option"}}
#: Elements that an implied end tag does not leave.
BARRIERS = frozenset("article aside body div dl footer form header main nav ol section table ul".split())

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(>?)|[^<]++|<", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PARTS = re.compile(r"[a-z]+")


@dataclass
class Block:
    """Text of a block, the names around it from the outside in, and its characters within links."""

    text: str
    path: tuple[str, ...]
    linked: int


def page_blocks(page: str) -> list[Block]:
    """All blocks of a page in order; a tag that never ends hides the rest, as in browsers."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    linked = hidden = links = at = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            blocks.append(Block(text, tuple(n for _, names in stack for n in names), linked))
        pieces.clear()
        linked = 0

    def pop(to: int) -> None:
        nonlocal hidden, links
        for tag, _ in stack[to:]:
            hidden -= tag in HIDDEN
            links -= tag == "a"
        del stack[to:]

    while token := _TOKEN.match(page, at):
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            text = token[0]
            if not text.startswith(("<!", "<?")) and not hidden:
                pieces.append(text)
                linked += len(text) if links else 0
            continue
        if not token[4]:
            break
        if tag not in INLINE:
            end_block()
        if token[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    pop(k)
                    break
                if tag in INLINE and stack[k][0] not in INLINE:
                    break
            continue
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in BARRIERS:
                break
            if stack[k][0] in CLOSES.get(tag, ()):
                pop(k)
                break
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not token[3].endswith("/"):
            names = [part for m in _NAMES.finditer(token[3]) for part in _PARTS.findall((m[1] or m[2] or m[3] or "").lower())] if token[3] else []
            stack.append((tag, (f"<{tag}>", *names)))
            hidden += tag in HIDDEN
            links += tag == "a"
    end_block()
    return blocks
