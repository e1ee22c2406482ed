"""Text blocks of web pages and the elements that they stand in."""

from __future__ import annotations

import re
from html import unescape

# A comment, an element whose content is not text to read, another declaration, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|iframe|textarea|select|object)\b[^>]*>"
    r".*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.I | re.S)
NAMING = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Elements that run on within a line of text, and such as have no content.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
# Open elements that end where one of these begins.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
HOLDS_PARAGRAPHS = frozenset({"body", "article", "main", "section", "div", "td", "th", "li",
                              "blockquote", "aside", "footer", "header", "nav", "form", "html"})


def _named(tag: str, rest: str) -> str:
    """The element's tag with its class, id and role, which tell template parts apart."""
    names = " ".join("".join(found[1:]) for found in NAMING.findall(rest)) if "=" in rest else ""
    return f"{tag}.{'.'.join(names.lower().replace('/', ' ').split())}" if names else tag


def blocks(html: str | None) -> list[tuple[str, str]]:
    """The page's blocks in order: the path of elements that each stands in, and its text.

    Siblings with the same name have the same path, which folds lists and paragraphs into one
    node of the tree. Character references are decoded and white space becomes single spaces;
    blocks without text are left out. Missing end tags are supplied as browsers do.
    """
    found: list[tuple[str, str]] = []
    stack: list[tuple[str, str]] = []
    words: list[str] = []

    def close() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text:
            found.append(("/".join(name for _, name in stack), text))
        words.clear()

    html, at = html or "", 0
    for markup in MARKUP.finditer(html):
        words.append(html[at:markup.start()])
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in INLINE:
            continue
        if tag in VOID:
            words.append(" ")
            if tag == "hr":
                close()
            continue
        close()
        if markup["end"]:
            if any(tag == open_tag for open_tag, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        ending = ENDS.get(tag, {"p"})
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in ending:
                del stack[depth:]
                break
            if stack[depth][0] in HOLDS_PARAGRAPHS and tag != "body":
                break
        if not markup["rest"].endswith("/"):
            stack.append((tag, _named(tag, markup["rest"])))
    words.append(html[at:])
    close()
    return found
