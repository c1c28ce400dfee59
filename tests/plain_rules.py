"""Listing cards of a page read with Python's own HTML parser, for comparison
with the Spark job."""

from __future__ import annotations

from html.parser import HTMLParser
from urllib.parse import urljoin


def lines(text):
    return list(filter(None, map(str.strip, text.split("\n"))))


BLOCK = {"p", "div", "li", "span", "br"}
VOID = {"br", "img", "wbr", "hr", "input", "meta", "link"}


class _Cards(HTMLParser):
    """Listing anchors of a page: href, visible text and date hint."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.cards = []
        self.skip = 0
        self.card = None  # [href, text parts, hint or None]
        self.stack = []  # open elements inside the card: [tag, parts, saw_text]
        self.hint_el = None

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        if self.skip:
            return
        if tag == "a":
            self.card = [dict(attrs).get("href"), [], None]
            self.stack = []
            return
        if self.card is None:
            return
        if tag in BLOCK:
            self._text("\n", boundary=True)
        if tag not in VOID:
            self.stack.append([tag, [], False])

    def handle_startendtag(self, tag, attrs):
        if self.card is not None and not self.skip and tag in BLOCK:
            self._text("\n", boundary=True)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
            return
        if self.skip or self.card is None:
            return
        if tag == "a":
            href, parts, hint = self.card
            self.cards.append((href, "".join(parts), hint))
            self.card = None
            return
        if tag in BLOCK:
            self._text("\n", boundary=True)
        while self.stack:
            el = self.stack.pop()
            if el is self.hint_el:
                text = "\n".join(lines("".join(el[1])))
                self.card[2] = text
                self.hint_el = None
            if el[0] == tag:
                break

    def _text(self, data, boundary=False):
        self.card[1].append(data)
        for el in self.stack:
            el[1].append(data)

    def handle_data(self, data):
        if self.skip or self.card is None:
            return
        if self.stack and not self.stack[-1][2]:
            top = self.stack[-1]
            top[2] = True
            if "il y a" in data and self.card[2] is None and self.hint_el is None:
                self.hint_el = top
        self._text(data)


def page_cards(url, html):
    """[(card_pos, absolute href, card_text, date_hint)] for anchors whose
    href contains '.htm'."""
    p = _Cards()
    p.feed(html or "")
    p.close()
    out = []
    for href, text, hint in p.cards:
        if href is None or ".htm" not in href:
            continue
        out.append((len(out), urljoin(url, href.strip()), "\n".join(lines(text)),
                    hint if hint is not None else "Date Unknown"))
    return out
