"""Reading listing cards out of stored results-page HTML with native regex.

A page holds cards as ``<a href=...>`` anchors; the browser's rendered text is
approximated by turning block tags into line breaks, removing all other tags
and decoding entities. Script, style and comment content is dropped first, so
anchor-like text inside them never becomes a card.
"""

from __future__ import annotations

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from immoflow import config
from immoflow.functions.text import lines

NOISE = r"(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>|<!--.*?-->"
# The attributes of a tag; a quoted value may hold ">".
QUOTED = r"""\s*+(?:"[^"]*+"|'[^']*+')?+"""
ATTRIBUTES = rf"(?:[^>=]++|={QUOTED})*+"
BEFORE_HREF = rf"(?:[^>=\s]++|\s(?!href\s*=)|={QUOTED})*+"
ANCHOR = rf"(?is)<a\b{ATTRIBUTES}>.*?</a\s*>"
HREF_ATTR = rf"""(?is)^<a\b{BEFORE_HREF}\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""
ANCHOR_SHELL = rf"(?is)^<a\b{ATTRIBUTES}>|</a\s*>$"
LINE_TAGS = rf"(?i)</?(?:p|div|li|span|br)\b{ATTRIBUTES}>"
ANY_TAG = f"<{ATTRIBUTES}>"
# A card's markup as tags and the texts between them.
MARKUP_PIECE = rf"<{ATTRIBUTES}>|[^<]+"
TAG_NAME = r"^</?([A-Za-z][A-Za-z0-9]*)"
# An element that holds nothing but a text with a date.
DATE_ONLY = (rf"<([A-Za-z][A-Za-z0-9]*)\b{ATTRIBUTES}>"
             rf"([^<]*{config.RELATIVE_DATE_MARK}[^<]*)</\1\s*>")
# Tags that open no element.
CLOSED_TAG = r"(?is)^<(?:br|img|wbr|hr|input)\b|/>\z"
URL_SCHEME = r"^([A-Za-z][A-Za-z0-9+.-]*):"
URL_ORIGIN = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)"
URL_DIRECTORY = r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*(?:[^?#]*/)?)"
URL_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)"
DOT_SEGMENT = r"^[A-Za-z][A-Za-z0-9+.-]*://[^?#]*/\.{1,2}(?:[/?#]|\z)"


def strip_noise(html: Column) -> Column:
    """Remove script and style elements and comments. An empty tag stays in their
    place, as they part the texts around them."""
    return F.regexp_replace(html, NOISE, "<!>")


def anchors(clean_html: Column) -> Column:
    """All anchor elements of the page, in document order."""
    return F.regexp_extract_all(F.coalesce(clean_html, F.lit("")), F.lit(ANCHOR), 0)


def listing_anchor_pattern(href_part: str = ".htm") -> str:
    """Anchors whose first href attribute value contains ``href_part``."""
    part = re.escape(href_part)
    value = (rf'"[^"]*{part}[^"]*"|\'[^\']*{part}[^\']*\'|[^\s"\'>]*{part}[^\s"\'>]*')
    return rf"(?is)<a\b(?={BEFORE_HREF}\shref\s*=\s*(?:{value})){ATTRIBUTES}>.*?</a\s*>"


def listing_anchors(clean_html: Column, href_part: str = ".htm") -> Column:
    """The page's listing anchors in document order, in one regex pass."""
    return F.regexp_extract_all(
        F.coalesce(clean_html, F.lit("")), F.lit(listing_anchor_pattern(href_part)), 0
    )


ENTITY = r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z][A-Za-z0-9]*);"


# Every named entity that HTML defines, as a JSON object. Maps are searched from
# their beginning, so the characters that Western European text needs come first.
NAMED_ENTITIES = json.dumps({name[:-1]: text for name, text in sorted(html5.items(), key=lambda entity: entity[1])
                             if name.endswith(";")})


def _entity_map() -> Column:
    return F.from_json(F.lit(NAMED_ENTITIES), "map<string,string>")


def _code_point_text(digits: Column, radix: int) -> Column:
    return F.decode(F.unhex(F.lpad(F.conv(digits, radix, 16), 8, "0")), "UTF-32")


def _decoded(entity: Column) -> Column:
    body = F.regexp_extract(entity, r"^&#?[xX]?([0-9A-Za-z]+);$", 1)
    return (
        F.when(entity.rlike(r"^&#[xX]"), _code_point_text(body, 16))
        .when(entity.startswith("&#"), _code_point_text(body, 10))
        .otherwise(F.coalesce(F.try_element_at(_entity_map(), body), entity))
    )


def decode_entities(text: Column) -> Column:
    """Decode numeric and named entities.

    Entities are found once, in the original text, and each distinct one is
    replaced; ``&amp;`` is replaced last, so an escaped entity such as
    ``&amp;eacute;`` stays literal text. Pass a column reference: ``text`` is
    used several times.
    """
    found = F.array_remove(F.array_distinct(F.regexp_extract_all(text, F.lit(ENTITY), 0)), "&amp;")
    decoded = F.aggregate(found, text, lambda acc, e: F.replace(acc, e, _decoded(e)))
    return F.when(text.contains("&"), F.replace(decoded, F.lit("&amp;"), F.lit("&"))).otherwise(text)


def raw_href(anchor: Column) -> Column:
    """The anchor's first href attribute value as written, quotes removed."""
    values = [F.regexp_extract(anchor, HREF_ATTR, i) for i in (1, 2, 3)]
    return F.concat(*values)


def _without_dot_segments(url: Column) -> Column:
    """The URL with the ``.`` and ``..`` steps of its path taken."""
    steps = F.split(F.regexp_extract(url, URL_PATH, 1), "/", -1)
    # The first piece is the empty one before the root's slash; ".." never removes it.
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda path, step: (
        F.when(step == "..", F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(1))))
        .when(step == ".", path).otherwise(F.concat(path, F.array(step)))))
    folder = F.when(F.element_at(steps, -1).isin(".", ".."), F.lit("/")).otherwise(F.lit(""))
    path = F.concat(F.array_join(taken, "/"), folder)
    rest = F.regexp_extract(url, r"(?s)^[^?#]*(.*)", 1)
    return F.when(url.rlike(DOT_SEGMENT), F.concat(F.regexp_extract(url, URL_ORIGIN, 1), path, rest)) \
        .otherwise(url)


def resolve_url(href: Column, page_url: Column) -> Column:
    """Resolve ``href`` against the page URL the way a browser does: absolute,
    scheme-relative, root-relative, query, fragment and path-relative
    references, with dot segments taken."""
    scheme = F.regexp_extract(page_url, URL_SCHEME, 1)
    origin = F.regexp_extract(page_url, URL_ORIGIN, 1)
    directory = F.regexp_extract(page_url, URL_DIRECTORY, 1)
    directory = F.when(directory.endswith("/"), directory).otherwise(F.concat(directory, F.lit("/")))
    without_query = F.regexp_extract(page_url, r"^([^?#]*)", 1)
    without_fragment = F.regexp_extract(page_url, r"^([^#]*)", 1)
    return _without_dot_segments(
        F.when(href.rlike(URL_SCHEME), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(origin, href))
        .when(href.startswith("?"), F.concat(without_query, href))
        .when(href.startswith("#"), F.concat(without_fragment, href))
        .when(href == "", page_url)
        .otherwise(F.concat(directory, href))
    )


def anchor_inner(anchor: Column) -> Column:
    """The anchor's content without its own tags."""
    return F.regexp_replace(anchor, ANCHOR_SHELL, "")


def bare_markup(fragment: Column) -> Column:
    """The fragment with block tags as line breaks and every other tag removed
    (entities still encoded)."""
    return F.regexp_replace(F.regexp_replace(fragment, LINE_TAGS, "\n"), ANY_TAG, "")


def visible_text(bare: Column) -> Column:
    """Decoded text of :func:`bare_markup` output, lines stripped, blank lines
    dropped, joined by line breaks. Pass a column reference."""
    return F.array_join(lines(decode_entities(bare)), "\n")


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def markup_text(fragment: Column) -> Column:
    """Visible text of an HTML fragment: block tags become line breaks, other
    tags and attribute values disappear, entities are decoded, each line is
    stripped and blank lines are dropped."""
    return _once(bare_markup(fragment), visible_text)


def _described(piece: Column, at: Column) -> Column:
    """What a piece of markup does: opens or closes an element, or holds text."""
    is_tag = piece.startswith("<")
    text = decode_entities(piece)
    name = F.lower(F.regexp_extract(piece, TAG_NAME, 1))
    return F.struct(
        at.alias("at"), name.alias("name"),
        (is_tag & piece.startswith("</")).alias("closes"),
        (is_tag & ~piece.startswith("</") & (name != "") & ~piece.rlike(CLOSED_TAG)).alias("opens"),
        (~is_tag).alias("is_text"),
        (~is_tag & text.contains(config.RELATIVE_DATE_MARK)).alias("mentions"))


def _follow(state: Column, piece: Column) -> Column:
    """Keep the open elements, innermost first, and the range of the first one
    whose first text mentions a date."""
    open_, start, end = state["open"], state["start"], state["end"]
    inner, size = F.get(open_, F.lit(0)), F.size(open_)
    first_text = piece["is_text"] & (size > 0) & ~inner["has_text"]
    hit = first_text & piece["mentions"] & (start.isNull() | (inner["start"] < start))
    depth = F.array_position(F.transform(open_, lambda e: e["name"]), piece["name"]).cast("int")
    closes = piece["closes"] & (depth > 0)
    ended = closes & end.isNull() & F.exists(F.slice(open_, 1, depth), lambda e: e["start"] == start)

    def element(name: Column, at: Column, has_text: bool) -> Column:
        return F.array(F.struct(name.alias("name"), at.alias("start"), F.lit(has_text).alias("has_text")))

    return F.struct(
        F.when(piece["opens"], F.concat(element(piece["name"], piece["at"], False), open_))
        .when(closes, F.slice(open_, depth + 1, size))
        .when(first_text, F.concat(element(inner["name"], inner["start"], True), F.slice(open_, 2, size)))
        .otherwise(open_).alias("open"),
        F.when(hit, inner["start"]).otherwise(start).alias("start"),
        F.when(hit, F.lit(None)).when(ended, piece["at"]).otherwise(end).alias("end"))


def date_element(inner: Column) -> Column:
    """Content of the first element inside the card whose first text of its own
    mentions 'il y a' (case-sensitive); '' if none. Child elements before that
    text don't matter, and later texts of an element don't count."""
    nothing = F.struct(
        F.array().cast("array<struct<name:string,start:int,has_text:boolean>>").alias("open"),
        F.lit(None).cast("int").alias("start"), F.lit(None).cast("int").alias("end"))

    def find(pieces: Column) -> Column:
        found = F.aggregate(F.transform(pieces, _described), nothing, _follow)
        return _once(found, lambda f: F.when(f["start"].isNotNull(), F.array_join(F.slice(
            pieces, f["start"] + 2, F.coalesce(f["end"], F.size(pieces)) - f["start"] - 1), "")).otherwise(""))

    # Most cards mention one date, in an element of its own: nothing to follow there.
    mentions = F.regexp_count(inner, F.lit(config.RELATIVE_DATE_MARK))
    return _once(F.regexp_extract(inner, DATE_ONLY, 2), lambda only: F.when(
        (only != "") & (mentions == 1) & ~inner.contains("&#"), only,
    ).otherwise(_once(F.regexp_extract_all(inner, F.lit(MARKUP_PIECE), 0), find)))


def date_hint(element: Column) -> Column:
    """Text of the date element, or 'Date Unknown' when there is none."""
    return F.when(element != "", markup_text(element)).otherwise(F.lit(config.NO_DATE))
