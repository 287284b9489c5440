"""A plain-Python reading of feed documents, used to check the Spark
parser: one dict per entry with the fields the feed jobs read."""

from __future__ import annotations

import datetime as dt
import email.utils
import xml.etree.ElementTree as ET

RSS1 = "{http://purl.org/rss/1.0/}"
ATOM = "{http://www.w3.org/2005/Atom}"
CONTENT = "{http://purl.org/rss/1.0/modules/content/}encoded"
ROOTS = {"rss", "{http://www.w3.org/1999/02/22-rdf-syntax-ns#}RDF", ATOM + "feed"}


def _utc(d: dt.datetime | None) -> dt.datetime | None:
    if d is None:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=dt.timezone.utc)
    return d.astimezone(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _rfc822(text: str | None) -> dt.datetime | None:
    if not text:
        return None
    try:
        return _utc(email.utils.parsedate_to_datetime(text))
    except (TypeError, ValueError, IndexError):
        return None


def _iso(text: str | None) -> dt.datetime | None:
    if not text:
        return None
    try:
        return _utc(dt.datetime.fromisoformat(text.strip().replace("Z", "+00:00")))
    except ValueError:
        return None


def _text(el, tag):
    child = el.find(tag)
    if child is None:
        return None
    return child.text or ""


def parse(body: str) -> list[dict] | None:
    """Entries of a document, or None when it is rejected."""
    try:
        root = ET.fromstring(body)
    except ET.ParseError:
        return None
    if root.tag not in ROOTS:
        return None
    out = []
    if root.tag == ATOM + "feed":
        for e in root.findall(ATOM + "entry"):
            link = None
            for l in e.findall(ATOM + "link"):
                if l.get("rel") in (None, "alternate"):
                    link = l.get("href")
                    break
            out.append(
                dict(
                    title=_text(e, ATOM + "title"),
                    link=link,
                    published=_iso(_text(e, ATOM + "published")),
                    content=_text(e, ATOM + "content"),
                    summary=_text(e, ATOM + "summary"),
                )
            )
        return out
    ns = "" if root.tag == "rss" else RSS1
    items = root.findall("channel/item") if root.tag == "rss" else root.findall(RSS1 + "item")
    for i in items:
        link = _text(i, ns + "link")
        if link is None:
            guid = i.find(ns + "guid")
            if guid is not None and (guid.get("isPermaLink") or "").lower() != "false":
                link = guid.text
        out.append(
            dict(
                title=_text(i, ns + "title"),
                link=link,
                published=_rfc822(_text(i, ns + "pubDate")),
                content=_text(i, CONTENT),
                summary=_text(i, ns + "description"),
            )
        )
    return out
