"""Derive metadata and plain-text conversion records from WARC responses."""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

_OPENS = re.compile(r"<(?:(!--)|(script|style|noscript|template)\b)", re.I)
_CLOSES = {"!--": re.compile("-->")} | {n: re.compile(rf"</{n}\s*>", re.I) for n in ("script", "style", "noscript", "template")}
_BREAK = re.compile(r"<\s*(?:/\s*)?(?:p|br|div|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|title|blockquote|pre)\b[^>]*>", re.I)
_TAG = re.compile(r"<[^>]*>")
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile("</title", re.I)
_HTML, _LANGUAGE = re.compile(r"<html\b[^>]*>", re.I), re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
_GAPS = re.compile(r"[ \t\r\f\v]+")
_LINES = re.compile(r" ?\n[ \n]*")

RECORD = (
    "record_id string, record_type string, refers_to string, target_uri string, warc_date string, "
    "content_type string, block_digest string, content_length long, block string, record binary"
)


def visible(markup: str) -> str:
    """Markup without comments, scripts and styles. What is never closed stays, and is looked for only once."""
    kept, at, unclosed = [], 0, set()
    for opening in _OPENS.finditer(markup):
        kind = (opening[1] or opening[2]).lower()
        if opening.start() < at or kind in unclosed:
            continue
        closing = _CLOSES[kind].search(markup, opening.end())
        if closing is None:
            unclosed.add(kind)
            continue
        kept += [markup[at : opening.start()], " "]
        at = closing.end()
    return "".join(kept) + markup[at:]


def plain_text(markup: str | None) -> str:
    """A page's visible text: a line for each block, entities resolved, scripts and styles left out.

    Takes time in proportion to the page, also with tags that never end.
    """
    text = visible(markup or "")
    end = text.rfind(">") + 1  # no tag ends after this
    text = _TAG.sub("", _BREAK.sub("\n", text[:end])) + text[end:]
    return _LINES.sub("\n", _GAPS.sub(" ", html.unescape(text))).strip()


def title_and_language(markup: str) -> tuple[str, str]:
    """The text of the first title and the language that the first html tag names, empty if there is none."""
    tags = markup[: markup.rfind(">") + 1]
    title, page = _TITLE.search(tags), _HTML.search(tags)
    end = title and _TITLE_END.search(markup, title.end())
    language = page and _LANGUAGE.search(page[0])
    return " ".join(plain_text(markup[title.end() : end.start()]).split()) if end else "", language[1] if language else ""


def digest(block: bytes) -> str:
    """SHA-1 in base 32, as WARC files label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def make_record(kind: str, source: dict, content_type: str, block: str) -> dict:
    """One derived record, also as the bytes of a WARC file.

    Its id follows from the source's id and its own type, so that a second run
    names it alike.
    """
    body = block.encode()
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source["record_id"]} {kind}')}>",
        "WARC-Refers-To": source["record_id"],
        "WARC-Refers-To-Target-URI": source["target_uri"],
        "WARC-Target-URI": source["target_uri"],
        "WARC-Date": source["warc_date"],
        "WARC-Block-Digest": digest(body),
        "Content-Type": content_type,
        "Content-Length": str(len(body)),
    }
    head = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields.items() if v)
    return {
        "record_id": fields["WARC-Record-ID"], "record_type": kind, "refers_to": source["record_id"],
        "target_uri": source["target_uri"], "warc_date": source["warc_date"], "content_type": content_type,
        "block_digest": fields["WARC-Block-Digest"], "content_length": len(body), "block": block,
        "record": f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n",
    }


def derive(source: dict) -> list[dict]:
    """The metadata and the conversion record of one response."""
    payload = source["payload"] or ""
    title, language = title_and_language(payload)
    text = plain_text(payload)
    facts = {
        "source-headers": json.dumps(source["http_headers"] or "", ensure_ascii=False),
        "source-payload-digest": digest(payload.encode()),
        "title": title,
        "language": language,
        "text-digest": digest(text.encode()),
    }
    metadata = "".join(f"{k}: {v}\r\n" for k, v in facts.items() if v)
    return [make_record("metadata", source, "application/warc-fields", metadata), make_record("conversion", source, "text/plain", text)]


def derivative_records(responses: DataFrame) -> DataFrame:
    """Two records for each response: metadata about it and its plain text.

    ``responses`` has the strings ``record_id``, ``target_uri``, ``warc_date``,
    ``http_headers`` (as received) and ``payload``; other columns are ignored.
    Both records refer to the response by its id; the metadata keeps its headers
    and payload digest and has the digest of the text. A null field is left out
    of a record's header, and a null payload counts as empty. Repeated responses
    give repeated records; an empty table gives an empty result.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch.astype(object).where(batch.notna(), None).to_dict("records")
            yield pd.DataFrame([r for row in rows for r in derive(row)], columns=[c.split()[0] for c in RECORD.split(", ")])

    return responses.select("record_id", "target_uri", "warc_date", "http_headers", "payload").mapInPandas(run, RECORD)
