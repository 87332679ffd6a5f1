"""Derived WARC records: for each response, a metadata and a plain-text conversion record.

Both refer to their response by its record id and carry over its address, date,
HTTP headers and payload digest in their own headers, so a reader of the
derivatives can always go back to, and verify, the source.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from html import unescape
from urllib.parse import quote, urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.texts import slices

VERSION = "WARC/1.1"

# The title is the only text of a head that is not hidden anyway, so it does not matter where the head ends.
# A title without end tag reaches up to the next tag that can only follow it.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<title\b[^<>]*>[^<]*+(?:<(?!/?(?:title|head|body|html|meta|link|base|script|style)\b)[^<]*+)*+",
    re.I | re.S,
)
_BREAK = re.compile(
    r"</?(?:p|div|br|li|ul|ol|tr|table|h[1-6]|article|section|header|footer|nav|blockquote|pre|hr|dd|dt)\b[^<>]*>",
    re.I,
)
_TAG = re.compile(r"</?[a-z!?][^<>]*>", re.I)
_TITLE = re.compile(r"<title\b[^<>]*>([^<]*)", re.I)
_LANGUAGE = re.compile(r"""<html\b[^<>]*?\blang\s*=\s*["']?([A-Za-z-]+)""", re.I)
_LINK = re.compile(r"""<a\b[^<>]*?\bhref\s*=\s*(?:"([^"<>]*)"|'([^'<>]*)'|([^\s"'<>]+))""", re.I)
_CONTROL = re.compile(r"[\x00-\x1f\x7f\x85\u2028\u2029]")
_CHARSET = re.compile(r"""^content-type:[^\r\n]*?charset=["']?([\w-]+)""", re.I | re.M)

_SCHEMA = (
    "doc_id long, record_id string, refers_to string, record_type string, target_uri string, warc_date string, "
    "content_type string, source_headers string, source_digest string, block_digest string, header string, block string"
)
_NAMES = [part.split()[0] for part in _SCHEMA.split(", ")]


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def header_value(value: str) -> str:
    """A value that stays on one header line: control characters and line breaks are percent-encoded."""
    return _CONTROL.sub(lambda found: quote(found[0]), value)


def source_headers(value: str) -> str:
    """HTTP headers of a response as one header value; ``unquote`` gives them back exactly."""
    return header_value(value.replace("%", "%25"))


def plain_text(html: str) -> str:
    """Visible text of a page, a line for each block; scripts, styles, comments and the title are left out."""
    text = unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub("", html))))
    return "\n".join(line for line in (" ".join(part.split()) for part in text.split("\n")) if line)


def _decoded(payload: bytes, headers: str) -> str:
    found = _CHARSET.search(headers)
    try:
        return payload.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def _fields(html: str, uri: str, source_digest: str) -> str:
    """The metadata block: title, language, source digest and outgoing links, each once."""

    def one_line(value: str) -> str:
        return " ".join(unescape(value).split())

    links = dict.fromkeys(one_line(next(filter(None, m.groups()), "")) for m in _LINK.finditer(html))
    lines = [f"sourcePayloadDigest: {source_digest}"]
    lines += [f"title: {one_line(m[1])}" for m in [_TITLE.search(html)] if m]
    lines += [f"language: {m[1]}" for m in [_LANGUAGE.search(html)] if m]
    for link in links:
        try:
            lines.append(f"outlink: {urljoin(uri, link)} L a/@href")
        except ValueError:  # not a valid address; kept as written
            lines.append(f"outlink: {link} L a/@href")
    return "".join(line + "\r\n" for line in lines)


def _record(key: int | None, source: dict, kind: str, content_type: str, block: str, source_digest: str) -> tuple:
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source['record_id']} {kind}')}>"
    body = block.encode()
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": record_id,
        "WARC-Refers-To": source["record_id"],
        "WARC-Target-URI": source["target_uri"],
        "WARC-Date": source["warc_date"],
        "WARC-Block-Digest": digest(body),
        "Source-Payload-Digest": source_digest,
        "Source-HTTP-Headers": source["http_headers"] and source_headers(source["http_headers"]),
        "Content-Type": content_type,
        "Content-Length": str(len(body)),
    }
    lines = [VERSION, *(f"{k}: {header_value(v)}" for k, v in head.items() if v is not None)]
    header = "\r\n".join([*lines, "", ""])
    same = source["target_uri"], source["warc_date"], content_type, source["http_headers"], source_digest
    return key, record_id, source["record_id"], kind, *same, digest(body), header, block


def serialised(header: str, block: str) -> bytes:
    """A record as it stands in a WARC file."""
    return header.encode() + block.encode() + b"\r\n\r\n"


def derive(source: dict) -> list[tuple]:
    """The metadata and the conversion record of one response."""
    payload, headers, uri = source["payload"] or b"", source["http_headers"] or "", header_value(source["target_uri"] or "")
    html, source_digest = _decoded(payload, headers), source["payload_digest"] or digest(payload)
    about = _fields(html, uri, source_digest)
    return [
        _record(source["doc_id"], source, "metadata", "application/warc-fields", about, source_digest),
        _record(source["doc_id"], source, "conversion", "text/plain; charset=UTF-8", plain_text(html), source_digest),
    ]


def derived_records(responses: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Two rows for each response: its metadata and its plain text, as ``header`` and ``block``.

    ``responses`` has a key, ``record_id``, ``target_uri``, ``warc_date``,
    ``http_headers``, ``payload`` (bytes) and ``payload_digest``.  A NULL payload
    counts as an empty one, a NULL digest is computed, and a header that is NULL
    is left out of the record.  Line breaks in addresses and other header values
    are percent-encoded.  Derived record ids follow from the source's, so
    repeated rows and repeated runs give the same ids.  An empty table gives no
    rows, a payload of any length is used whole, and other columns are ignored.
    """
    names = ["record_id", "target_uri", "warc_date", "http_headers", "payload", "payload_digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, payloads in slices(batch.column(names.index("payload") + 1)):
                rows = [r for source in batch.slice(at, len(payloads)).to_pylist() for r in derive(source)]
                columns = list(zip(*rows))
                types = [pa.int64(), *[pa.string()] * (len(_NAMES) - 1)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], _NAMES)

    rows = responses.select(F.col(id_col).cast("long").alias("doc_id"), *names)
    return rows.mapInArrow(run, _SCHEMA).withColumnRenamed("doc_id", id_col)
