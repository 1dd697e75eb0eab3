"""Metadata and plain-text records derived from archived web responses.

Each response yields two linked records, as web archives ship them beside the
originals: a ``metadata`` record with the page's headers, title, description and
links as JSON, and a ``conversion`` record with its text. Both name the response
in ``WARC-Refers-To`` and carry their own identifiers, digests and date, and the
headers of the response.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import html
import json
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
BREAKS = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|"
                    r"pre|section|table|title|td|th|tr|ul)\b[^>]*>", re.I)
TAG = re.compile(r"</?[A-Za-z!?][^>]*>")
TITLE = re.compile(r"<title\b[^>]*>(.*?)(</title\s*>|\Z)", re.S | re.I)
LINK = re.compile(r"<(a|link|img)\b([^>]*)>", re.I)
META = re.compile(r"<meta\b([^>]*)>", re.I)
ATTRIBUTE = re.compile(r"([A-Za-z:-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")

RECORDS = "page_id long, record_type string, record_id string, refers_to string, headers map<string,string>, content string"


def attributes(tag: str) -> dict[str, str]:
    return {name.lower(): html.unescape(a or b or c) for name, a, b, c in ATTRIBUTE.findall(tag)}


def visible_parts(page: str) -> tuple[str, str]:
    """A page without hidden elements, up to its last tag and after it.

    No tag ends in the second part. Searching it for tags would read it again
    from each ``<``.
    """
    visible = HIDDEN.sub(" ", page)
    end = visible.rfind(">") + 1
    return visible[:end], visible[end:]


def plain_text(page: str) -> str:
    """Visible text of a page, one line per block, white space collapsed."""
    tagged, rest = visible_parts(page)
    bare = html.unescape(TAG.sub("", BREAKS.sub("\n", tagged)) + rest)
    return "\n".join(line for line in (" ".join(raw.split()) for raw in bare.split("\n")) if line)


def page_metadata(page: str) -> dict:
    """Title, named meta tags and links of a page in document order."""
    visible, _ = visible_parts(page)
    title = TITLE.search(visible)
    metas = [attributes(tag) for tag in META.findall(visible)]
    links = [(tag.lower(), attributes(rest)) for tag, rest in LINK.findall(visible)]
    return {"title": " ".join(html.unescape(title[1]).split()) if title and title[2] else None,
            "metas": [meta for meta in metas if meta],
            "links": [{"path": tag, "url": found.get("href") or found.get("src")} for tag, found in links
                      if found.get("href") or found.get("src")]}


def digest(content: str) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content.encode("utf-8", "surrogatepass")).digest()).decode()


def record_name(*parts: object) -> str:
    """A record identifier that is the same whenever it is derived again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, chr(31).join(map(str, parts)))}>"


def derive_records(responses: DataFrame, made_at: datetime.datetime | None = None) -> DataFrame:
    """Two rows per response of (page_id, url, html): its metadata and its conversion record.

    Columns: page_id, record_type, record_id, refers_to, headers and content. A
    column ``source_headers`` (map) of the responses is copied into the metadata
    and, as ``Source-...``, into the headers of both records. Their date is
    the response's ``WARC-Date`` among these, otherwise ``made_at`` in UTC, by
    default the time of the call. ``record_id``, if present, is what the records refer to, otherwise an
    identifier made from the row. Null and empty pages give records with empty
    content, so that every response stays accounted for. Repeated rows give
    repeated records.
    """
    date = (made_at or datetime.datetime.now(datetime.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def derived(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for page_id, url, page, source_id, source_headers in batch.itertuples(index=False):
                page, source_headers = page or "", dict(source_headers or {})
                source = source_id or record_name("response", page_id, url, digest(page))
                envelope = {"WARC-Target-URI": url or "", "WARC-Payload-Digest": digest(page), **source_headers}
                contents = {"metadata": json.dumps({"source": envelope, "page": page_metadata(page)}, ensure_ascii=False),
                            "conversion": plain_text(page)}
                carried = {f"Source-{name}": value for name, value in source_headers.items() if value is not None}
                for kind, content in contents.items():
                    headers = {**carried, "WARC-Type": kind, "WARC-Date": source_headers.get("WARC-Date") or date, "WARC-Record-ID": record_name(kind, source), "WARC-Refers-To": source,
                               "WARC-Target-URI": url or "", "WARC-Block-Digest": digest(content),
                               "Content-Type": "application/json" if kind == "metadata" else "text/plain",
                               "Content-Length": str(len(content.encode("utf-8", "surrogatepass")))}
                    rows.append((page_id, kind, headers["WARC-Record-ID"], source, headers, content))
            yield pd.DataFrame(rows, columns=["page_id", "record_type", "record_id", "refers_to", "headers", "content"]).astype(
                {"page_id": "Int64"})

    optional = {"record_id": "string", "source_headers": "map<string,string>"}
    extra = [F.col(name) if name in responses.columns else F.lit(None).cast(kind).alias(name) for name, kind in optional.items()]
    return responses.select(F.col("page_id").cast("long"), "url", "html", *extra).mapInPandas(derived, RECORDS)


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records as compressed archive files, one per partition, into a new ``folder``.

    Line ends inside a header's value become blanks. Without records the files are empty.
    """
    lines = F.transform(F.map_entries("headers"), lambda header: F.concat(
        header["key"], F.lit(": "), F.regexp_replace(header["value"], r"[\r\n]+", " ")))
    record = F.concat_ws("\r\n", F.lit("WARC/1.0"), lines, F.lit(""), F.col("content"))
    records.select(record.alias("value")).write.text(folder, compression="gzip", lineSep="\r\n\r\n")
