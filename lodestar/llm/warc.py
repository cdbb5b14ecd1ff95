"""Derivative WARC records: metadata and plain text of archived responses.

Each response record gives a ``metadata`` and a ``conversion`` record.  Both
name the response in WARC-Refers-To and keep its target, date and digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.html_text import all_text

_LINE = re.compile(r"\r?\n")
_BLANK = re.compile(r"\r?\n\r?\n")


def _headers(text: str) -> tuple[str, list[tuple[str, str]]]:
    """First line and (name, value) of every field in order; a line that starts with white space continues the one before."""
    first, *lines = _LINE.split(text)
    fields: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and fields:
            name, value = fields[-1]
            fields[-1] = name, f"{value} {line.strip()}"
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip().lower(), value.strip()))
    return first, fields


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def build(kind: str, headers: dict[str, str | None], content_type: str, block: str) -> tuple[str, str]:
    """(record id, record) with a stable id; headers without a value are left out."""
    data = block.encode("utf-8", "surrogatepass")
    checksum = digest(data)
    source = headers.get("WARC-Refers-To") or headers.get("WARC-Target-URI") or ""
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source} {checksum}')}>"
    lines = {"WARC-Type": kind, "WARC-Record-ID": name, **headers, "WARC-Block-Digest": checksum,
             "Content-Type": content_type, "Content-Length": str(len(data))}
    head = "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None)
    return name, f"WARC/1.1\r\n{head}\r\n{block}"


def derive(record: str | None) -> list[tuple[str, str | None, str, str]]:
    """(kind, refers to, record id, record) for one response; nothing for other or broken records."""
    head, _, rest = _split(record or "")
    version, named = _headers(head)
    warc = dict(named)
    if not version.startswith("WARC/") or warc.get("warc-type") != "response":
        return []
    http, _, body = _split(rest)
    status, fields = _headers(http)
    shared = {"WARC-Refers-To": warc.get("warc-record-id"), "WARC-Target-URI": warc.get("warc-target-uri"),
              "WARC-Date": warc.get("warc-date")}
    source = [f"http-status: {status}", *(f"http-{k}: {v}" for k, v in fields),
              f"source-payload-digest: {warc.get('warc-payload-digest') or digest(body.encode('utf-8', 'surrogatepass'))}"]
    if "warc-block-digest" in warc:
        source.append(f"source-block-digest: {warc['warc-block-digest']}")
    text = all_text(body) if "html" in dict(fields).get("content-type", "html") else body
    made = (("metadata", "application/warc-fields", "".join(f"{x}\r\n" for x in source)),
            ("conversion", "text/plain; charset=utf-8", text))
    return [(kind, shared["WARC-Refers-To"], *build(kind, shared, of, block)) for kind, of, block in made]


def _split(text: str) -> tuple[str, str, str]:
    blank = _BLANK.search(text)
    return (text[:blank.start()], blank[0], text[blank.end():]) if blank else (text, "", "")


def _derive_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([(key, *made) for key, record in zip(batch["key"], batch["record"])
                            for made in derive(record)],
                           columns=["key", "kind", "refers_to", "record_id", "record"])


def derivatives(responses: DataFrame, key: str = "page_id") -> DataFrame:
    """Two linked records for every response record.

    ``responses`` has an integer ``key`` column and ``record``, a whole WARC
    record as text.  Returns the key, ``kind`` (metadata or conversion),
    ``refers_to``, ``record_id`` and ``record``.  Null and broken records, and
    records that are not responses, give no row.  An empty body gives an empty
    conversion.  Repeated responses give repeated rows with the same ids.
    """
    return responses.select(F.col(key).cast("long").alias("key"), "record").mapInPandas(
        _derive_all, "key long, kind string, refers_to string, record_id string, record string"
    ).withColumnRenamed("key", key)


def write_warc(records: DataFrame, path: str) -> None:
    """Write ``record`` as gzipped WARC files, one a task, into the new folder ``path``."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
