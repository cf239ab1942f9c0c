"""Web archives: write pages as WARC records and read selected ones back.

Writing yields an index first: file, offset, length, URL and digest of every
record. Reading takes any selection of index rows, sorts it by file and offset
and fetches neighbouring records in one byte range.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.workspace import Workspace

FILE_BYTES = 1 << 30  # a task starts a new archive beyond this size
READ_BYTES = 8 << 20  # most bytes fetched at once, unless one record is larger
GAP_BYTES = 64 << 10  # unselected bytes worth reading over to save a request

INDEX = ("page_id bigint, url string, payload_digest string, record_type string, "
         "file string, offset bigint, length bigint")
RECORDS = ("page_id bigint, url string, record_type string, payload_bytes bigint, "
           "payload_digest string, refers_to bigint, payload binary")


def _urn(page_id) -> str:
    return f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}>"


def _page_id(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One record with its HTTP response; a revisit leaves the payload out."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = not pd.isna(refers_to)
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        fields["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _urn(refers_to)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _parse(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """Header fields of the record, those of its HTTP response, and the payload."""
    def fields(head: bytes) -> dict[str, str]:
        lines = head.decode("utf-8", "surrogatepass").split("\r\n")[1:]
        return dict(line.split(": ", 1) for line in lines)

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def write_archives(pages: DataFrame, path: str, *, min_revisit_bytes: int = 0, date: str | None = None,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per row of `pages` into archives under `path`; return the index.

    The payload is the HTML in UTF-8; null is an empty payload. Of rows with
    equal payloads of at least `min_revisit_bytes`, the one with the smallest
    id holds the payload and the others revisit it. Rows that repeat an id
    and payload all hold it; so do rows with a null id. Control characters and spaces of a URL are
    percent-encoded in the record. Every record is a gzip member of its own.

    Each task writes new files and reports its records only when it ends, so a
    task that is run again leaves unreferenced files, never repeated records.
    `path` must be a folder that all executors share.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    digests = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", F.sha1("payload").alias("sha1"))
    work = Workspace(pages.sparkSession, "warc-index")
    digests = work.land(digests.where("page_id is not null"), "digests")
    groups = digests.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("_last"))
    revisits = (digests.join(groups.where("refers_to < _last"), "sha1")
                .where("page_id > refers_to").select("page_id", "sha1", "refers_to").distinct())
    # Ids may repeat with other payloads, so the digest is part of the key.
    marked = rows.withColumn("sha1", F.sha1("payload")).join(work.land(revisits, "revisits"), ["page_id", "sha1"], "left")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(path)
        store.create_dir(folder, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for row in batch.itertuples():
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{folder}/{name}", compression=None)
                digest = base64.b32encode(bytes.fromhex(row.sha1)).decode()
                packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                member = packer.compress(_record(row.page_id, row.url, row.payload, digest, row.refers_to, date)) + packer.flush()
                out.write(member)
                kind = "response" if pd.isna(row.refers_to) else "revisit"
                index.append((row.page_id, row.url, digest, kind, name, offset, len(member)))
                offset += len(member)
            yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")])
        if out is not None:
            out.close()

    return work.land(marked.select("page_id", "url", "payload", "sha1", "refers_to").mapInPandas(write, INDEX), "index")


def read_records(selected: DataFrame, path: str) -> DataFrame:
    """Read the records of the index rows `selected` from the archives under `path`.

    Returns page_id, url, record_type, payload_bytes, payload_digest, refers_to
    and payload. A revisit has the size and digest of the full payload and a
    null payload. A payload that doesn't match its digest fails the job. An
    empty selection gives no rows.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name, part in batch.groupby("file", sort=False):
                with store.open_input_file(f"{folder}/{name}") as archive:
                    for span in _spans(part.offset.tolist(), part.length.tolist()):
                        start, end = span[0][0], sum(span[-1])
                        data = archive.read_at(end - start, start)
                        yield pd.DataFrame([_row(data[o - start:o - start + n]) for o, n in span],
                                           columns=[c.split()[0] for c in RECORDS.split(", ")])

    # Neighbours in a file go to one task, and a large archive to several.
    block = F.floor(F.col("offset") / (8 * READ_BYTES))
    near = selected.select("file", "offset", "length").repartition("file", block).sortWithinPartitions("file", "offset")
    return near.mapInPandas(read, RECORDS)


def _spans(offsets: list[int], lengths: list[int]) -> Iterator[list[tuple[int, int]]]:
    """Group sorted records into byte ranges to fetch at once."""
    span: list[tuple[int, int]] = []
    for offset, length in zip(offsets, lengths):
        if span and (offset - sum(span[-1]) > GAP_BYTES or offset + length - span[0][0] > READ_BYTES):
            yield span
            span = []
        span.append((offset, length))
    if span:
        yield span


def _row(member: bytes) -> tuple:
    warc, http, payload = _parse(zlib.decompress(member, 31))
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = warc["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload in record {warc['WARC-Record-ID']}")
    return (_page_id(warc["WARC-Record-ID"]), warc.get("WARC-Target-URI"), warc["WARC-Type"],
            int(http["Content-Length"]), digest, _page_id(warc.get("WARC-Refers-To")), None if revisit else payload)
