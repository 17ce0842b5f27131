"""Web archives: crawl output in single gzip streams, rewritten with one gzip member per record.

A crawler that compresses a whole file as one stream leaves archives that can't
be read from the middle.  :func:`write_stream_archives` writes such files, and
:func:`normalise_archives` repairs them: each file is inflated once from front
to back, every record becomes a gzip member of its own, and a sidecar file
lists where each starts.  Records whose payload another record has too become
``revisit`` records that refer to it.  :func:`read_archives` then reads each
record by its offset.

Archives hold about ``ARCHIVE_BYTES`` of records each, so a task handles a
bounded file however large the crawl.  They lie in the shared folder, under
names that no second attempt of a task reuses; only files of attempts that
succeeded are listed.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.tables import small_side, written
from tallyloom.session import new_work_dir

ARCHIVE_BYTES = 64 << 20
# From here on, tasks take several archives each.
_MOST_TASKS = 10_000
_END = b"\r\n\r\n"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it."""
    if uri.startswith("file:/") and not uri.startswith("file:///"):
        uri = "file:///" + uri.removeprefix("file:/")
    if uri.startswith(("s3a://", "s3n://")):
        uri = "s3" + uri[3:]
    return fs.FileSystem.from_uri(uri)


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of ``payload`` in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _headers(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items())]).encode() + _END


def _response(page_id: int, url: str, date: str, payload: bytes) -> bytes:
    """A response record with ``payload`` as the body of an HTTP response."""
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    return _headers("WARC/1.1", fields) + http + payload + _END


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes] | None:
    """The next record's header fields and block; None at the end."""
    if not stream.readline():
        return None
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    block = stream.read(int(fields["Content-Length"]))
    stream.read(len(_END))
    return fields, block


def _revisit(fields: dict[str, str], block: bytes, refers_to: int) -> bytes:
    """A record like the one given, with the payload left out and the page that holds it named."""
    http = block[: block.index(_END) + len(_END)]
    fields = fields | {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": f"<urn:page:{refers_to}>",
        "Content-Length": str(len(http)),
    }
    return _headers("WARC/1.1", fields) + http + _END


def write_stream_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a response record per row of ``(page_id, url, html)``; each archive is one gzip stream.

    Returns ``(archive, position, page_id, digest)`` per record.  Null html is
    an empty payload, and a null url an empty one.  Line ends in a url, which
    would end the header, are percent-encoded.  Rows that repeat a ``page_id``
    are records of their own.  All records carry the time of the call as date.
    """
    date = f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, root = _open(folder)
        place.create_dir(root)
        rows, archive, out, size = [], "", None, 0
        for batch in batches:
            for page_id, url, html in zip(batch["page_id"], batch["url"], batch["html"]):
                if out is None:
                    archive, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = gzip.GzipFile(fileobj=place.open_output_stream(f"{root}/{archive}", compression=None), mode="wb", compresslevel=1)
                payload = (html or "").encode()
                record = _response(page_id, (url or "").replace("\r", "%0D").replace("\n", "%0A"), date, payload)
                out.write(record)
                rows.append((archive, len(rows), page_id, payload_digest(payload)))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    _close(out)
                    out = None
        if out is not None:
            _close(out)
        yield pd.DataFrame(rows, columns=["archive", "position", "page_id", "digest"])

    schema = "archive string, position long, page_id long, digest string"
    return written(pages.select("page_id", "url", "html").mapInPandas(write, schema), "crawl-records")


def _close(out: gzip.GzipFile) -> None:
    """Finish the gzip stream and the file under it."""
    under = out.fileobj
    out.close()
    under.close()


def _stays(records: DataFrame) -> DataFrame:
    """``(archive, position, refers_to)`` for every record; null for those that keep their payload.

    Of equal payloads the record with the largest ``page_id`` keeps it.
    """
    place = F.struct("page_id", "archive", "position")
    groups = records.groupBy("digest").agg(F.max(place).alias("stays"), F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = small_side(written(groups.select("digest", "stays"), "repeated-payloads"))
    refers_to = F.when(F.col("stays") != place, F.col("stays.page_id"))
    return records.join(repeated, "digest", "left").select("archive", "position", refers_to.alias("refers_to"))


def _spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt over tasks by ``archive``: they are few and tiny, but each archive behind them is much work."""
    archives = rows.select("archive").distinct().count()
    return rows.repartition(max(min(archives, _MOST_TASKS), 1), "archive")


def normalise_archives(records: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite the archives of ``records`` from ``source`` to ``target``, a gzip member per record.

    Returns ``(archive)``, one row per file in ``target``.  Beside each lies
    ``<archive>.index``, a JSON line per record with its offset and length.
    """

    def rewrite(key: tuple[str], own: pd.DataFrame) -> pd.DataFrame:
        place, path = _open(f"{source}/{key[0]}")
        _, root = _open(target)
        place.create_dir(root)
        archive = f"{uuid.uuid4().hex}.warc.gz"
        refers = own.sort_values("position")["refers_to"]
        offset = 0
        with (
            place.open_input_stream(path, compression=None) as raw,
            place.open_output_stream(f"{root}/{archive}", compression=None) as out,
            place.open_output_stream(f"{root}/{archive}.index", compression=None) as index,
        ):
            stream = gzip.GzipFile(fileobj=raw)
            for refers_to in refers:
                fields, block = _read_record(stream)
                if pd.isna(refers_to):
                    record = _headers("WARC/1.1", fields) + block + _END
                else:
                    record = _revisit(fields, block, int(refers_to))
                member = gzip.compress(record, compresslevel=6, mtime=0)
                out.write(member)
                index.write(json.dumps({"id": fields["WARC-Record-ID"], "offset": offset, "length": len(member)}).encode() + b"\n")
                offset += len(member)
        return pd.DataFrame({"archive": [archive]})

    archives = _spread(written(_stays(records), "record-types")).groupBy("archive").applyInPandas(rewrite, "archive string")
    return written(archives, "normalised-archives")


def _page_id(urn: str) -> int:
    return int(urn.strip("<>").rpartition(":")[2])


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per record, each read at its offset.

    The payload of a response is measured and hashed; one that differs from what
    its headers say is an error.  A revisit has no payload, so its headers tell.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for archive in (a for batch in batches for a in batch["archive"]):
            place, path = _open(f"{folder}/{archive}")
            with place.open_input_stream(f"{path}.index", compression=None) as index:
                members = [json.loads(line) for line in index.read().splitlines()]
            rows = []
            with place.open_input_file(path) as file:
                for m in members:
                    file.seek(m["offset"])
                    record = gzip.decompress(file.read(m["length"]))
                    head, _, block = record.partition(_END)
                    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                    http, _, payload = block.removesuffix(_END).partition(_END)
                    size = int(http.decode().rpartition("Content-Length: ")[2])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if fields["WARC-Type"] == "response" and (size, digest) != (len(payload), payload_digest(payload)):
                        raise ValueError(f"damaged payload: {fields['WARC-Record-ID']} in {path}")
                    refers_to = _page_id(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None
                    rows.append((_page_id(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], refers_to))
            names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return _spread(archives).mapInPandas(read, schema)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, repair the archives, and return what they hold, as :func:`read_archives` does."""
    folder = new_work_dir(pages.sparkSession, "archives")
    records = write_stream_archives(pages, f"{folder}/streams")
    archives = normalise_archives(records, f"{folder}/streams", f"{folder}/members")
    return read_archives(archives, f"{folder}/members")
