"""WARC archives of web pages that can be read record by record.

Archives written as one gzip stream have to be inflated from the start to reach any record. The
normaliser here inflates such a file once, writes every record again as a gzip member of its own and
puts an index of offsets beside it. Records whose payload another record holds become revisits.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moderata.llm.shared import staged
from moderata.session import work_dir

ARCHIVE_BYTES = 64 << 20  # payload after which a task starts its next archive
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder, local or remote, and the path on it."""
    return fs.FileSystem.from_uri(folder)


def record(fields: dict[str, str], block: bytes) -> bytes:
    head = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, html: str | None, date: str) -> tuple[bytes, int, str]:
    """A response record, the size of its payload and the payload's SHA-256."""
    payload = (html or "").encode("utf-8", "replace")
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {"WARC-Type": "response", "WARC-Record-ID": _urn(page_id), "WARC-Date": date}
    if url:
        fields["WARC-Target-URI"] = url
    fields |= {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{digest}"}
    return record(fields, http.encode() + payload), len(payload), digest


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and block of every record in an inflated stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip()] = value.strip()
        yield fields, stream.read(int(fields.pop("Content-Length")))


def as_revisit(fields: dict[str, str], block: bytes, original: int) -> tuple[dict[str, str], bytes]:
    """The record without its payload, pointing at the page that has it. The HTTP header stays."""
    fields = fields | {"WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To": _urn(original)}
    return fields, block[:block.index(b"\r\n\r\n") + 4]


def normalise(source: BinaryIO, target: BinaryIO, index: BinaryIO, original: Callable[[int], int | None]) -> None:
    """Rewrites an archive that is one gzip stream as one member per record. ``original`` gives, for
    the number of a record, the page it repeats. ``index`` gets a line per record: offset and length."""
    at = 0
    with gzip.GzipFile(fileobj=source) as inflated:
        for n, (fields, block) in enumerate(records(inflated)):
            if (page := original(n)) is not None:
                fields, block = as_revisit(fields, block, page)
            member = gzip.compress(record(fields, block), 3, mtime=0)
            target.write(member)
            index.write(f"{at} {len(member)}\n".encode())
            at += len(member)


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Writes all pages to archives of one gzip stream each. Returns a row per record: ``archive``, its
    number ``n`` in it, ``page_id``, ``payload_bytes`` and ``digest``. Archives of failed tasks stay in the
    folder, but no row names them."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        disk, path = _open(folder)
        disk.create_dir(path)
        out, name, n, size = None, "", 0, 0
        for batch in batches:
            rows = []
            for page_id, url, html in zip(batch["page_id"].astype(object), batch["url"], batch["html"]):
                if out is None or size > ARCHIVE_BYTES:
                    if out:
                        out.close()
                        raw.close()
                    name, n, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    raw = disk.open_output_stream(f"{path}/{name}", compression=None)
                    out = gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=1)
                page_id = None if pd.isna(page_id) else int(page_id)
                data, length, digest = page_record(page_id, url, html, date)
                out.write(data)
                rows.append((name, n, page_id, length, digest))
                n, size = n + 1, size + len(data)
            yield pd.DataFrame(rows, columns=["archive", "n", "page_id", "payload_bytes", "digest"]).astype({"page_id": "Int64"})
        if out:
            out.close()
            raw.close()
    return pages.select("page_id", "url", "html").mapInPandas(
        write, "archive string, n long, page_id long, payload_bytes long, digest string")


def normalise_archives(written: DataFrame, source: str, target: str, least_bytes: int = 100) -> DataFrame:
    """Normalises the archives that ``written`` names. Of records with equal payloads of at least
    ``least_bytes``, the one with the smallest page_id stays a response and the others revisit it.
    Returns one row per archive."""
    firsts = (written.where(F.col("payload_bytes") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).where("pages > 1"))
    repeats = written.join(firsts, "digest", "left").select("archive", "n", F.when(
        (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("original"))

    def rewrite(g: pd.DataFrame) -> pd.DataFrame:
        (disk, old), (_, new) = _open(source), _open(target)
        disk.create_dir(new)
        original = {int(n): int(page) for n, page in zip(g["n"], g["original"]) if not pd.isna(page)}
        name, result = g["archive"].iloc[0], f"{uuid.uuid4().hex}.warc.gz"
        with (disk.open_input_stream(f"{old}/{name}", compression=None) as stream,
              disk.open_output_stream(f"{new}/{result}", compression=None) as out,
              disk.open_output_stream(f"{new}/{result}.index", compression=None) as index):
            normalise(stream, out, index, original.get)
        return pd.DataFrame({"archive": [result]})
    # An archive's rows are few: it holds a bounded number of bytes. A fixed number of partitions is not merged
    # afterwards, so small tables of records do not bring all archives into one task.
    archives = written.select("archive").distinct().count()
    return repeats.repartition(max(1, archives), "archive").groupBy("archive").applyInPandas(rewrite, "archive string")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of normalised archives, each read by its offset: ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. A response's digest is that of
    the payload read; a mismatch with its header is an error."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        disk, path = _open(folder)
        for name in (x for b in batches for x in b["archive"]):
            with disk.open_input_stream(f"{path}/{name}.index", compression=None) as f:
                places = [tuple(map(int, line.split())) for line in f.read().splitlines()]
            rows = []
            with disk.open_input_file(f"{path}/{name}") as f:
                for offset, length in places:
                    f.seek(offset)
                    rows.append(read_record(zlib.decompress(f.read(length), 31)))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]).astype(
                {"page_id": "Int64", "refers_to": "Int64"})
    return archives.select("archive").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def read_record(data: bytes) -> tuple[int | None, int, str, str, int | None]:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(http.rsplit(b" ", 1)[1])
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload differs from its digest")
    return _page_id(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], _page_id(fields.get("WARC-Refers-To"))


def archive_pages(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> tuple[DataFrame, str]:
    """Archives all pages (``page_id``, ``url``, ``html``) under the shared folder. Returns the table of
    normalised archives and their folder.

    A null html is an empty payload. A page without a page_id never is the original of others, and
    rows that repeat an original's page_id stay responses.
    """
    source, target = work_dir(pages.sparkSession, "archives"), work_dir(pages.sparkSession, "warc")
    written = staged(write_archives(pages, source, date), "archived")
    archives = staged(normalise_archives(written, source, target), "normalised")
    return archives.repartition(max(1, archives.count())), target
