"""Web archives in ZIP packages: written by Spark, read by range.

A package holds its WARC file and an index as stored (uncompressed) members,
so a record can be read from the middle of the package without unpacking
anything: the ZIP directory at the end says where the members lie, and the
index says where in the WARC file each record lies.  Records are compressed
one by one.

Of pages with the same content only one keeps it; the others become revisit
records that refer to it.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from string import punctuation
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.llm.common import corpus_table
from claimguard.session import scratch_path

# Shorter payloads are cheaper to store again than to refer to.
LEAST_SHARED_BYTES = 100
PACKAGE_BYTES = 16_000_000
# Neighbouring records are read together up to this size.
SPAN_BYTES = 4_000_000
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
CRAWL_DATE = "2026-01-01T00:00:00Z"

RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "payload binary"
)
ReadRange = Callable[[int, int], bytes]


# ---------------------------------------------------------------- writing


def _record(page, payload: bytes) -> bytes:
    """One WARC record.  Ids are ``urn:page:<page_id>:<row>``, with an empty page id for null."""
    urn = lambda number, row: f"<urn:page:{'' if pd.isna(number) else int(number)}:{int(row)}>"
    revisit = not pd.isna(page.first_place)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": urn(page.page_id, page.place),
        "WARC-Date": CRAWL_DATE,
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page.url is not None:
        fields["WARC-Target-URI"] = quote(page.url, safe=punctuation.replace("%", ""))
    if revisit:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = urn(page.first_page, page.first_place)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _package(records: list[bytes]) -> bytes:
    """A ZIP package without its last byte, which is a line feed declared as comment."""
    index, at = [], 0
    for r in records:
        index.append(json.dumps({"offset": at, "length": len(r), "filename": "data.warc.gz"}))
        at += len(r)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(DATA, b"".join(records))
        z.writestr(INDEX, "\n".join(index))
        z.comment = b"\n"
    return out.getvalue()[:-1]


def _packages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    records, size = [], 0
    for batch in batches:
        for page in batch.itertuples(index=False):
            records.append(_record(page, (page.html or "").encode()))
            size += len(records[-1])
            if size >= PACKAGE_BYTES:
                yield pd.DataFrame({"package": [_package(records)]})
                records, size = [], 0
    if records:
        yield pd.DataFrame({"package": [_package(records)]})


def write_packages(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (``page_id, url, html``) to packages in a new folder.

    Of equal payloads the row with the smallest ``page_id`` (null last) is the
    response.  A null html is an empty payload.  ``pages`` must give the same
    rows in the same partitions each time it is read, as a stored table does.

    Spark's text writer saves each package as a file of its own, so a task
    that fails or runs twice leaves no partial file.  It ends every file with
    a line feed, which the package declares as its comment.
    """
    placed = pages.select("page_id", "url", "html", F.monotonically_increasing_id().alias("place"))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = placed.select("page_id", "place", F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest"))
    shared = digests.filter(F.col("bytes") >= LEAST_SHARED_BYTES)
    order = F.struct(F.col("page_id").isNull(), "page_id", "place")
    firsts = (
        shared.groupBy("digest")
        .agg(F.min(order).alias("first"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .select("digest", F.col("first.page_id").alias("first_page"), F.col("first.place").alias("first_place"))
    )
    revisits = (
        shared.select("place", "digest")
        .join(firsts, "digest")
        .filter(F.col("place") != F.col("first_place"))
        .select("place", "first_page", "first_place")
    )
    packages = placed.join(revisits, "place", "left").mapInPandas(_packages, "package binary")
    packages.select(F.col("package").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


# ---------------------------------------------------------------- reading


def stored_members(read: ReadRange, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of every stored member of a ZIP file, from its directory.

    ``read(offset, length)`` reads a range.  Compressed members are left out:
    they cannot be read by range.
    """
    tail_at = max(0, size - 65_557 - 20)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file")
    entries, length, at = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        record = read(int.from_bytes(tail[end - 12 : end - 4], "little"), 56)
        entries, length, at = struct.unpack("<QQQ", record[32:56])
    directory, here, members = read(at, length), 0, {}
    for _ in range(entries):
        method, packed, full, n_name, n_extra, n_comment, header = struct.unpack(
            "<10xH8xIIHHH8xI", directory[here : here + 46]
        )
        name = directory[here + 46 : here + 46 + n_name].decode()
        extra = directory[here + 46 + n_name : here + 46 + n_name + n_extra]
        here += 46 + n_name + n_extra + n_comment
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values of the fields that are full, in this order
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        if method == 0:
            local = read(header, 30)
            members[name] = header + 30 + sum(struct.unpack("<HH", local[26:30])), packed
    return members


def arrow_address(path: str) -> str:
    """A path as Spark names it, as the URI by which Arrow opens it.

    Spark names S3 by its client (``s3a``), writes ``file:/`` with one slash, and
    doesn't escape blanks and other characters that a URI can't hold.
    """
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return path
    scheme = {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme)
    return f"{scheme}:/{quote(rest if rest.startswith('/') else '//' + rest, safe='/:@')}"


def _open(path: str):
    system, inner = fs.FileSystem.from_uri(arrow_address(path))
    return system.open_input_file(inner)


def _list_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where each record of each package lies, from the package's index."""
    for batch in batches:
        for path, size in zip(batch["path"], batch["length"]):
            with _open(path) as file:
                read = lambda at, n: file.read_at(n, at)
                members = stored_members(read, size)
                index = read(members[INDEX][0], members[INDEX][1]).decode().splitlines()
            start = members[DATA][0]
            places = [json.loads(line) for line in index]
            yield pd.DataFrame(
                {"path": path, "offset": [start + p["offset"] for p in places], "length": [p["length"] for p in places]}
            )


def _parse(record: bytes) -> tuple:
    head, _, rest = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name].split(":")[2]) if name in fields and fields[name].split(":")[2] else None
    url = unquote(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None
    if fields["WARC-Type"] == "revisit":
        size = int(http.decode().lower().split("content-length: ")[1].split("\r\n")[0])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        return page("WARC-Record-ID"), url, size, digest, "revisit", page("WARC-Refers-To"), None
    digest = hashlib.sha256(payload).hexdigest()
    if fields["WARC-Payload-Digest"] != f"sha256:{digest}":
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return page("WARC-Record-ID"), url, len(payload), digest, "response", None, payload


def _read_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [f.split()[0] for f in RECORDS.split(", ")]
    for batch in batches:
        for (path, _), part in batch.groupby(["path", "span"], sort=False):
            start = part["offset"].min()
            with _open(path) as file:
                data = file.read_at(int((part["offset"] + part["length"]).max() - start), int(start))
            rows = [_parse(data[at : at + n]) for at, n in zip(part["offset"] - start, part["length"])]
            yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def read_packages(spark: SparkSession, path: str) -> DataFrame:
    """All records of the packages in a folder, payloads included (null for revisits).

    Only names and sizes of the files are listed by Spark; their content is
    read by range, and one package's records are read by many tasks.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").filter(F.col("length") > 0)
    places = files.mapInPandas(_list_records, "path string, offset long, length long")
    spans = places.withColumn("span", F.floor(F.col("offset") / SPAN_BYTES))
    return spans.repartition("path", "span").mapInPandas(_read_records, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then report every record as read from the packages."""
    path = scratch_path(spark, "archives")
    write_packages(corpus_table(spark, data_dir, "pages"), path)
    return read_packages(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
