"""WARC records in ZIP archives: written by Spark tasks, read back by byte range.

An archive is a ZIP file with two stored members: ``archive/data.warc.gz``, whose records are
compressed one by one, and ``indexes/index.jsonl``, with each record's offset and length in it.
Readers parse the central directory (ZIP64 included) at the archive's end, find the members' bytes
and read just the ranges of records they need; nothing is unpacked to disk.

Archives belong in a folder that all executors share.  Every attempt of a task writes files of its
own name, and only those in the returned manifest count, so a lost executor leaves no double rows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.jsonl"
ARCHIVE_BYTES = 1 << 30
RANGE_BYTES = 8 << 20
LONGEST_ZIP_COMMENT = 65_535
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEWLINE = b"\r\n"


# --- writing ---------------------------------------------------------------------------------

def mark_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html",
                  min_bytes: int = 0) -> DataFrame:
    """(id, url, payload, refers_to): of equal payloads of at least ``min_bytes`` bytes, the page
    with the largest id stands for all and the others refer to it.

    ``pages`` has a ``url`` column.  A null payload is an empty one.  A page without an id never
    refers to another.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), "url", payload.alias("payload")) \
        .withColumn("_digest", F.sha1("payload"))
    keepers = rows.filter(F.octet_length("payload") >= min_bytes).groupBy("_digest").agg(F.max("id").alias("_keeper"))
    return (rows.join(keepers, "_digest", "left")
            .select("id", "url", "payload",
                    F.when(F.col("id") != F.col("_keeper"), F.col("_keeper")).alias("refers_to")))


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``records`` (see ``mark_revisits``) and return the manifest (archive, n_records).

    Each task writes its partition, starting a new archive after ``ARCHIVE_BYTES``.  ``date`` is
    the records' WARC-Date.  The manifest is checkpointed, which runs the writing exactly once.
    """
    def write(batches):
        archive = None
        for batch in batches:
            for row in batch.to_pylist():
                archive = archive or ArchiveWriter(folder)
                archive.add(row["id"], row["url"], row["payload"], row["refers_to"], date)
                if archive.size >= ARCHIVE_BYTES:
                    yield _manifest(archive.close())
                    archive = None
        if archive:
            yield _manifest(archive.close())

    return (records.select("id", "url", "payload", "refers_to")
            .mapInArrow(write, "archive string, n_records long").checkpoint())


def _manifest(archive: ArchiveWriter) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"archive": [archive.path], "n_records": [len(archive.index)]})


class ArchiveWriter:
    def __init__(self, folder: str):
        self.path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
        system, path = open_system(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(path, buffer_size=1 << 20)
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(DATA_MEMBER, "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> None:
        record = gzip.compress(warc_record(key, url, payload, refers_to, date), compresslevel=3)
        self.data.write(record)
        self.index.append((self.size, len(record)))
        self.size += len(record)

    def close(self) -> ArchiveWriter:
        self.data.close()
        with self.zip.open(INDEX_MEMBER, "w", force_zip64=True) as index:
            index.write("".join(json.dumps({"offset": o, "length": n}) + "\n" for o, n in self.index).encode())
        self.zip.close()
        self.out.close()
        return self


def warc_record(key: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit keeps the HTTP header, and with it the payload's length, alone."""
    http = NEWLINE.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8",
                         b"Content-Length: %d" % len(payload), b"", b""])
    block = http + (payload if refers_to is None else b"")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": _uri(key), "WARC-Date": date,
              "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
              "WARC-Refers-To": None if refers_to is None else _uri(refers_to),
              "WARC-Profile": None if refers_to is None else IDENTICAL_PAYLOAD,
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1" + NEWLINE + head.encode() + NEWLINE + block + NEWLINE * 2


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(key: int | None) -> str:
    return f"<urn:page:{'' if key is None else key}>"


# --- reading ---------------------------------------------------------------------------------

RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def read_archives(manifest: DataFrame, with_payload: bool = False) -> DataFrame:
    """All records of the archives: page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, and ``payload`` (null for a revisit) if asked for.

    Indexes are read first and cut into ranges of a few megabytes, which are dealt evenly to
    tasks.  A payload that does not match its digest raises an error.
    """
    def ranges(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for start, lengths in index_ranges(path):
                    yield pa.RecordBatch.from_pydict({"archive": [path], "start": [start], "lengths": [lengths]})

    def records(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = [parse_record(r) for r in read_range(row["archive"], row["start"], row["lengths"])]
                columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = RECORD + (", payload binary" if with_payload else "")
    names = [x.split()[0] for x in schema.split(", ")]
    of = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    kinds = [of[x.split()[1]] for x in schema.split(", ")]
    return (manifest.select("archive").mapInArrow(ranges, "archive string, start long, lengths array<long>")
            .repartition(F.xxhash64("archive", "start")).mapInArrow(records, schema))


def open_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI; a bare path or ``file:/`` is a shared mount."""
    local = re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(uri)


class Member(NamedTuple):
    """A central directory entry: how the member is kept, its size and its local header's place."""
    method: int
    size: int
    header: int


def central_directory(source: pa.NativeFile, size: int) -> dict[str, Member]:
    """Members of a ZIP or ZIP64 archive, from the directory at its end."""
    tail_at = max(0, size - LONGEST_ZIP_COMMENT - 22)
    tail = source.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP archive: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_at + end - 20
    if locator >= 0 and (found := source.read_at(20, locator))[:4] == b"PK\6\7":
        record = source.read_at(56, struct.unpack_from("<Q", found, 8)[0])
        if record[:4] != b"PK\6\6":
            raise ValueError("the ZIP64 locator points at no end record")
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, at, members = source.read_at(length, start), 0, {}
    while directory[at:at + 4] == b"PK\1\2":
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full = struct.unpack_from("<II", directory, at + 20)
        name_length, extra_length, comment_length = struct.unpack_from("<HHH", directory, at + 28)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_length].decode()
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        full, packed, header = _wide_fields(extra, full, packed, header)
        members[name] = Member(method, packed, header)
        at += 46 + name_length + extra_length + comment_length
    return members


def _wide_fields(extra: bytes, *fields: int) -> list[int]:
    """Fields that hold 0xFFFFFFFF have their value, in order, in the ZIP64 extra field."""
    wide, at = b"", 0
    while at + 4 <= len(extra):
        tag, length = struct.unpack_from("<HH", extra, at)
        if tag == 1:
            wide = extra[at + 4:at + 4 + length]
        at += 4 + length
    values = iter(struct.unpack(f"<{len(wide) // 8}Q", wide[:len(wide) // 8 * 8]))
    return [next(values) if f == 0xFFFFFFFF else f for f in fields]


def stored_start(source: pa.NativeFile, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if member.method != zipfile.ZIP_STORED:
        raise ValueError("the member is compressed, so its records have no byte ranges")
    name_length, extra_length = struct.unpack_from("<HH", source.read_at(30, member.header), 26)
    return member.header + 30 + name_length + extra_length


def index_ranges(path: str) -> Iterator[tuple[int, list[int]]]:
    """An archive's records as (start of a range in the file, lengths of the records in it)."""
    system, local = open_system(path)
    with system.open_input_file(local) as source:
        members = central_directory(source, source.size())
        data = stored_start(source, members[DATA_MEMBER])
        index = source.read_at(members[INDEX_MEMBER].size, stored_start(source, members[INDEX_MEMBER]))
    start, lengths, held = data, [], 0
    for line in index.splitlines():
        entry = json.loads(line)
        if lengths and (held + entry["length"] > RANGE_BYTES or data + entry["offset"] != start + held):
            yield start, lengths
            lengths = []
        if not lengths:
            start, held = data + entry["offset"], 0
        lengths.append(entry["length"])
        held += entry["length"]
    if lengths:
        yield start, lengths


def read_range(path: str, start: int, lengths: list[int]) -> Iterator[bytes]:
    system, local = open_system(path)
    with system.open_input_file(local) as source:
        data = memoryview(source.read_at(sum(lengths), start))
    for length in lengths:
        yield gzip.decompress(data[:length])
        data = data[length:]


def parse_record(record: bytes) -> tuple:
    """(page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload)"""
    head, _, rest = record.partition(NEWLINE * 2)
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(NEWLINE * 2)
    digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
    return (_key(fields["warc-record-id"]), fields.get("warc-target-uri"),
            int(_fields(http)["content-length"]), digest, fields["warc-type"],
            _key(fields["warc-refers-to"]) if revisit else None, None if revisit else payload)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in lines}


def _key(uri: str) -> int | None:
    number = uri.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None
