"""Web archives: compressed WARC files written and read back by parallel tasks.

Each record is a gzip member of its own, so reading can start at any of them. Tasks get
byte ranges of the files and look for gzip's first bytes. These also occur by chance inside
compressed data, so a candidate counts only if what it decompresses to begins like a record;
otherwise it continues the record before. A record belongs to the range that it begins in.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.sources.sinks import stored

MAGIC = b"\x1f\x8b\x08"
#: An empty gzip member. It stands between records, where Spark's text writer wants a separator.
EMPTY_MEMBER = MAGIC + bytes([0, 0, 0, 0, 0, 0, 3, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0])
#: Much faster than the usual level 6, for archives about 3 % larger.
COMPRESSION = 3
#: Has Spark read files named .gz as they are, and in ranges. Hadoop takes a file's codec from
#: the registered suffix that sorts last before the reversed file name. This one sorts between
#: .gz and every longer name that ends in it, and fits none, so such files get no codec.
#: The setting's name differs between Hadoop's own libraries and the shaded ones.
UNDECODED = {"io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec"} | {
    f"{prefix}io.compress.passthrough.extension": ".\x01.gz" for prefix in ("", "org.apache.hadoop.shaded.")}
#: A gzip header with its longest extra field and a file name ends within these bytes.
HEADER_BYTES = 1 << 17
#: Shorter payloads are always written whole.
REVISIT_BYTES = 1000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"

RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
PIECES = RECORD + ", path string, range_start long, begins boolean, piece binary"


def _member(page_id: int, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """A page as a compressed record; a revisit leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    content = http + (payload if refers_to is None else b"")
    revisit = [] if refers_to is None else [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<{PAGE_URN}{refers_to}>")]
    headers = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<{PAGE_URN}{page_id}>"), ("WARC-Date", date),
        *([("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~"))] if url else []), *revisit,
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(content)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + content + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes a record for each row of `pages` (page_id, url, html) into `folder`.

    Of pages with the same payload of at least 1000 bytes, the one with the largest page_id
    is written whole and the others refer to it. NULL html is an empty payload.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    repeated = pages.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("sha1").agg(
        F.max("page_id").alias("whole_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = pages.join(stored(repeated, "repeated-payloads"), "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.when(F.col("whole_id") != F.col("page_id"), F.col("whole_id")).alias("refers_to"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array([_member(*row.values(), date) for row in part], pa.binary())], ["value"])

    (rows.mapInArrow(members, "value binary").select(F.col("value").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1")).text(folder))


def _unpack(piece: bytes) -> tuple[bytes | None, bytes]:
    """What the member at the start of `piece` holds, None if it isn't whole, and the bytes behind it."""
    unpacker = zlib.decompressobj(31)
    try:
        data = unpacker.decompress(piece)
    except zlib.error:
        return None, b""
    return (data, unpacker.unused_data) if unpacker.eof else (None, b"")


def begins_record(piece: bytes) -> bool | None:
    """Whether a piece that starts with gzip's first bytes is a member of the archive.

    None if it ends before that shows, as when the member's own header (its time stamp or
    file name) holds those bytes too.
    """
    unpacker = zlib.decompressobj(31)
    try:
        start = unpacker.decompress(piece[:HEADER_BYTES], 5)
    except zlib.error:
        return False
    if start == b"WARC/" or unpacker.eof:
        return start in (b"WARC/", b"")
    return None if len(piece) < HEADER_BYTES and b"WARC/".startswith(start) else False


def _told_apart(rows: Iterator[tuple[str, int, bytes]]) -> Iterator[tuple[tuple[str, int], bytes, bool | None]]:
    """Each piece with its range and whether it begins a record.

    Pieces too short to tell are joined with those that follow; None is left at a range's end only.
    """
    at, open_pieces = None, []
    for path, start, piece in rows:
        first = (path, start) != at
        if first:
            yield from ((at, p, None) for p in open_pieces)
            at, open_pieces = (path, start), []
        open_pieces.append(b"" if first and start == 0 and not piece else MAGIC + piece)
        while open_pieces:
            joined = b"".join(open_pieces)
            begins = begins_record(joined)
            if begins is None:
                break
            yield at, joined if begins else open_pieces[0], begins
            open_pieces = [] if begins else open_pieces[1:]
    yield from ((at, p, None) for p in open_pieces)


def parse_record(data: bytes, with_payload: bool) -> dict | None:
    """The fields of an uncompressed record, in the order of RECORD; None for a member without one."""
    if not data.startswith(b"WARC/"):
        return None
    head, _, rest = data.partition(b"\r\n\r\n")
    named = dict(line.partition(":")[::2] for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    named = {k.strip().lower(): v.strip() for k, v in named.items()}
    content = rest[: int(named.get("content-length") or 0)]
    http, payload = b"", content
    if named.get("content-type", "").startswith("application/http"):
        http, _, payload = content.partition(b"\r\n\r\n")
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    if named.get("warc-type") == "revisit":
        told = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size = int(told[0]) if told else None
        value = named.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = base64.b32decode(value).hex() if len(value) == 32 else value.lower() or None
    return {
        "record_id": named.get("warc-record-id", "").strip("<>"), "record_type": named.get("warc-type"),
        "target_uri": named.get("warc-target-uri"), "refers_to": named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None,
        "payload_digest": digest, "payload_bytes": size, "payload": payload if with_payload else None}


def range_records(rows: Iterator[tuple[str, int, bytes]], with_payload: bool) -> Iterator[dict]:
    """Records of byte ranges, from the pieces between gzip's first bytes.

    What a range can't complete is passed on: a record that goes on in the next range, and
    pieces at the start that continue one from the range before.
    """
    at, held, begins = None, b"", False

    def done(last: bool) -> Iterator[dict]:
        data, rest = _unpack(held) if begins else (None, b"")
        if data is not None:
            record = parse_record(data, with_payload)
            if record:
                yield record
            if last and rest and begins_record(rest) is None:
                yield {"path": at[0], "range_start": at[1], "begins": True, "piece": rest}
        elif held and (last or not begins):
            yield {"path": at[0], "range_start": at[1], "begins": begins, "piece": held}

    for place, piece, starts in _told_apart(rows):
        if place != at or starts:
            yield from done(place != at)
            at, held, begins = place, piece, bool(starts)
        else:
            held += piece
    yield from done(True)


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """All records of the gzip-compressed WARC files in `folder`.

    Returns record_id, record_type, target_uri, refers_to, payload_digest (SHA-1 in
    hexadecimal), payload_bytes and payload. A revisit tells digest and size of the payload
    that it refers to. Without `with_payload`, that column is NULL and nothing large is kept.
    """
    pieces = (
        spark.read.options(**UNDECODED).option("encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1")).text(folder)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("range_start"), F.col("value").cast("binary")))
    schema = pa.schema([(c.split()[0], {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}[c.split()[1]])
                        for c in PIECES.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[dict] = []
        for record in range_records(rows, with_payload):
            found.append(record)
            if len(found) == 500:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
        yield pa.RecordBatch.from_pylist(found, schema)

    def join_ranges(part: pd.DataFrame) -> pd.DataFrame:
        records, held = [], b""
        for row in part.sort_values(["range_start", "begins"]).itertuples():
            held = row.piece if row.begins else held + row.piece
            data, rest = _unpack(held)
            if data is not None:
                records.append(parse_record(data, with_payload))
                held = rest
        return pd.DataFrame([r for r in records if r], columns=[c.split()[0] for c in RECORD.split(", ")])

    found = stored(pieces.mapInArrow(read, PIECES), "archive-records")
    names = [c.split()[0] for c in RECORD.split(", ")]
    rest = found.filter("piece IS NOT NULL").groupBy("path").applyInPandas(join_ranges, RECORD)
    return found.filter("piece IS NULL").select(names).unionByName(rest)
