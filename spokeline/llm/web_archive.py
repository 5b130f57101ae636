"""Web pages in WARC archives: writing, reading, and putting segmented records together.

A record longer than ``segment_bytes`` is written in segments, as the format asks:
continuation records name the first one as their origin and carry a segment number,
the last one also the total length. Reading groups them by origin, orders them by
number, checks the length, and undoes the chunked transfer framing of the response.

Records end with two line breaks, so Spark's text files with that separator are
archives, compressed and in parallel, on any storage Spark reaches. Reading splits
at the same separator and joins what a record's length says belongs together.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.corpus import slices
from spokeline.llm.key_filter import MATCHED, key_filter, matched
from spokeline.operators.stored import store

BREAK = b"\r\n\r\n"
CHUNK_BYTES = 16 << 10
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + BREAK
SAME_PAYLOAD = b"http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def cut(data: bytes, size: int) -> list[bytes]:
    """Parts of about ``size`` bytes that don't split a UTF-8 character."""
    parts, at = [], 0
    while at < len(data):
        end = min(len(data), at + size)
        while end < len(data) and 0x80 <= data[end] < 0xC0:
            end += 1
        parts.append(data[at:end])
        at = end
    return parts


def chunked(payload: bytes) -> bytes:
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in cut(payload, CHUNK_BYTES)) + b"0" + BREAK


def unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _record(fields: dict[bytes, bytes | None], content: bytes) -> bytes:
    head = b"".join(b"\r\n%s: %s" % (k, v) for k, v in fields.items() if v is not None)
    return b"WARC/1.1%s\r\nContent-Length: %d%s%s" % (head, len(content), BREAK, content)


def written_records(name: str, url: str, payload: bytes, digest: str, refers_to: str | None, segment_bytes: int):
    """The record of one page, without the two line breaks that end it; more than one if it is segmented."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "").encode()
    shared = {b"WARC-Target-URI": uri, b"WARC-Payload-Digest": b"sha256:" + digest.encode()}
    own = b"<urn:page:%s>" % name.encode()
    if refers_to is not None:
        yield _record(
            {b"WARC-Type": b"revisit", b"WARC-Record-ID": own, **shared, b"WARC-Profile": SAME_PAYLOAD,
             b"WARC-Refers-To": b"<urn:page:%s>" % refers_to.encode()},
            HTTP_HEAD,
        )
        return
    content = HTTP_HEAD + chunked(payload)
    segments = cut(content, segment_bytes)
    for n, part in enumerate(segments, 1):
        many, first, last = len(segments) > 1, n == 1, n == len(segments)
        yield _record(
            {b"WARC-Type": b"response" if first else b"continuation",
             b"WARC-Record-ID": own if first else b"<urn:page:%s:%d>" % (name.encode(), n), **shared,
             b"WARC-Segment-Number": b"%d" % n if many else None,
             b"WARC-Segment-Origin-ID": None if first else own,
             b"WARC-Segment-Total-Length": b"%d" % len(content) if many and last else None},
            part,
        )


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``pages`` (``row, id, url, payload``) with ``digest`` and ``refers_to``.

    Of equal payloads of at least ``least_bytes`` bytes, the page with the
    smallest id is stored and the others refer to it by ``<id>.<row>``. Digests
    are compared without the payloads, and only pages that may refer to another
    one are shuffled, by row number, however often a payload occurs.
    """
    digest = F.sha2("payload", 256).alias("digest")
    long = pages.where(F.octet_length("payload") >= least_bytes)
    known = store(long.select("row", "id", digest), "page-digests").rows
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row")).alias("first")
    groups = known.groupBy("digest").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1")
    again = known.join(groups, "digest").where(F.col("first.row") != F.col("row"))
    again = store(again.select("row", page_name(F.col("first.id"), F.col("first.row")).alias("refers_to")), "revisits").rows
    marked = matched(pages, F.col("row"), key_filter(again.select("row")))
    columns = ["row", "id", "url", "payload", digest]
    return (
        marked.where(MATCHED)
        .join(again, "row", "left")
        .select(*columns, "refers_to")
        .union(marked.where(~F.col(MATCHED)).select(*columns, F.lit(None).cast("string")))
    )


def page_name(id_, row):
    """A name that is unique even where ids are missing or repeated."""
    return F.concat(F.coalesce(id_.cast("string"), F.lit("")), F.lit("."), row.cast("string"))


def write_archive(pages: DataFrame, path: str, segment_bytes: int = 32 << 10) -> None:
    """Write ``pages`` (``row, id, url, payload, digest, refers_to``) as gzipped archives to a new folder."""

    def write(batches):
        import pyarrow as pa

        for whole in batches:
            for batch in slices(whole, "payload"):
                rows = zip(*(batch.column(c).to_pylist() for c in ("name", "url", "payload", "digest", "refers_to")))
                records = [r for row in rows for r in written_records(*row, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    named = pages.select(page_name(F.col("id"), F.col("row")).alias("name"), "url", "payload", "digest", "refers_to")
    named.mapInArrow(write, "record binary").select(F.col("record").cast("string")).write.text(
        path, compression="gzip", lineSep=BREAK.decode()
    )


class Record(NamedTuple):
    fields: dict[bytes, bytes]
    content: bytes


def split_records(pieces):
    """Records from the stretches between blank lines; a record's content may hold blank lines itself."""
    fields, held, size = None, [], 0
    for piece in pieces:
        if fields is not None:
            size += len(piece) + (len(BREAK) if held else 0)
            held.append(piece)
            length = int(fields[b"content-length"])
            if size < length:
                continue
            content = BREAK.join(held)
            yield Record(fields, content[:length])
            # Content that ends with a line break hides the start of the separator.
            piece, fields = content[length + len(BREAK) :], None
        if piece.strip():
            version, *lines = piece.lstrip().split(b"\r\n")
            if not version.startswith(b"WARC/"):
                raise ValueError(f"no WARC record starts with {version[:40]!r}")
            fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in lines)}
            held, size = [], 0
    if fields is not None:
        raise ValueError("the archive ends inside a record")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, type, uri, refers_to, segment, origin, total_length, content)`` of all records in a folder."""
    names = [b"warc-record-id", b"warc-type", b"warc-target-uri", b"warc-refers-to", b"warc-segment-number",
             b"warc-segment-origin-id", b"warc-segment-total-length"]

    def read(batches):
        import pyarrow as pa

        kinds = [pa.string()] * 4 + [pa.int32(), pa.string(), pa.int64()]
        pieces = (p for b in batches for p in b.column("value").to_pylist())
        held: list[Record] = []

        def batch():
            columns = []
            for name, kind in zip(names, kinds):
                values = [r.fields.get(name) for r in held]
                read = (lambda v: v.decode()) if kind == pa.string() else int
                columns.append(pa.array([None if v is None else read(v) for v in values], kind))
            columns.append(pa.array([r.content for r in held], pa.binary()))
            return pa.RecordBatch.from_arrays(columns, names=[*(n.decode() for n in names), "content"])

        size = 0
        for record in split_records(pieces):
            held.append(record)
            size += len(record.content)
            if size > 4 << 20:
                yield batch()
                held, size = [], 0
        if held:
            yield batch()

    lines = spark.read.text(path, lineSep=BREAK.decode()).select(F.col("value").cast("binary").alias("value"))
    columns = ", ".join(f"`{n.decode()}` {t}" for n, t in zip(names, ["string"] * 4 + ["int", "string", "bigint"]))
    return lines.mapInArrow(read, f"{columns}, content binary").toDF(
        "record_id", "type", "uri", "refers_to", "segment", "origin", "total_length", "content"
    )


def whole_records(records: DataFrame) -> DataFrame:
    """``(record_id, type, uri, refers_to, parts, complete)``, one row per record, segments put together.

    Segments are grouped by the record they continue and ordered by number;
    ``complete`` tells that each number occurs once and that the lengths add up.
    A group holds the segments of one page. Records without segments aren't
    shuffled. Continuations without a first segment aren't returned.
    """
    segment = F.struct("segment", "content", "total_length")
    grouped = (
        records.where(F.col("segment").isNotNull())
        .groupBy(F.coalesce("origin", "record_id").alias("record_id"))
        .agg(
            *(F.max(F.when(F.col("origin").isNull(), F.col(c))).alias(c) for c in ("type", "uri", "refers_to")),
            F.sort_array(F.collect_list(segment)).alias("segments"),
        )
        .where(F.col("type").isNotNull())
    )
    numbers = F.col("segments.segment") == F.sequence(F.lit(1), F.size("segments"))
    length = F.aggregate("segments", F.lit(0).cast("bigint"), lambda n, s: n + F.octet_length(s["content"]))
    same = ["record_id", "type", "uri", "refers_to"]
    return grouped.select(
        *same,
        F.col("segments.content").alias("parts"),
        (numbers & F.coalesce(length == F.element_at("segments", -1)["total_length"], F.lit(False))).alias("complete"),
    ).union(records.where(F.col("segment").isNull()).select(*same, F.array("content"), F.lit(True)))


def read_payloads(records: DataFrame) -> DataFrame:
    """``(record_id, type, uri, refers_to, complete, payload)`` of whole records.

    The payload is the body of the stored response with its chunked framing
    undone; null for revisits, whose payload is that of the record they refer
    to, and for incomplete records.
    """

    def read(batches):
        import pyarrow as pa

        for b in batches:
            payloads = []
            for kind, complete, parts in zip(*(b.column(c).to_pylist() for c in ("type", "complete", "parts"))):
                payload = None
                if complete and kind == "response":
                    head, _, payload = b"".join(parts).partition(BREAK)
                    if re.search(rb"(?im)^transfer-encoding:.*chunked", head):
                        payload = unchunked(payload)
                payloads.append(payload)
            kept = ["record_id", "type", "uri", "refers_to", "complete"]
            yield pa.RecordBatch.from_arrays(
                [*(b.column(c) for c in kept), pa.array(payloads, pa.binary())], names=[*kept, "payload"]
            )

    return records.mapInArrow(
        read, "record_id string, type string, uri string, refers_to string, complete boolean, payload binary"
    )
