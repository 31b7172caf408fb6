"""Web archives (WARC) compressed record by record with a shared Zstandard dictionary.

Every archive file starts with the dictionary in a skippable frame, then holds
one frame per record, so a record can be read without the ones before it.
Spark's text writer commits the files; the line end it writes after each record
is an empty skippable frame, which Zstandard readers pass over, and Spark's text
reader splits large archives there.  Spark names the files ``part-*.txt``.

A record whose payload was archived before is a revisit: it holds the HTTP
header alone and names the record with the payload.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_FRAME = bytes.fromhex("5d2a4d18")
EMPTY_FRAME = bytes.fromhex("502a4d1800000000")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DICTIONARY_BYTES = 64 << 10
SAMPLE_RECORDS = 1000
SAMPLE_BYTES = 16 << 10


def record(key: str, date: str, url: str | None, digest: str, payload_bytes: int, payload: bytes,
           refers_to: str | None) -> bytes:
    """One WARC record: a response, or a revisit if it refers to another record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{key}>",
              "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        fields["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record and its payload (None for a revisit)."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    name = lambda field: fields[field][len("<urn:page:"):-1] if field in fields else None
    return {"key": name("WARC-Record-ID"), "record_type": fields["WARC-Type"], "url": fields.get("WARC-Target-URI"),
            "refers_to": name("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].partition(":")[2],
            "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]),
            "payload": payload if fields["WARC-Type"] == "response" else None}


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary trained on sample records; of few records, their text itself."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return (record("0", "", "", "", 0, b"", None) + b"".join(samples))[-DICTIONARY_BYTES:]


def _frame(compressor: zstandard.ZstdCompressor, data: bytes) -> bytes:
    """A frame that doesn't hold the separator; text that spells it out is cut there into two frames."""
    framed = compressor.compress(data)
    if EMPTY_FRAME in framed:
        first, *rest = data.split(EMPTY_FRAME)
        pieces = [first, *(x for part in rest for x in (EMPTY_FRAME[:4], EMPTY_FRAME[4:] + part))]
        framed = b"".join(map(compressor.compress, pieces))
    if EMPTY_FRAME in framed:
        raise ValueError("a compressed record holds the separator by chance")
    return framed


def _with_revisits(pages: DataFrame, key: str, url: str, payload: str, least_bytes: int) -> DataFrame:
    """``key, url, payload, digest, size, refers_to``: the smallest key with an equal payload, if it isn't the own one."""
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    records = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("payload"),
                           F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("size"))
    first = (records.where(F.col("size") >= least_bytes).groupBy("digest")
             .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    return (records.join(first, "digest", "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("key"), F.col("first"))).drop("first"))


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   least_bytes: int = 100, date: str | None = None) -> None:
    """Writes one record per row to archive files in the new folder ``path``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest key is a response and the others revisit it.  A null payload
    is empty, a null address is left out.  The dictionary is built from the
    first 16 KB of about 1000 payloads, drawn by chance.
    """
    n = pages.count()
    head = F.substring(F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8"), 1, SAMPLE_BYTES)
    sample = pages.sample(min(1.0, SAMPLE_RECORDS / max(1, n)), seed=1).select(head.alias("head"))
    dictionary = build_dictionary([bytes(r.head) for r in sample.limit(2 * SAMPLE_RECORDS).collect()])
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared)
        stored = _frame(zstandard.ZstdCompressor(), dictionary)
        opening = [DICTIONARY_FRAME + len(stored).to_bytes(4, "little") + stored]
        for batch in batches:
            frames = [_frame(compressor, record(str(k), date, u, d, n, p, None if r is None else str(r)))
                      for k, u, p, d, n, r in zip(*map(pa.Array.to_pylist, batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(opening + frames, pa.binary())], ["frame"])
            opening = []

    records = _with_revisits(pages, key, url, payload, least_bytes)
    (records.select("key", "url", "payload", "digest", "size", "refers_to").mapInArrow(compress, "frame binary")
     .select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode()).text(path))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the archives that ``write_archives`` put in a folder.

    ``key, record_type, url, refers_to, payload_digest, payload_bytes`` and
    ``payload`` (null for revisits).  Archives of one folder share a dictionary.
    """
    frames = (spark.read.option("lineSep", EMPTY_FRAME.decode()).schema("value string").text(path)
              .select(F.col("value").cast("binary").alias("frame")))
    leads = F.substring("frame", 1, 4) == F.lit(DICTIONARY_FRAME)
    opening = frames.where(leads).first()
    dictionary = zstandard.ZstdDecompressor().decompress(bytes(opening.frame)[8:]) if opening else b""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            rows = [parse_record(reader.stream_reader(f.as_py(), read_across_frames=True).read())
                    for f in batch.column(0)]
            yield pa.RecordBatch.from_pylist(rows, schema=made)

    made = pa.schema([("key", pa.string()), ("record_type", pa.string()), ("url", pa.string()),
                      ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                      ("payload", pa.binary())])
    return frames.where(~leads).mapInArrow(
        parse, "key string, record_type string, url string, refers_to string, payload_digest string, "
               "payload_bytes long, payload binary")
