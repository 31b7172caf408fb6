"""Archives give back every payload, and equal payloads are stored once."""

import hashlib

import zstandard

from tallybayes.llm import warc


def _round_trip(spark, scratch, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    warc.write_archives(pages, f"{scratch}/archives")
    return {r.key: r for r in warc.read_archives(spark, f"{scratch}/archives").collect()}


def test_round_trip(spark, scratch):
    separator = warc.EMPTY_FRAME.decode()
    long = "<p>" + "long page " * 20 + "</p>"
    rows = [(i, f"http://a.example/{i}", f"<p>page {i} " + "text " * (i % 40)) for i in range(200)]
    rows += [(300 + i, "http://b.example/", long) for i in range(50)]
    rows += [(400, None, None), (401, "", ""), (402, "http://c.example/\r\nX: 1", "short"), (403, "u", "short"),
             (404, "u", "\r\n\r\nWARC/1.1\r\n" * 9), (405, "u", separator * 3), (406, "é", "ünï" * 400_000)]
    found = _round_trip(spark, scratch, rows)
    assert len(found) == len(rows)
    for key, url, html in rows:
        r, payload = found[str(key)], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        if 300 < key < 350:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", "300", None)
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        assert r.url == (url and url.replace("\r\n", "%0D%0A"))


def test_file_is_plain_zstandard(spark, scratch):
    _round_trip(spark, scratch, [(i, "u", f"page {i} " * 30) for i in range(100)])
    files = spark.read.format("binaryFile").load(f"{scratch}/archives/part-*").collect()
    records = 0
    for content in (bytes(f.content) for f in files):
        assert content[:4] == warc.DICTIONARY_FRAME
        size = int.from_bytes(content[4:8], "little")
        dictionary = zstandard.ZstdDecompressor().decompress(content[8:8 + size])
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        records += reader.stream_reader(content, read_across_frames=True).read().count(b"WARC/1.1\r\n")
    assert records == 100


def test_frames_never_hold_the_separator():
    compressor = zstandard.ZstdCompressor(level=1)
    noise = hashlib.shake_256(b"noise").digest(5000)  # can't be compressed, so it is stored as it is
    data = noise + warc.EMPTY_FRAME + noise[:99] + warc.EMPTY_FRAME * 2
    framed = warc._frame(compressor, data)
    assert warc.EMPTY_FRAME in compressor.compress(data) and warc.EMPTY_FRAME not in framed
    assert zstandard.ZstdDecompressor().stream_reader(framed, read_across_frames=True).read() == data


def test_empty_table(spark, scratch):
    assert _round_trip(spark, scratch, []) == {}
