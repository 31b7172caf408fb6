"""Every column of the jobs' results equals a plain computation over small tables.

Credentials, chats and pages are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tallybayes.llm import jobs
from tallybayes.llm.vocabulary import SPLIT_PATTERN, read_vocabulary

from .test_licenses import _licensed_texts, plain_places, plain_words
from .test_quality import _plain as plain_measures
from .test_search import plain_search
from .test_secrets import TEXTS as SECRET_TEXTS
from .test_secrets import _plain as plain_secrets
from .test_simhash import _groups, _plain_fingerprint
from .test_topk import _plain as plain_top_k
from .test_whitening import check_whitening
from .texts import made_texts

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = made_texts() + _licensed_texts()[:20] + SECRET_TEXTS[-6:]


def _sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, rng = str(tmp_path_factory.mktemp("tables")), random.Random(12)

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")

    write("documents", list(enumerate(TEXTS)), "doc_id long, text string")
    vectors = [(i, [rng.gauss(0, 0.3) for _ in range(6)]) for i in range(150)]
    write("embeddings", [*vectors, (200, vectors[3][1]), (250, None), (300, [math.nan] * 6)], "vec_id long, embedding array<float>")
    write("benchmark", [(i, t) for i, t in enumerate(TEXTS[:15])], "item_id long, text string")
    pages = ["<p>short</p>", "<p>short</p>", "x" * 100, "é" * 60, None, "", "x" * 100, "é" * 60, "x" * 100, "y" * 99, "y" * 99]
    write("pages", [(i, f"http://example.org/{i}", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    write("conversations", [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes"), (3, 0, "user", None)],
          "conv_id long, turn int, role string, text string")
    return folder


def _rows(frame, key):
    found = {row[key]: row for row in frame.collect()}
    assert len(found) == frame.count()
    return found


def _of_documents(frame):
    found = _rows(frame, "doc_id")
    assert set(found) == set(range(len(TEXTS)))
    return [(TEXTS[i] or "", found[i]) for i in sorted(found)]


def test_nearest_vectors(spark, tables):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    found = jobs.nearest_vectors(spark, tables).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(plain_top_k(rows, [i for i, _ in rows if i % 50 == 0], 5))


def test_token_digests(spark, tables):
    ranks = read_vocabulary(spark, jobs.tokenizer_file("byte_bpe_50k.tiktoken")).ranks
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text, row in _of_documents(jobs.token_digests(spark, tables)):
        ids = library.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(ids), _sha(" ".join(map(str, ids))), _sha(text))


def test_quality_verdicts(spark, tables):
    for text, row in _of_documents(jobs.quality_verdicts(spark, tables)):
        expected = plain_measures(text)
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (expected["n_words"] < 50 or 100 * expected["n_repeat_words"] > 50 * expected["n_words"])
        assert row.kept == (row.failed_rule is None) and not (row.kept and row.base_failed)


def test_archived_pages(spark, tables):
    first = {}
    pages = sorted((r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{tables}/pages.parquet").collect())
    expected = []
    for i, payload in pages:
        response = first.setdefault(payload, i) if len(payload) >= 100 else i
        kind, refers_to = ("response", None) if response == i else ("revisit", response)
        expected.append((i, len(payload), _sha(payload), kind, refers_to))
    assert sorted(map(tuple, jobs.archived_pages(spark, tables).collect())) == expected


def test_secret_spans(spark, tables):
    for text, row in _of_documents(jobs.secret_spans(spark, tables)):
        spans = [f"{kind}:{start}:{end}" for start, end, kind in plain_secrets(text)]
        count = Counter(s.split(":")[0] for s in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (count["assign"], count["access"], count["hex"])
        assert row.base_sha256 == _sha(",".join(spans))
        assert [s for s in row.spans.split(",") if s and not s.startswith("random")] == spans


def test_rendered_chats(spark, tables):
    found = {r.conv_id: (r.part, r.n_parts, r.n_turns, r.chat) for r in jobs.rendered_chats(spark, tables).collect()}
    assert found == {2: (0, 1, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nyes<|im_end|>\n"),
                     3: (0, 1, 1, "<|im_start|>user\n<|im_end|>\n")}


def test_packed_sequences(spark, tables):
    library = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    ids = [np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in TEXTS]
    pieces, sequences = defaultdict(int), defaultdict(list)
    for p in jobs.packed_sequences(spark, tables).collect():
        own = ids[p.doc_id]
        assert p.doc_tokens == len(own) and p.ids_crc32 == zlib.crc32(own[p.start:p.start + p.length].tobytes())
        pieces[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert pieces == {i: len(own) for i, own in enumerate(ids)}
    for members in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(members))])
        assert [offset for offset, _ in sorted(members)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_near_copy_groups(spark, tables):
    prints = {i: _plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    groups = _groups(list(prints), linked)
    found = jobs.near_copy_groups(spark, tables).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (i, f"{prints[i]:016x}", groups[i]) for i in prints} and len(found) == len(prints)


def test_token_limits(spark, tables):
    library = Tokenizer.from_file(jobs.tokenizer_file("byte_bpe_50k.json"))
    for text, row in _of_documents(jobs.token_limits(spark, tables)):
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 1024)


def test_text_likelihoods(spark, tables):
    small = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(TEXTS))]
    tokens = [[*SPACES.findall(small(t)), None] for t in TEXTS]  # None ends a text
    counts = Counter(t for out, own in zip(held, tokens) if not out for t in own)
    total = counts.total()
    for (_, row), out, own in zip(_of_documents(jobs.text_likelihoods(spark, tables)), held, tokens):
        base = sum(math.log10((counts[t] + 1) / (total + 1 * (len(counts) + 1))) for t in own)
        assert (row.held_out, row.n_tokens, row.train_tokens) == (out, len(own), total)
        assert row.n_known == sum(counts[t] > 0 for t in own)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_license_labels(spark, tables):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    for text, row in _of_documents(jobs.license_labels(spark, tables)):
        places = {label: plain_places(text, phrase) for label, phrase in phrases.items()}
        every = [i for found in places.values() for i in found]
        base = ",".join(sorted(label for label, found in places.items() if found))
        assert (row.n_words, row.n_base, row.base_labels) == (len(plain_words(text)), len(every), base)
        assert (row.first_word, row.last_word) == ((min(every), max(every)) if every else (None, None))
        others = "gnu general public license version 3" in " ".join(plain_words(text))
        assert row.labels == ",".join(sorted([*filter(None, base.split(",")), *["gpl-3"] * others]))
        assert row.score == (1 if every or others else 0)


def test_whitened_embeddings(spark, tables):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    check_whitening(jobs.whitened_embeddings(spark, tables).collect(), rows)


def test_ranked_documents(spark, tables):
    expected = plain_search(list(enumerate(TEXTS)), list(enumerate(TEXTS[:15])), 20)
    assert sorted(map(tuple, jobs.ranked_documents(spark, tables).collect())) == sorted(expected)
