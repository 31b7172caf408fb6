"""Class-folder corpora: listing rules and reading real directories."""

import os

from pyspark.sql import functions as F

from tallybayes.operators.model import class_table, fit
from tallybayes.sources import corpus
from tallybayes.sources.directory import inventory, list_corpus_directory, read_corpus_directory

ROOT = "/corpora/newswire"


def test_statuses(spark):
    # Made-up listing rows covering every status.
    rows = [(f"{ROOT}/train/A/1", "x\n"), (f"{ROOT}/train/A/1", "x\n"), (f"{ROOT}/train/A/.h", "x"),
            (f"{ROOT}/train/A/_t.tmp", "x"), (f"{ROOT}/train/A/archive/2", "x"), (f"{ROOT}/train/3", "x"),
            (f"{ROOT}/other/A/4", "x"), ("/elsewhere/train/A/5", "x"), (f"{ROOT}/test/B c+d/6", ""),
            (f"{ROOT}/test/B/7", None)]
    listing = spark.createDataFrame(rows, "path string, text string")
    got = {r.path.rsplit("/", 1)[-1]: (r.status, r.n_listed)
           for r in corpus.validate_corpus(listing, ROOT).collect()}
    assert got == {"1": ("ok", 2), ".h": ("hidden", 1), "_t.tmp": ("hidden", 1), "2": ("nested", 1),
                   "3": ("unlabelled", 1), "4": ("outside", 1), "5": ("outside", 1),
                   "6": ("empty", 1), "7": ("unreadable", 1)}
    docs = {r.path: r for r in corpus.list_corpus(listing, ROOT).collect()}
    assert set(docs) == {f"{ROOT}/train/A/1", f"{ROOT}/test/B c+d/6", f"{ROOT}/test/B/7"}
    assert docs[f"{ROOT}/test/B c+d/6"].doc_id == "B c+d/6"


def test_list_corpus_reads_only_paths(spark, data_dir):
    listing = spark.read.parquet(f"{data_dir}/sf0.001/corpus_files.parquet")
    plan = corpus.list_corpus(listing, ROOT)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<path:string>" in plan


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_read_directory_keeps_empty_files(spark, scratch):
    root = os.path.join(scratch, "corpus")
    # Made-up documents, one term per line; one zero-byte file and hidden ones.
    _write(root, "train/AUSTR/a1.txt", "wool\nwheat\nwool\nsydney\n")
    _write(root, "train/AUSTR/a2.txt", "wool\nbank\nsydney\n")
    _write(root, "train/BRAZ/b1.txt", "coffee\nbank\n")
    _write(root, "train/BRAZ/empty.txt", "")
    _write(root, "train/BRAZ/.hidden", "x\n")
    _write(root, "train/B c+d/x.txt", "y\n")
    _write(root, "train/AUSTR/sub/n.txt", "nested\n")
    _write(root, "test/AUSTR/1.txt", "wool\n")
    _write(root, "test/BRAZ/1.txt", "coffee\n")
    docs = read_corpus_directory(spark, root)
    rows = {r.doc_id: r for r in docs.collect()}
    assert set(rows) == {"AUSTR/a1.txt", "AUSTR/a2.txt", "BRAZ/b1.txt", "BRAZ/empty.txt",
                         "B c+d/x.txt", "AUSTR/1.txt", "BRAZ/1.txt"}
    assert rows["BRAZ/empty.txt"].text == ""
    train = docs.where(F.col("set") == "train")
    counts = {r.label: r.n_docs for r in class_table(fit(train)).collect()}
    assert counts == {"AUSTR": 2, "BRAZ": 2, "B c+d": 1}


def test_inventory_opens_no_file(spark, scratch):
    root = os.path.join(scratch, "corpus")
    # Made-up documents; names with signs that URIs would change.
    for rel, text in {"train/A/1": "12345", "train/A/2": "", "test/A/1": "é", "train/50% é+ =/1": "x", "train/A/.h": "x",
                      "train/A/sub/3": "x", "train/loose": "x", "other/A/1": "x"}.items():
        _write(root, rel, text)
    for uri in (root, f"file:{root}", f"file://{root}/"):
        found = {tuple(r) for r in inventory(list_corpus_directory(spark, uri)).collect()}
        assert found == {("train", "A", 2, 1, 5), ("test", "A", 1, 0, 2), ("train", "50% é+ =", 1, 0, 1)}
    assert inventory(list_corpus_directory(spark, f"{scratch}/nothing")).collect() == []


def test_only_repeated_texts_are_shuffled(spark, scratch, monkeypatch):
    rows = [(f"{ROOT}/train/A/{i}", f"text {i}") for i in range(300)]
    spark.createDataFrame(rows + rows[:20] * 3, "path string, text string").write.parquet(f"{scratch}/listing")
    listing = spark.read.parquet(f"{scratch}/listing")
    monkeypatch.setattr(corpus, "MIN_BYTES_PER_CORE", 1)
    once = listing.where(~corpus.maybe_repeated(listing)).collect()
    assert len(once) > 270 and not {tuple(r) for r in once} & set(rows[:20])
    for words in (1 << 10, 1):  # with one word, nearly every path shares a bit with a repeated one
        monkeypatch.setattr(corpus, "REPEAT_WORDS", words)
        docs = corpus.read_corpus(listing, ROOT)
        assert sorted((r.path, r.text) for r in docs.collect()) == sorted(rows)
    # The first part of the union holds the texts listed once; they reach it from the scan without an exchange.
    plan = docs._jdf.queryExecution().sparkPlan().toString()
    first = plan[plan.index("Union"):plan.index("HashAggregate")]
    assert "FileScan" in first and "Exchange" not in first and "text" in first
