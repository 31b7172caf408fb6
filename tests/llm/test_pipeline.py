"""The stages drop, thin out, clean and pack documents.  The credential is made up for the test."""

import os

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer


def test_run(spark, scratch):
    clean = [" ".join(f"word{i}x{j} and" for j in range(60)) for i in range(20)]
    secret = clean[0].replace("x", "y") + " password: Zq81kfLm02"
    texts = [*clean, clean[3], clean[4] + "", secret, None, "", "too short", "# $ % " * 60]
    rows = [(i, t, "en", "s", len(t or ""), "clash") for i, t in enumerate(texts)] + [(0, clean[0], "en", "s", 1, "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).orderBy("sequence_id", "offset").collect()
    ids = np.concatenate([np.frombuffer(p.token_bytes, "<u4") for p in pieces])
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = [library.decode(part.tolist()) for part in np.split(ids, np.flatnonzero(ids == 1) + 1) if len(part)]
    cleaned = secret.replace("password: Zq81kfLm02", "[secret]")
    assert sorted(p.rstrip('"') for p in packed) == sorted([*clean, cleaned])


def test_stages_keep_the_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, failed_rule string, secrets string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.schema == docs.schema and result.collect() == []
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").collect() == []
