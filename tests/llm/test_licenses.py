"""Phrases are found wherever their words stand in a row, and notices also when reworded a little."""

import random
import re

from tallybayes.llm.license_texts import NOTICES, PHRASES
from tallybayes.llm.licenses import TEMPLATES, Template, license_spans, with_licenses

from .texts import made_texts


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_places(text, phrase):
    own, asked = plain_words(text), plain_words(phrase)
    return [i for i in range(len(own)) if own[i:i + len(asked)] == asked]


def _docs(spark, texts):
    return spark.createDataFrame([(i if i % 9 else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words string").repartition(3)


def _licensed_texts():
    rng = random.Random(6)
    bits = ["under", "the MIT", "license", "Apache License,", "version 2.0", "version 2", "CC BY-NC", "cc", "by", "nc",
            "under the MIT license.", "é", "GNU General Public License, version 3"]
    return [" ".join(rng.choices(bits, k=rng.randint(1, 60))) for _ in range(60)]


def test_phrases_equal_a_plain_scan(spark):
    texts = _licensed_texts() + made_texts() + ["CC BY NC " * 3000, "cc by \N{KELVIN SIGN} nc", "under the mit license"]
    whole = [t for t in TEMPLATES if t.least == 1]
    found = with_licenses(_docs(spark, texts), templates=whole).collect()
    plain = [(i if i % 9 else None, len(plain_words(text)), sorted(
        (t.label, n, i, i + len(plain_words(t.text)) - 1, 1.0) for n, t in enumerate(whole) for i in plain_places(text, t.text)))
        for i, text in enumerate(texts)]
    assert sorted(map(str, plain)) == sorted(str((r.doc_id, r.n_words, [tuple(s) for s in r.spans])) for r in found)


def test_reworded_notices(spark):
    notice = NOTICES["mit"][0].split()
    added = notice[:30] + ["some", "new", "words"] + notice[30:]
    left_out = notice[:20] + notice[24:60] + ["changed"] + notice[61:]
    short = notice[:30]
    prose = "word after word".split()
    texts = [" ".join(x) for x in (prose + added + prose, left_out + prose + added, short, prose, notice)]
    found = {r.doc_id: r.spans for r in with_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
             .collect()}
    assert [(s.label, s.first) for s in found[0]] == [("mit", 3)] and 0.75 < found[0][0].score < 1
    assert [s.label for s in found[1]] == ["mit", "mit"]
    assert found[2] == found[3] == []
    assert [(s.label, s.score) for s in found[4]] == [("mit", 1.0)]


def test_every_template_finds_itself(spark):
    docs = spark.createDataFrame([(i, t.text) for i, t in enumerate(TEMPLATES)], "doc_id long, text string")
    for row in license_spans(docs).collect():
        assert any(s.template == row.doc_id and s.score == 1 for s in row.spans)
    assert license_spans(docs).count() == len(TEMPLATES)


def test_own_templates_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "All rights reserved by us")], "doc_id long, text string")
    found = license_spans(docs, templates=[Template("closed", "all rights reserved")]).first()
    assert [tuple(s) for s in found.spans] == [("closed", 0, 0, 2, 1.0)]
    assert with_licenses(docs.limit(0)).collect() == []
    assert set(PHRASES) == {t.label for t in TEMPLATES[:3]}
