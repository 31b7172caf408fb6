"""Patterns find what Python's regular expressions find; random strings are told from words.

All credentials here are made up for the tests.
"""

import base64
import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tallybayes.llm.secrets import ENCODINGS, discovery_limits, redacted, with_secrets

from .texts import made_texts

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS, HEX = re.compile("AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")


def _key(i, encode=base64.b64encode, size=30):
    return encode(hashlib.shake_256(str(i).encode()).digest(size)).decode().rstrip("=")


def _plain(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text) if len(m[0]) >= 32]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


TEXTS = [
    *made_texts(12), "token=token: abcdefgh1234", "Password = 'hunter2'; passwd:\"longer-value==\" é 日本 api_key=0123456789",
    "AKIAAKIA1234567890 AKIA12345 xAKIAABCDEFGHIJKL", "f" * 31 + " " + "0a" * 16 + "g" + "9f" * 40,
    "é" * 50 + " secret: " + "z" * 8 + "\nAPIKEY = ABCDEFGHIJ token", " ".join(f"token={i:08d}x" for i in range(1500)),
    "a_very_long_variable_name_for_the_test and Donaudampfschifffahrtsgesellschaft",
]


def test_patterns(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "id int, text string, secrets string")
    for row in with_secrets(docs).collect():
        assert [tuple(s) for s in row.secrets if s.kind != "random"] == _plain(row.text)
        assert row.id < len(TEXTS) - 1 or not row.secrets


def test_random_strings_are_found_and_words_left_alone(spark):
    keys = [_key(i) for i in range(60)] + [_key(i, base64.b32encode, 40) for i in range(20)]
    words = ["internationalisation", "a_very_long_variable_name_for_the_test", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "12345678901234567890123456789012",
             "Donaudampfschifffahrtsgesellschaftskapitaen", "com/example/project/module/ClassNameFactory"] * 10
    docs = spark.createDataFrame([(x, f"see {x} here") for x in keys + words], "item string, text string")
    found = {r.item: [s for s in r.secrets if s.kind == "random"] for r in with_secrets(docs).collect()}
    assert sum(bool(found[k]) for k in keys) >= 0.9 * len(keys)
    assert not any(found[w] for w in words)


def test_random_strings_of_every_encoding_and_length_are_found(spark):
    rng = random.Random(3)
    keys = [(alphabet, n, "".join(rng.choices(alphabet, k=n)))
            for _, alphabet in ENCODINGS for n in (20, 26, 32, 40, 64) for _ in range(20)]
    words = [("", 0, "_".join(rng.choices(["value", "Of", "the", "network", "Zeitschrift", "2019", "index", "quality"], k=k)))
             for k in (6, 7, 8, 9, 10) for _ in range(100)]
    docs = spark.createDataFrame([(a, n, f"see {x} here") for a, n, x in keys + words], "alphabet string, n int, text string")
    found = Counter((r.alphabet, r.n) for r in with_secrets(docs).collect() if any(s.kind == "random" for s in r.secrets))
    assert found["", 0] == 0
    assert all(found[alphabet, n] >= 16 for alphabet, n, _ in keys), found


def test_redaction(spark):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    for row in with_secrets(docs).withColumn("clean", redacted(F.col("text"), F.col("secrets"))).collect():
        if not row.secrets:
            assert row.clean == row.text
            continue
        hidden = {i for s in row.secrets for i in range(s.start, s.end)}
        visible = [c for i, c in enumerate(row.text) if i not in hidden]
        assert row.clean.replace("[secret]", "") == "".join(visible) and "[secret]" in row.clean


def test_empty_table(spark):
    assert with_secrets(spark.createDataFrame([], "text string")).collect() == []


def test_strings_that_fail_the_battery_count_as_tests(spark):
    keys = [(f"see {_key(i)} here",) for i in range(20)]
    names = [("aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa",)] * 5000
    alone, among = (discovery_limits(spark.createDataFrame(rows, "text string"), rate=1e-5)
                    for rows in (keys, keys + names))
    assert 0 < sum(among) < sum(alone)
