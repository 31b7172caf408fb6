"""Near-copy groups equal those of comparing all pairs."""

import random

import xxhash

from tallybayes.llm.components import components
from tallybayes.llm.simhash import fingerprint, links, near_copies

from .texts import made_texts


def _plain_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    words = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(keys, linked):
    parent = {k: k for k in keys}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a, b in linked:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {k: root(k) for k in keys}


def test_fingerprint():
    for text in made_texts():
        assert fingerprint(text or "") & (1 << 64) - 1 == _plain_fingerprint(text)


def test_links_equal_all_pairs(spark):
    rng = random.Random(5)
    values = {rng.getrandbits(64) for _ in range(150)} | {0, (1 << 64) - 1}
    for v in sorted(values):
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                v ^= 1 << bit
            values.add(v)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in sorted(values)]
    table = spark.createDataFrame(signed + signed[:9], "f long")
    for distance in (0, 1, 2, 3, 4, 7):
        expected = {(a, b) for (a,) in signed for (b,) in signed
                    if a < b and bin((a ^ b) & (1 << 64) - 1).count("1") <= distance}
        assert {tuple(r) for r in links(table, distance).collect()} == expected


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(100, 170)] + [(5, i) for i in range(20, 90)] + [(3, 3), (7, None), (2, 5), (2, 5)]
    found = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    real = [(a, b) for a, b in pairs if b is not None and a != b]
    expected = _groups({x for p in real for x in p}, real)
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def test_groups_equal_all_pairs(spark):
    rng = random.Random(9)
    texts = made_texts()
    base = " ".join(f"w{rng.randint(0, 99)}" for _ in range(3000))
    texts += [base, base.upper(), base + " more", base.replace("w1 ", "other ", 1), base]
    rows = [(i + 3, t, "clash") for i, t in enumerate(texts)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    marks = {i: _plain_fingerprint(t) for i, t, _ in rows}
    linked = [(a, b) for a in marks for b in marks if a < b and bin(marks[a] ^ marks[b]).count("1") <= 2]
    expected = _groups(marks, linked)
    assert {r.doc_id: r.component_id for r in found} == expected and len(found) == len(rows)
    assert len({expected[i] for i in list(marks)[-5:]}) == 1


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
