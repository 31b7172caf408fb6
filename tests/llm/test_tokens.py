"""Token ids, counts and packed sequences equal what the public tokenizer libraries give."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from tallybayes.llm.bpe_tree import TreeEncoder, with_decoded, with_token_ids
from tallybayes.llm.packing import Sequences, hilbert_keys, pack
from tallybayes.llm.token_counts import whole_tokens, with_token_count
from tallybayes.llm.vocabulary import SPLIT_PATTERN, read_vocabulary

from .texts import made_texts


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ranks(spark):
    return read_vocabulary(spark, _file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def model(spark):
    return read_vocabulary(spark, _file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i % 20 else None, t, "x") for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)


def test_both_files_hold_the_same_vocabulary(spark, ranks, model):
    assert ranks.ranks == model.ranks and model.special == {"<|endoftext|>": 50256}
    assert read_vocabulary(spark, "file://" + _file("byte_bpe_50k.json")).ranks == ranks.ranks


def test_ids_equal_the_librarys_and_decode_to_the_text(docs, ranks):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.ranks, special_tokens={})
    rows = with_decoded(with_token_ids(docs, ranks), ranks).collect()
    assert len(rows) == len(made_texts())
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_tree_equals_the_library_on_random_pieces(ranks):
    library = tiktoken.Encoding("test", pat_str=r"(?s).+", mergeable_ranks=ranks.ranks, special_tokens={})
    encoder, rng = TreeEncoder(ranks), random.Random(3)
    for letters in ("ab", "aaaaab", "the andion", " \n\t.,-=é's1€中"):
        for _ in range(500):
            piece = "".join(rng.choices(letters, k=rng.randint(1, 90)))
            assert list(encoder.encode_piece(piece.encode())) == library.encode_ordinary(piece)


def test_counts_equal_the_librarys(docs, model):
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    for row in with_token_count(docs, model).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_whole_tokens_encode_alone(model):
    whole = whole_tokens(model)
    assert " the" in whole and " thethe" not in whole and len(whole) > 40_000


def test_packing_keeps_every_token_once(docs, model):
    library = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    expected = sorted([*library.encode(t or "", add_special_tokens=False).ids, 1] for t in made_texts())
    pieces = pack(docs.drop("token_ids"), model, length=64).collect()
    by_sequence = defaultdict(list)
    for p in pieces:
        by_sequence[p.sequence_id].append(p)
    for members in by_sequence.values():
        members.sort(key=lambda p: p.offset)
        end = 0
        for p in members:
            assert p.offset == end
            end += len(p.token_bytes) // 4
        assert end <= 64 and end & (end - 1) == 0
    ordered = sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
    found, ids = [], []
    for p in ordered:  # the pieces of a document follow one another
        assert p.start == len(ids)
        ids += np.frombuffer(p.token_bytes, "<u4").tolist()
        if len(ids) == p.doc_tokens:
            found.append(ids)
            ids = []
    assert sorted(found) == expected


def test_sequences_without_padding():
    sequences = Sequences(8, 5)
    pieces = [*sequences.add("a", np.arange(5)), *sequences.add("b", np.arange(10)), *sequences.finish()]
    lengths = defaultdict(int)
    for piece in pieces:
        lengths[piece[4]] += len(piece[2]) // 8
    assert dict(lengths) == {5: 8, 6: 4, 7: 2, 8: 1}


@pytest.mark.parametrize("dimensions", [2, 3, 4])
def test_hilbert_neighbours_are_one_step_apart(dimensions):
    points = np.stack(np.meshgrid(*[np.arange(8)] * dimensions), axis=-1).reshape(-1, dimensions)
    keys = hilbert_keys(points, 3)
    assert sorted(keys) == list(range(len(points)))
    steps = np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_empty_table(spark, model, ranks):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert with_decoded(with_token_ids(empty, ranks), ranks).collect() == []
    assert with_token_count(empty, model).collect() == [] and pack(empty, model).collect() == []
