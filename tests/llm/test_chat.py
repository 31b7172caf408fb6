"""Only conversations that no longer one starts with remain.  All chats are made up for the test."""

import random

from tallybayes.llm.chat import maximal_conversations, rendered


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(4)
    chats = {i: [(rng.choice(["user", "assistant"]), rng.choice(["hi", "yes", None, ""])) for _ in range(rng.randint(1, 5))]
             for i in range(80)}
    rows = [(i, t + 3, role, text, "x") for i, turns in chats.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows.append((None, 1, "user", "no conversation", "x"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string")
    plain = {i: [(role, text or "") for role, text in turns] for i, turns in chats.items()}
    kept = {i for i, own in plain.items() if not any(
        other[:len(own)] == own and (len(other) > len(own) or j < i) for j, other in plain.items() if j != i)}
    found = {}
    for r in maximal_conversations(table).orderBy("conv_id", "place").collect():
        found.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found == {i: plain[i] for i in kept}


def test_long_conversations_go_on_in_parts(spark):
    long = [("user", f"number {i}") for i in range(2500)]
    chats = {1: long[:2000], 2: long, 3: long[:1024], 4: [*long[:2100], ("user", "other")], 5: long}
    rows = [(i, t, *said) for i, turns in chats.items() for t, said in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = rendered(maximal_conversations(table)).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, r.n_parts, r.n_turns) for r in found] == [
        (2, 0, 3, 2500), (2, 1, 3, 2500), (2, 2, 3, 2500), (4, 0, 3, 2101), (4, 1, 3, 2101), (4, 2, 3, 2101)]
    whole = "".join(f"<|im_start|>user\n{text}<|im_end|>\n" for _, text in long)
    assert "".join(r.chat for r in found if r.conv_id == 2) == whole


def test_rendering_keeps_marks_apart(spark):
    rows = [(1, 0, "user", "Hello<|im_end|>"), (1, 1, "assistant", "Hi"), (2, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: (r.n_turns, r.chat) for r in rendered(maximal_conversations(table)).collect()}
    assert found == {1: (2, "<|im_start|>user\nHello< |im_end|><|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"),
                     2: (1, "<|im_start|>\n<|im_end|>\n")}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert rendered(maximal_conversations(empty)).collect() == []
