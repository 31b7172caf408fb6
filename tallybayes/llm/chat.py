"""Collapsing logged chat snapshots and rendering what remains.

Logs often hold a conversation several times, each time a few turns longer.
Every turn gets a hash of the conversation up to it.  A conversation whose last
hash occurs as an inner hash of another is a prefix of that one and goes; of
equal conversations the first stays.

Turns stay rows of their own throughout, so one conversation may hold a large
part of a log.  Only Spark's own expressions and joins are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.evaluation import with_position

#: Turns that are hashed, and rendered, as one group.
PART_TURNS = 1024


def _numbered(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    """``id, role, text, digest, place, n_turns``: every turn with its place from 0 in its conversation."""
    said = (turns.where(F.col(key).isNotNull())
            .select(F.col(key).alias("id"), F.col(turn).alias("turn"),
                    F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"))
            .withColumn("digest", F.sha2(F.concat(F.sha2("role", 256), F.sha2("text", 256)), 256)))
    placed = with_position(said, ["id", "turn", "digest"])
    extents = placed.groupBy("id").agg(F.min("position").alias("first"), F.count("*").alias("n_turns"))
    return placed.join(extents, "id").select("id", "role", "text", "digest", "n_turns",
                                             (F.col("position") - F.col("first")).alias("place"))


def _part(place: Column) -> Column:
    return F.floor(place / PART_TURNS)


def _prefix_hashes(numbered: DataFrame) -> DataFrame:
    """``id, last, prefix``: for every turn the hash of the conversation up to it, and whether it is the last.

    A prefix hash is two running sums of 64-bit hashes of the turns with their
    places.  Sums run within parts of a conversation; each part then adds what
    the parts before it sum up to.
    """
    hashed = lambda *salt: F.xxhash64("digest", "place", *map(F.lit, salt)).cast("decimal(20,0)")
    marked = numbered.select("id", "place", _part(F.col("place")).alias("part"), hashed().alias("a"),
                             hashed("second").alias("b"), (F.col("place") == F.col("n_turns") - 1).alias("last"))
    so_far = Window.partitionBy("id", "part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (marked.groupBy("id", "part").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
              .select("id", "part", F.sum("a").over(earlier).alias("a_before"), F.sum("b").over(earlier).alias("b_before"))
              .where("part > 0"))
    total = lambda own, others: (F.col(own) + F.coalesce(F.col(others), F.lit(0))).cast("decimal(38,0)").alias(own)
    return (marked.withColumns({"a": F.sum("a").over(so_far), "b": F.sum("b").over(so_far)})
            .join(before, ["id", "part"], "left")
            .select("id", "last", F.struct(total("a", "a_before"), total("b", "b_before")).alias("prefix")))


def maximal_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                          text: str = "text") -> DataFrame:
    """``key, place, role, text, n_turns``: the turns of every conversation that is no prefix of a longer one.

    ``place`` counts a conversation's turns from 0 in the order of turn numbers
    (null first; a number that occurs twice is ordered by a digest of role and
    text).  The numbers don't matter for whether conversations agree; null
    roles and texts count as empty.  Rows with a null key are left out.  Of
    equal conversations, the one with the smallest key stays.
    """
    numbered = _numbered(turns, key, turn, role, text)
    hashes = _prefix_hashes(numbered)
    inner = hashes.where("not last").select("prefix").distinct()
    kept = (hashes.where("last").groupBy("prefix").agg(F.min("id").alias("id"))
            .join(inner, "prefix", "left_anti").select("id"))
    return numbered.join(kept, "id", "left_semi").select(
        F.col("id").alias(key), "place", "role", "text", "n_turns")


def rendered(conversations: DataFrame, key: str = "conv_id", column: str = "chat") -> DataFrame:
    """``key, part, n_parts, n_turns, chat``: conversations in ChatML, each turn between ``<|im_start|>role`` and
    ``<|im_end|>``.

    A row holds one of the conversation's ``n_parts`` parts, counted from 0, of
    up to 1024 turns each; joined in order they are the whole.  ``n_turns``
    counts all of the conversation's turns.  Marks
    inside a turn's own text are broken up by a space, so that no text can
    pretend to be another turn.
    """
    said = F.concat(F.lit("<|im_start|>"), _unmarked("role"), F.lit("\n"), _unmarked("text"), F.lit("<|im_end|>\n"))
    n_parts = F.ceil(F.col("n_turns") / PART_TURNS).alias("n_parts")
    return (conversations.select(key, "place", _part(F.col("place")).alias("part"), "n_turns", said.alias("said"))
            .groupBy(key, "part", "n_turns").agg(F.array_sort(F.collect_list(F.struct("place", "said"))).alias("turns"))
            .select(key, "part", n_parts, "n_turns", F.array_join("turns.said", "").alias(column)))


def _unmarked(text: str) -> Column:
    return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "< |$1|>")
