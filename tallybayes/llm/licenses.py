"""Licenses named or quoted in texts, found by votes of short word runs for a place in a template.

Every run of three words is joined with the same run in license templates.  A
match of word i with template word j votes for the diagonal i - j, on which a
copy of the template lies.  Words that were added or left out move the rest of
a copy to a neighbouring diagonal, so neighbours are merged.  A span counts if
enough of the template's words stand in it.  All of it is SQL expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .license_texts import NAMES, NOTICES, PHRASES

RUN = 3
BROADCAST_RUNS = 100_000
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SPANS = "array<struct<label:string,template:int,first:int,last:int,score:double>>"


@dataclass(frozen=True)
class Template:
    """A wording of a license, and the share of its words that a copy must have."""

    label: str
    text: str
    least: float = 1.0


def _templates(wordings: dict[str, list[str]], least: float = 1.0) -> list[Template]:
    return [Template(label, text, least) for label, texts in wordings.items() for text in texts]


TEMPLATES = [*_templates(PHRASES), *_templates(NAMES), *_templates(NOTICES, 0.75)]


def words(text: Column) -> Column:
    """The runs of letters, digits and characters beyond ASCII, with only A-Z in lower case."""
    small = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(F.coalesce(small, F.lit("")), GAP), lambda w: w != "")


def _runs(*leading: Column | str) -> list[Column | str]:
    """The leading columns and one row per run of the column ``words``: its place and words."""
    n = F.greatest(F.size("words") - RUN + 1, F.lit(0))
    starts = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return [*leading, F.inline(F.arrays_zip(starts.alias("place"), *(
        F.slice("words", i + 1, n).alias(f"word{i}") for i in range(RUN))))]


def _template_runs(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """One row per run of three words in a template; it goes to every task if it is small."""
    rows = []
    for number, template in enumerate(templates):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), template.text)
        own = [w for w in re.split(GAP, text) if w]
        if len(own) < RUN:
            raise ValueError(f"a template needs {RUN} words: {template.text!r}")
        rows += [(number, template.label, len(own), template.least, j, *own[j:j + RUN]) for j in range(len(own) - RUN + 1)]
    names = [f"own{i}" for i in range(RUN)]
    found = docs.sparkSession.createDataFrame(
        rows, "template int, label string, size int, least double, j int, " + ", ".join(f"{x} string" for x in names)
    ).withColumn("own_run", F.xxhash64(*names))
    return F.broadcast(found) if len(rows) <= BROADCAST_RUNS else found


def license_spans(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  templates: list[Template] = TEMPLATES) -> DataFrame:
    """Where texts hold wordings of licenses: ``key, text_hash, spans``, for the texts that hold any.

    A span has a ``label``, the number of its ``template``, its ``first`` and
    ``last`` word, and as ``score`` the share of the template's words found
    there (of the span's words, if these are more).  A template that must be
    whole is found only where all its words stand in a row.
    """
    tokens = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("words"))
    runs = tokens.select(*_runs("key", "text_hash")).withColumn("run", F.xxhash64(*(f"word{i}" for i in range(RUN))))
    same = [F.col("run") == F.col("own_run"), *(F.col(f"word{i}") == F.col(f"own{i}") for i in range(RUN))]
    votes = runs.join(_template_runs(docs, templates), same).select(
        "key", "text_hash", "template", "label", "size", "least", "j", (F.col("place") - F.col("j")).alias("diagonal"))
    wording = ["key", "text_hash", "template", "label", "size", "least"]
    diagonals = votes.groupBy(*wording, "diagonal").agg(F.collect_set("j").alias("found"))

    along = Window.partitionBy(*wording).orderBy("diagonal")
    slack = F.floor(F.col("size") * (1 - F.col("least")))
    starts = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > slack, F.lit(True))
    groups = diagonals.withColumn("starts", starts.cast("int")).withColumn("copy", F.sum("starts").over(along))
    of_template = F.array_distinct(F.flatten(F.transform(
        F.flatten(F.collect_list("found")), lambda j: F.sequence(j, j + RUN - 1))))
    spans = groups.groupBy(*wording, "copy").agg(
        F.size(of_template).alias("n_found"),
        F.min(F.col("diagonal") + F.array_min("found")).alias("first"),
        F.max(F.col("diagonal") + F.array_max("found") + RUN - 1).alias("last"))
    score = F.col("n_found") / F.greatest("size", F.col("last") - F.col("first") + 1)
    span = F.struct("label", "template", "first", "last", "score")
    return (spans.withColumn("score", score).where("score >= least").groupBy("key", "text_hash")
            .agg(F.sort_array(F.collect_list(span)).cast(SPANS).alias("spans")).withColumnRenamed("key", key))


def with_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  templates: list[Template] = TEMPLATES) -> DataFrame:
    """Per document ``key, n_words, spans``: its number of words and the wordings of licenses in it.

    ``license_spans`` describes the spans; without any, the array is empty.
    Null and empty texts have no words.  Every row gives one row, also repeated
    ones and those with a null or repeated key.  Other columns don't matter.
    """
    found = license_spans(docs, key, text, templates).withColumnsRenamed({key: "found_key", "text_hash": "found_hash"})
    counted = docs.select(key, F.xxhash64(text).alias("text_hash"), F.size(words(F.col(text))).cast("long").alias("n_words"))
    same = F.col(key).eqNullSafe(F.col("found_key")) & (F.col("text_hash") == F.col("found_hash"))
    return counted.join(found, same, "left").select(
        key, "n_words", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
