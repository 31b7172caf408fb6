"""Class-folder corpora.

A corpus lives under a root as ``<root>/<set>/<class>/<name>``: ``<set>`` is
``train`` or ``test``, the class folder name is the label and every regular
file exactly one level below a class folder is one document.  A listing table
has one row per file entry seen (``path``, ``text`` and file metadata); the
same path may be listed more than once, always with identical content.

Everything that only needs paths works on the ``path`` column alone, so Spark
prunes ``text`` from the scan.  Only the texts of paths that may be listed more
than once are shuffled, to drop their copies.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SETS = ("train", "test")

# File statuses, in the order in which they are checked.
OUTSIDE, UNLABELLED, NESTED, HIDDEN, UNREADABLE, EMPTY, OK = (
    "outside", "unlabelled", "nested", "hidden", "unreadable", "empty", "ok")
DOCUMENT_STATUSES = (OK, EMPTY, UNREADABLE)

REPEAT_WORDS = 1 << 16  # 64 bits each
# A file of less is often one row group, which one task reads.
MIN_BYTES_PER_CORE = 32 << 20


def _prefix(root: str) -> str:
    return root.rstrip("/") + "/"


def path_parts(root: str, path: Column | str = "path") -> dict[str, Column]:
    """Expressions that parse a listed path under ``root``.

    Returns ``set`` (null outside the train and test folders), ``depth`` (the
    number of segments below the set folder), ``label``, ``file_name`` and
    ``doc_id`` (``<label>/<file_name>``).  ``label`` and ``file_name`` are
    only meaningful when ``depth`` is 2.
    """
    p = F.col(path) if isinstance(path, str) else path
    prefix = _prefix(root)
    set_col = F.lit(None).cast("string")
    for s in reversed(SETS):
        set_col = F.when(p.startswith(prefix + s + "/"), F.lit(s)).otherwise(set_col)
    rest = F.substr(p, F.lit(len(prefix) + 1))
    rest = F.substr(rest, F.locate("/", rest) + 1)
    segments = F.split(rest, "/", -1)
    label = F.element_at(segments, 1)
    file_name = F.element_at(segments, -1)
    return {
        "set": set_col,
        "depth": F.size(segments),
        "label": label,
        "file_name": file_name,
        "doc_id": F.concat(label, F.lit("/"), file_name),
    }


def path_status(root: str, path: Column | str = "path") -> Column:
    """The structural status of a path: outside, unlabelled, nested, hidden or None.

    None means the path names a document; its content decides between ok,
    empty and unreadable.
    """
    parts = path_parts(root, path)
    return (F.when(parts["set"].isNull(), F.lit(OUTSIDE))
            .when(parts["depth"] == 1, F.lit(UNLABELLED))
            .when(parts["depth"] >= 3, F.lit(NESTED))
            .when(parts["file_name"].startswith(".") | parts["file_name"].startswith("_"),
                  F.lit(HIDDEN)))


def is_document(root: str, path: Column | str = "path") -> Column:
    """True where ``path`` is a document of the corpus under ``root``.

    Written so that Parquet can prune on the root prefix before parsing.
    """
    p = F.col(path) if isinstance(path, str) else path
    return p.startswith(_prefix(root)) & path_status(root, p).isNull()


def in_sets(root: str, sets: tuple[str, ...], path: Column | str = "path") -> Column:
    """True where ``path`` lies in one of the set folders; Parquet prunes on these prefixes."""
    p = F.col(path) if isinstance(path, str) else path
    return reduce(or_, (p.startswith(f"{_prefix(root)}{s}/") for s in sets))


def validate_corpus(listing: DataFrame, root: str) -> DataFrame:
    """One row per distinct listed path: ``path, n_listed, status``.

    ``status`` is the first of outside, unlabelled, nested, hidden,
    unreadable (null text), empty (text ``''``) and ok that applies.  Only the
    path and two flags derived from ``text`` cross the shuffle.
    """
    flagged = listing.select(
        "path",
        F.col("text").isNull().alias("is_null"),
        (F.col("text") == "").alias("is_empty"))
    per_path = flagged.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_listed"),
        F.max("is_null").alias("is_null"),
        F.max("is_empty").alias("is_empty"))
    status = F.coalesce(
        path_status(root),
        F.when(F.col("is_null"), F.lit(UNREADABLE))
         .when(F.col("is_empty"), F.lit(EMPTY))
         .otherwise(F.lit(OK)))
    return per_path.select("path", "n_listed", status.alias("status"))


def fills_cores(table: DataFrame) -> bool:
    """Whether a table's files are large enough for every core to read a part of them."""
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size >= MIN_BYTES_PER_CORE * table.sparkSession.sparkContext.defaultParallelism


def maybe_repeated(paths: DataFrame) -> Column:
    """True where ``path`` occurs more than once in ``paths``, and for few other paths.

    Repeated paths set bits in a map of a fixed size, which is one value of the
    query.  A path that shares its bit with a repeated one counts as repeated
    too; with many more repeated paths than bits, all do.
    """
    place = F.pmod(F.xxhash64("path"), F.lit(64 * REPEAT_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = (paths.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select(F.floor(place / 64).alias("id"), bit.alias("bits")).groupBy("id").agg(F.bit_or("bits").alias("bits")))
    every = paths.sparkSession.range(REPEAT_WORDS).join(words, "id", "left")
    table = every.select(F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))["bits"])
    return F.getbit(F.get(table.scalar(), F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1


def document_columns(root: str) -> list[Column]:
    """``path, set, label, file_name, doc_id`` from a path below ``root``."""
    parts = path_parts(root)
    return [F.col("path"), parts["set"].alias("set"), parts["label"].alias("label"),
            parts["file_name"].alias("file_name"), parts["doc_id"].alias("doc_id")]


def list_corpus(listing: DataFrame, root: str, sets: tuple[str, ...] = SETS) -> DataFrame:
    """Documents without their contents: ``path, set, label, file_name, doc_id``.

    One row per distinct document path; empty and unreadable files are kept.
    """
    docs = (listing.select("path")
            .where(in_sets(root, sets) & is_document(root))
            .distinct())
    return docs.select(*document_columns(root))


def read_corpus(listing: DataFrame, root: str, sets: tuple[str, ...] = SETS,
                extra: tuple[str, ...] = (), text: bool = True) -> DataFrame:
    """Whole documents: ``path, set, label, file_name, doc_id, text`` (plus ``extra`` columns).

    Without ``text``, that column is neither read nor returned.

    Text is kept exactly as stored; unreadable files keep a null text.  Copies
    of a path are identical rows.  Texts listed once pass without a shuffle;
    a hash ``distinct`` drops the copies of the others, and copies meet
    map-side first, so a path listed very many times does not load one task.
    A table too small to be read by all cores at once is shuffled as a whole,
    which spreads it over them.
    """
    kept = [*(["text"] if text else []), *extra]
    docs = listing.select("path", *kept).where(in_sets(root, sets) & is_document(root))
    if text and fills_cores(listing):
        repeated = maybe_repeated(listing.select("path").where(in_sets(root, sets) & is_document(root)))
        docs = docs.where(~repeated).union(docs.where(repeated).distinct())
    else:
        docs = docs.distinct()
    return docs.select(*document_columns(root), *kept)


def dedupe_listing(listing: DataFrame) -> DataFrame:
    """One row per distinct path with all its columns and ``n_copies``.

    Copies of a path are identical rows, so grouping by every column is
    grouping by path, done with a hash aggregate and map-side counting.
    """
    return listing.groupBy(*listing.columns).agg(F.count(F.lit(1)).alias("n_copies"))


def path_collisions(documents: DataFrame) -> DataFrame:
    """Base names shared by several document paths of one set.

    Outputs keyed by base name alone would merge these documents.
    """
    return (documents.groupBy("set", "file_name")
            .agg(F.count(F.lit(1)).alias("n_paths"),
                 F.array_sort(F.collect_set("label")).alias("labels"))
            .where(F.col("n_paths") >= 2))
