"""Class-folder corpora as real files: ``<root>/<set>/<class>/<name>``.

The session's own process sees only the class folders.  Tasks list the files in
them and read their contents, so a tree may hold more files than one process
could name.  Roots are plain paths or URIs of a storage that pyarrow knows
(``file``, ``hdfs``, ``s3``, ``gs``, ``abfs``), reachable from every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.session import fresh_dir
from tallybayes.sources.corpus import SETS, document_columns, is_document
from tallybayes.sources.layouts import save_table

ROWS_PER_BATCH = 10_000
BYTES_PER_BATCH = 16 << 20
BYTES_PER_TASK = 128 << 20


def _storage(root: str) -> tuple[fs.FileSystem, str]:
    """The storage that holds ``root``, and the path there."""
    if root.startswith("file:"):
        root = "/" + root.removeprefix("file:").lstrip("/")
    if "://" not in root:
        return fs.LocalFileSystem(), root.rstrip("/")
    storage, path = fs.FileSystem.from_uri(root)
    return storage, path.rstrip("/")


def list_corpus_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every document of a tree without its contents: ``path, set, label, file_name, doc_id, length``.

    One task lists the files of one class folder.  Zero-byte files are
    documents; hidden files and those in deeper folders aren't.
    """
    storage, base = _storage(root)
    folders = [(found.path,) for name in SETS
               for found in storage.get_file_info(fs.FileSelector(f"{base}/{name}", allow_not_found=True))
               if found.type == fs.FileType.Directory]

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, _ = _storage(root)
        for folder in (name for batch in batches for name in batch.column(0).to_pylist()):
            files = [f for f in storage.get_file_info(fs.FileSelector(folder)) if f.type == fs.FileType.File]
            for start in range(0, len(files), ROWS_PER_BATCH):
                part = files[start:start + ROWS_PER_BATCH]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f.path for f in part], pa.string()), pa.array([f.size for f in part], pa.int64())],
                    ["path", "length"])

    listed = (spark.createDataFrame(folders, "folder string").repartition(max(1, len(folders)))
              .mapInArrow(list_files, "path string, length long"))
    return listed.where(is_document(base)).select(*document_columns(base), "length")


def inventory(files: DataFrame) -> DataFrame:
    """``set, label, n_docs, n_empty, n_bytes``: what each class folder of a listing holds."""
    return files.groupBy("set", "label").agg(
        F.count(F.lit(1)).alias("n_docs"), F.count_if(F.col("length") == 0).alias("n_empty"),
        F.sum("length").alias("n_bytes"))


def read_corpus_directory(spark: SparkSession, root: str) -> DataFrame:
    """Whole documents of a tree of files: ``path, set, label, file_name, doc_id, text``.

    The listing is saved first and dealt to one task per 128 MB of contents.
    Texts are decoded as UTF-8, with a replacement character for other bytes.
    """
    path = fresh_dir(spark, "corpus-listing")
    save_table(list_corpus_directory(spark, root), path)
    files = spark.read.parquet(path)
    total = files.agg(F.sum("length")).first()[0] or 0

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, _ = _storage(root)
        paths, texts, size = [], [], 0
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            with storage.open_input_stream(name) as file:
                content = file.read()
            paths.append(name)
            texts.append(content.decode(errors="replace"))
            size += len(content)
            if size >= BYTES_PER_BATCH or len(paths) >= ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pydict({"path": paths, "text": texts})
                paths, texts, size = [], [], 0
        if paths:
            yield pa.RecordBatch.from_pydict({"path": paths, "text": texts})

    tasks = max(spark.sparkContext.defaultParallelism, total // BYTES_PER_TASK)
    contents = files.select("path").repartition(tasks, "path").mapInArrow(read_files, "path string, text string")
    return contents.select(*document_columns(_storage(root)[1]), "text")
