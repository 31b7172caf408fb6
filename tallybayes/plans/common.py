"""Table access and model persistence shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators.model import Model, class_doc_counts, class_term_counts, tokenized
from tallybayes.sources import corpus as corpus_src
from tallybayes.sources.layouts import save_table

# Root of the class-folder corpus as its paths appear in the listing table.
NEWSWIRE_ROOT = "/corpora/newswire"
TEST_PREFIX = NEWSWIRE_ROOT + "/test/"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus listing table (``corpus_files``)."""
    return table(spark, tables_dir, "corpus_files")


def documents(spark: SparkSession, tables_dir: str, sets: tuple[str, ...],
              extra: tuple[str, ...] = ()) -> DataFrame:
    """Tokenised corpus documents of ``sets``: read_corpus columns plus ``tokens``."""
    docs = corpus_src.read_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT, sets, extra)
    return tokenized(docs, "lines")


def training_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents(spark, tables_dir, ("train",))


def test_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test documents keyed by ``doc_id`` (unique within the test set) with ``tokens``.

    ``doc_id`` is never null; saying so lets every branch of a plan read the
    same de-duplicated documents, so Spark reuses that shuffle.
    """
    return (documents(spark, tables_dir, ("test",)).where(F.col("doc_id").isNotNull())
            .select("path", "doc_id", "label", "tokens"))


def save_model(model: Model, path: str) -> None:
    """Save both count tables as Parquet below ``path``; an existing model is refused."""
    save_table(model.class_counts, f"{path}/class_counts")
    save_table(model.term_counts, f"{path}/term_counts")


def load_model(spark: SparkSession, path: str, group: tuple[str, ...] = ()) -> Model:
    """A saved model; a missing path raises an error."""
    return Model(spark.read.parquet(f"{path}/class_counts"),
                 spark.read.parquet(f"{path}/term_counts"), group)


def train_and_save(spark: SparkSession, tables_dir: str, path: str) -> Model:
    """Train on the training corpus, save the model and return it read back from storage.

    Class counts need only paths, so that pass reads no text.  Reading the
    model back cuts the lineage: later stages depend on the saved tables,
    not on re-running the corpus aggregation after a lost executor.
    """
    train_paths = corpus_src.list_corpus(listing(spark, tables_dir), NEWSWIRE_ROOT, ("train",))
    model = Model(class_doc_counts(train_paths), class_term_counts(training_documents(spark, tables_dir)))
    save_model(model, path)
    return load_model(spark, path)


def test_path(doc_id_col: str = "doc_id"):
    """The full path of a test document from its ``doc_id``."""
    return F.concat(F.lit(TEST_PREFIX), F.col(doc_id_col))
