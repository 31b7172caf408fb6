"""The plain-text layouts of saved model and evaluation files.

=================  =============================  ============================
File               Line                           Table
=================  =============================  ============================
class counts       ``label<TAB>n_docs``            ``label, n_docs``
term counts        ``label,term<TAB>n``            ``label, term, n``
predictions        ``doc<TAB>predicted``           ``file_name, predicted``
label pairs        ``actual<SPACE>predicted``      ``actual, predicted``
=================  =============================  ============================

Parsers take a DataFrame of lines (``line`` plus whatever identifies it) and
keep only valid lines; ``export_problems`` names what is wrong with the rest.
One trailing carriage return is removed before parsing.  Counts are 64-bit:
one or more ASCII digits with a value below 2^63.

Writers sort globally, write with Spark's text writer (which neither quotes
nor trims, unlike CSV), refuse an existing output and fail the write on a
value the layout cannot hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybayes.operators.evaluation import with_position
from tallybayes.operators.sampling import rank_within

# ``(?s)`` lets '.' cross a stray line break; ``\A``/``\z`` anchor the whole line.
_LAST_TAB = r"(?s)\A(.*)\t([^\t]*)\z"
_DIGITS = r"\A[0-9]+\z"
_PAIR = r"(?s)\A([^ ]+) ([^ ]+)\z"


def clean_line(line: Column | str = "line") -> Column:
    """The line without one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def _split_last_tab(line: Column) -> tuple[Column, Column, Column]:
    has_tab = F.instr(line, "\t") > 0
    return (has_tab, F.regexp_extract(line, _LAST_TAB, 1), F.regexp_extract(line, _LAST_TAB, 2))


def _count(text: Column) -> Column:
    """The count as a long, or NULL when it is not ASCII digits below 2^63."""
    return F.when(text.rlike(_DIGITS), text.try_cast("long"))


def _export_fields(lines: DataFrame) -> DataFrame:
    line = clean_line("line")
    has_tab, key, count_text = _split_last_tab(line)
    comma = F.instr(key, ",")
    return lines.select(
        "*",
        line.alias("_line"), has_tab.alias("_has_tab"), key.alias("_key"),
        _count(count_text).alias("_count"),
        (comma > 0).alias("_has_comma"),
        F.when(comma > 0, F.substring(key, F.lit(1), comma - 1)).alias("_tc_label"),
        F.when(comma > 0, F.substr(key, comma + 1)).alias("_tc_term"))


def parse_class_counts(lines: DataFrame) -> DataFrame:
    """``label, n_docs`` from class-count lines; a label on several lines is summed."""
    f = _export_fields(lines)
    valid = f.where(F.col("_has_tab") & F.col("_count").isNotNull() & (F.col("_key") != ""))
    return valid.groupBy(F.col("_key").alias("label")).agg(F.sum("_count").cast("long").alias("n_docs"))


def parse_term_counts(lines: DataFrame) -> DataFrame:
    """``label, term, n`` from term-count lines.

    The label ends at the first comma of the key, the count follows the last
    tab; terms keep spaces, '@' and commas.
    """
    f = _export_fields(lines)
    valid = f.where(F.col("_has_tab") & F.col("_count").isNotNull() & F.col("_has_comma")
                    & (F.col("_tc_label") != "") & (F.col("_tc_term") != ""))
    return (valid.groupBy(F.col("_tc_label").alias("label"), F.col("_tc_term").alias("term"))
            .agg(F.sum("_count").cast("long").alias("n")))


def _checked_fields(lines: DataFrame, kind_col: str) -> DataFrame:
    """Lines of both layouts with their ``_label`` and the first ``reason`` why they are invalid, or null."""
    f = _export_fields(lines)
    is_terms = F.col(kind_col) == "term_counts"
    label = F.when(is_terms, F.col("_tc_label")).otherwise(F.col("_key"))
    reason = (F.when(F.col("_line").rlike(r"\A\s*\z"), F.lit("blank"))
              .when(~F.col("_has_tab"), F.lit("no_tab"))
              .when(F.col("_count").isNull(), F.lit("bad_count"))
              .when(is_terms & ~F.col("_has_comma"), F.lit("no_comma"))
              .when(label == "", F.lit("empty_label"))
              .when(is_terms & (F.col("_tc_term") == ""), F.lit("empty_term")))
    return f.withColumns({"_label": label, "reason": reason})


def export_problems(lines: DataFrame, kind_col: str = "export") -> DataFrame:
    """Invalid class-count and term-count lines with the first ``reason`` that applies.

    ``lines`` has ``line`` and a column naming the layout (``class_sum`` or
    ``term_counts``); every other column is kept.  Reasons, in order: blank,
    no_tab, bad_count, no_comma (term counts), empty_label, empty_term (term
    counts).  Valid lines give no row.
    """
    return _checked_fields(lines, kind_col).select(*lines.columns, "reason").where(F.col("reason").isNotNull())


def model_sizes(lines: DataFrame, kind_col: str = "export") -> DataFrame:
    """Size of a text model per class: ``label, n_rows, n_terms, n_bytes`` of its valid term-count lines.

    A class that has only a class-count line gets zeros.  Bytes are those of
    the lines as stored, with one more each for the line feed.
    """
    is_terms = F.col(kind_col) == "term_counts"
    per_term = (_checked_fields(lines, kind_col).where(F.col("reason").isNull())
                .groupBy(F.col("_label").alias("label"), F.when(is_terms, F.col("_tc_term")).alias("term"))
                .agg(F.count_if(is_terms).alias("n"),
                     F.sum(F.when(is_terms, F.octet_length("line") + 1).otherwise(0)).alias("bytes")))
    return per_term.groupBy("label").agg(F.sum("n").alias("n_rows"), F.count("term").alias("n_terms"),
                                         F.sum("bytes").alias("n_bytes"))


def parse_predictions(lines: DataFrame) -> DataFrame:
    """``file_name, predicted`` plus the input's other columns; lines without a tab are dropped.

    An empty class (no winner in that run) becomes NULL.
    """
    line = clean_line("line")
    has_tab, name, predicted = _split_last_tab(line)
    keep = [c for c in lines.columns if c != "line"]
    return (lines.where(has_tab)
            .select(*keep, name.alias("file_name"),
                    F.when(predicted != "", predicted).alias("predicted")))


def label_pair_fields(line: Column) -> tuple[Column, Column, Column]:
    """``(valid, actual, predicted)`` for a pair line: exactly one space, text on both sides."""
    valid = line.rlike(_PAIR)
    return valid, F.regexp_extract(line, _PAIR, 1), F.regexp_extract(line, _PAIR, 2)


def parse_label_pairs(lines: DataFrame) -> DataFrame:
    """``actual, predicted`` plus the input's other columns, for valid pair lines only."""
    valid, actual, predicted = label_pair_fields(clean_line("line"))
    keep = [c for c in lines.columns if c != "line"]
    return lines.where(valid).select(*keep, actual.alias("actual"), predicted.alias("predicted"))


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of every file under ``path``, split at line feeds: ``source_file, block, row, line``.

    ``block`` and ``row`` give the order within a file.  Large files are read by several tasks.
    """
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The numbered lines of every file under ``path``: ``source_file, line_no, line``.

    A final line feed does not start an empty line.
    """
    return (rank_within(file_lines(spark, path), ["source_file"], ["block", "row"], "line_no")
            .select("source_file", F.col("line_no").cast("int").alias("line_no"), "line"))


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a written output, numbered over its files in file-name order."""
    return with_position(file_lines(spark, path), ["source_file", "block", "row"], "line_no").select("line_no", "line")


def _guard(value: Column, bad: Column, message: str) -> Column:
    return F.when(bad, F.raise_error(F.lit(message))).otherwise(value)


def _contains_any(c: Column, chars: str) -> Column:
    cond = F.lit(False)
    for ch in chars:
        cond = cond | (F.instr(c, ch) > 0)
    return F.coalesce(cond, F.lit(False))


def _write_sorted(lines: DataFrame, sort_key: Column, path: str) -> None:
    (lines.orderBy(sort_key).select("value")
     .write.mode("errorifexists").text(path))


def write_class_counts(counts: DataFrame, path: str) -> None:
    """``label<TAB>n_docs`` lines ordered by label in byte order."""
    bad = _contains_any(F.col("label"), "\t\n\r")
    line = F.concat_ws("\t", "label", F.col("n_docs").cast("string"))
    _write_sorted(counts.select("label", _guard(line, bad, "class label holds a tab or line break")
                                .alias("value")), F.col("label"), path)


def write_term_counts(counts: DataFrame, path: str) -> None:
    """``label,term<TAB>n`` lines ordered by the joined ``label,term`` string."""
    key = F.concat_ws(",", "label", "term")
    bad_label = _contains_any(F.col("label"), ",\t\n\r")
    bad_term = _contains_any(F.col("term"), "\t\n\r")
    line = F.concat(key, F.lit("\t"), F.col("n").cast("string"))
    line = _guard(_guard(line, bad_label, "class label holds a comma, tab or line break"),
                  bad_term, "term holds a tab or line break")
    _write_sorted(counts.select(key.alias("_key"), line.alias("value")), F.col("_key"), path)


def write_predictions(predictions: DataFrame, path: str, key: str = "doc_id") -> None:
    """``doc<TAB>predicted`` lines ordered by the document key in byte order."""
    bad = _contains_any(F.col(key), "\t\n\r") | _contains_any(F.col("predicted"), "\n\r")
    line = F.concat_ws("\t", key, F.coalesce("predicted", F.lit("")))
    _write_sorted(predictions.select(key, _guard(line, bad, "prediction holds a tab or line break")
                                     .alias("value")), F.col(key), path)


def pair_unwritable(actual: Column, predicted: Column) -> Column:
    """True for a pair the space-separated layout cannot hold."""
    return (actual.isNull() | predicted.isNull()
            | _contains_any(actual, " \t\n\r") | _contains_any(predicted, " \t\n\r"))


def write_label_pairs(pairs: DataFrame, path: str, order_by: str = "position") -> None:
    """``actual<SPACE>predicted`` lines in ``order_by`` order; unwritable pairs are left out.

    Use ``pair_unwritable`` to report the pairs left out.
    """
    ok = pairs.where(~pair_unwritable(F.col("actual"), F.col("predicted")))
    _write_sorted(ok.select(order_by, F.concat_ws(" ", "actual", "predicted").alias("value")),
                  F.col(order_by), path)


def read_text_model(spark: SparkSession, class_counts_path: str, term_counts_path: str):
    """A model from its two text files (all part files of each folder).

    Malformed lines are left out; ``export_problems`` over ``file_lines`` of
    the same paths names them.  A missing path raises an error.
    """
    from tallybayes.operators.model import Model
    return Model(parse_class_counts(file_lines(spark, class_counts_path)),
                 parse_term_counts(file_lines(spark, term_counts_path)))


def save_table(df: DataFrame, path: str, *partitions: str) -> None:
    """Save a table as Parquet, refusing an existing output; ``partitions`` get a folder per value."""
    df.write.mode("errorifexists").partitionBy(*partitions).parquet(path)
