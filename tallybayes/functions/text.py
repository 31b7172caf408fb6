"""Tokenising expressions.

Both tokenisers are pure JVM expressions (regular expressions and ``split``),
so they run inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that makes a line blank.
BLANKS = " \t\r\n\f\x0B"
# The separators between terms: line breaks (CRLF, CR or LF) and commas.  All but LF are replaced by it, the longest
# first, because splitting at a single character needs no regular expression.
OTHER_SEPARATORS = ("\r\n", "\r", ",")
# A word of a prose body: a maximal run of characters other than space, tab,
# LF, CR, form feed and comma.
WORD = r"[^ \t\n\r\f,]+"


def _empty() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cleaned_lines(text: Column | str) -> Column:
    """The text with trailing blank lines removed and no separator at its end.

    Separators are line breaks and commas; a trailing run of them would only
    add empty tokens at the end.  Trimming takes time in proportion to the
    text, however long a run of separators or blank lines is.
    """
    t = _col(text)
    core = F.rtrim(t, F.lit(BLANKS))
    after = F.translate(F.substr(t, F.length(core) + 1), "\r", "\n")
    last_line = F.concat(core, F.substring_index(after, "\n", 1))
    return F.when(core == "", core).otherwise(F.rtrim(last_line, F.lit(",\r\n")))


def split_lines(cleaned: Column | str) -> Column:
    """Split a ``cleaned_lines`` value at every line break and comma, keeping empty pieces."""
    c = _col(cleaned)
    lines = c
    for separator in OTHER_SEPARATORS:
        lines = F.replace(lines, F.lit(separator), F.lit("\n"))
    return F.when(c.isNull() | (c == ""), _empty()).otherwise(F.split(lines, "\n", -1))


def line_tokens(text: Column | str) -> Column:
    """Terms of a one-term-per-line text, keeping repeats, case and order.

    Trailing blank lines are removed, line breaks become commas, trailing
    commas are removed and the rest is split at every comma, keeping empty
    pieces.  A null text or an empty remainder gives an empty array.  On a
    DataFrame, ``with_line_tokens`` evaluates the cleaning once per row.
    """
    return split_lines(cleaned_lines(text))


def with_line_tokens(df: DataFrame, text: str = "text", out: str = "tokens") -> DataFrame:
    """Add ``out`` = ``line_tokens(text)``, cleaning each text once.

    The cleaned text is its own column, which Spark does not copy into each
    place the split refers to it.
    """
    return (df.withColumn("_cleaned", cleaned_lines(text))
            .withColumn(out, split_lines("_cleaned")).drop("_cleaned"))


def word_tokens(text: Column | str) -> Column:
    """Words of a prose text; punctuation other than commas stays attached."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(WORD), 0), _empty())


def tokens(text: Column | str, mode: str) -> Column:
    """Tokens of ``text`` in ``mode`` 'lines' (one term per line) or 'words' (prose)."""
    if mode == "lines":
        return line_tokens(text)
    if mode == "words":
        return word_tokens(text)
    raise ValueError(f"unknown tokenising mode {mode!r}; use 'lines' or 'words'")


def term_rows(tokens: Column | str = "tokens") -> Column:
    """A generator of one row per token, column ``term``; no rows for an empty or null array.

    ``inline`` over a zipped array reads the token array once per document,
    so a document of many thousands of tokens is tokenised once however
    many rows it yields.
    """
    return F.inline(F.arrays_zip(_col(tokens).alias("term")))


def term_rows_with_position(tokens: Column | str = "tokens") -> Column:
    """A generator of one row per token with its 1-based position: columns ``pos, term``."""
    return F.inline(F.transform(
        _col(tokens), lambda x, i: F.struct((i + 1).cast("int").alias("pos"), x.alias("term"))))
