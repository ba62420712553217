"""Ingest the raw text of till CSV exports, one row per physical line.

Each export file starts with a header line naming the order-line columns in
some order; data lines are mapped to columns by those names.  Parsing runs in
the JVM with built-in functions:

* a trailing carriage return is removed from every line, and a leading
  byte-order mark from the header;
* blank lines are skipped;
* a line is split on commas, except inside a double-quoted field, where a
  doubled quote stands for one quote; an unclosed quote runs to the end of
  the line;
* a line whose field count differs from its header's is quarantined with
  reason ``field_count``; a line whose ids are not whole numbers, or whose
  quantity or prices are neither empty nor a number, with reason ``type``.

Headers are joined to data lines on the file name.  The header side has one
row per file; it is broadcast when counted small, so the lines stay where they
are, and otherwise joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenflow.functions.parsing import is_number_text, is_whole_number_text, strip_space
from ovenflow.modeling.util import broadcast_if_small
from ovenflow.sources.tables import ORDER_LINES

# One field after a leading comma: a quoted field (possibly unclosed) or plain text.
# Possessive quantifiers keep the matcher from using its stack, so fields may have any length.
FIELD = r',("(?:[^"]++|"")*+"?[^,]*|[^,]*)'
BOM = "\ufeff"

ID_COLUMNS = ["pizza_id", "order_id"]
NUMBER_COLUMNS = ["quantity", "unit_price", "total_price"]

OUTPUT_COLUMNS = [f.name for f in ORDER_LINES.fields] + ["file_name", "line_no"]
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]


def split_csv_line(line: Column) -> Column:
    """Split one CSV line into raw fields, quotes still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)


def unquote(field: Column) -> Column:
    """Value of a raw field: outer quotes removed and doubled quotes undone."""
    inner = F.regexp_replace(field, r'(?s)^"((?:[^"]++|"")*+)"?(.*)$', "$1$2")
    return F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def _clean(line: Column) -> Column:
    return F.regexp_replace(line, "\r$", "")


def header_names(header: Column) -> Column:
    """Column names of a header line: byte-order mark and carriage return removed, fields unquoted."""
    return F.transform(split_csv_line(F.regexp_replace(_clean(header), "^" + BOM, "")), lambda f: unquote(f))


def header_lines(lines: DataFrame) -> DataFrame:
    """``file_name, names``: the column names of every file's first line."""
    return lines.where(F.col("line_no") == 1).select("file_name", header_names(F.col("line")).alias("names"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header."""
    text = _clean(F.col("line"))
    return lines.where((F.col("line_no") > 1) & (strip_space(text) != ""))


def tokenise(with_names: DataFrame) -> DataFrame:
    """Tokenise data lines that carry their file's column names in ``names``.

    Returns ``line_id, file_name, line_no, line`` (as given), the 12 raw field
    values as text, and ``reason`` (null when the line is well formed).  The
    split line comes out of a generator, so every line is tokenised once even
    when later filters on ``reason`` are pushed down through the projections.
    """
    values = F.transform(split_csv_line(_clean(F.col("line"))), lambda f: unquote(f))
    staged = with_names.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        F.inline(F.array(F.struct(values.alias("_values"), F.col("names").alias("_names")))),
    )

    def raw(name: str) -> Column:
        pos = F.array_position(F.col("_names"), F.lit(name)).cast("int")
        return F.when(pos > 0, F.try_element_at(F.col("_values"), pos))

    bad_count = F.size("_values") != F.coalesce(F.size("_names"), F.lit(-1))
    bad_type = F.lit(False)
    for c in ID_COLUMNS:
        whole = is_whole_number_text(raw(c)) & raw(c).try_cast("bigint").isNotNull()
        bad_type = bad_type | ~F.coalesce(whole, F.lit(False))
    for c in NUMBER_COLUMNS:
        v = raw(c)
        bad_type = bad_type | ((F.coalesce(v, F.lit("")) != "") & ~F.coalesce(is_number_text(v), F.lit(False)))
    reason = F.when(bad_count, "field_count").when(bad_type, "type")
    return staged.select(
        "line_id",
        "file_name",
        "line_no",
        "line",
        *[raw(f.name).alias(f.name) for f in ORDER_LINES.fields],
        reason.alias("reason"),
    )


def parse_export_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Tokenise every data line of a table of export lines against its file's header.

    ``headers`` (as of ``header_lines``) are those among the lines unless given.
    """
    data = data_lines(lines)
    headers = header_lines(lines) if headers is None else headers
    headers = broadcast_if_small(headers.withColumnRenamed("file_name", "_hfile"), 100_000)
    joined = data.join(headers, data["file_name"] == headers["_hfile"], "left").drop("_hfile")
    return tokenise(joined)


def typed_lines(parsed: DataFrame) -> DataFrame:
    """Typed order-line columns of tokenised lines: ids bigint, numbers double, empty text null."""

    def text(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    cols = []
    for f in ORDER_LINES.fields:
        if f.name in ID_COLUMNS:
            cols.append(F.col(f.name).try_cast("bigint").alias(f.name))
        elif f.name in NUMBER_COLUMNS:
            cols.append(text(f.name).try_cast("double").alias(f.name))
        else:
            cols.append(text(f.name).alias(f.name))
    return parsed.select(*cols, "file_name", "line_no")


def ingest_csv_exports(lines: DataFrame) -> DataFrame:
    """Well-formed data lines as typed order-line rows plus ``file_name`` and ``line_no``."""
    parsed = parse_export_lines(lines)
    return typed_lines(parsed.where(F.col("reason").isNull()))


def quarantine_csv_lines(lines: DataFrame) -> DataFrame:
    """Malformed data lines with the reason, as the side output of the ingest."""
    parsed = parse_export_lines(lines)
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
