"""CSV records parsed from a table of raw text lines, with malformed records quarantined.

Input rows are (file_name, line_no, line): one row per physical line of a file, line end
removed. Parsing is a narrow projection of regular expressions - no shuffle, no UDF - so it
scales with the number of lines. Rules:

* a trailing carriage return is not data; line 1 of every file is a header and is skipped;
* fields are comma-separated and may be enclosed in double quotes; inside quotes a comma is
  data and a doubled quote stands for one quote; quotes never span lines, unless
  ``join_split_records`` has put such records together first;
* a record is malformed when it is empty, has an unclosed quote, or does not have exactly
  the expected number of fields;
* an unquoted empty field is NULL, a quoted empty field is ``''``; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinlake.sources.tables import BILLING_COLUMNS

# One field: a quoted field (doubled quotes inside) or an unquoted run without commas that
# does not start with a quote. Possessive quantifiers keep matching linear on long lines.
_QUOTED = r'"(?:[^"]++|"")*+"'
_PLAIN = r'(?:[^,"][^,]*+)?+'
_FIELD = f"(?:{_QUOTED}|{_PLAIN})"
WELL_FORMED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
UNCLOSED_QUOTE = rf'\A(?:{_FIELD},)*+"(?:[^"]++|"")*+\z'
# Every token is matched with the comma before it (a comma is put in front of the record),
# so no match is empty and a leading empty field is not skipped.
TOKEN = rf',({_QUOTED}|{_PLAIN})'

EMPTY = "EMPTY"
UNCLOSED = "UNCLOSED_QUOTE"
FIELD_COUNT = "FIELD_COUNT"


def _record(lines: DataFrame) -> DataFrame:
    text = F.regexp_replace("line", r"\r\z", "")
    fields = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(TOKEN), 1)
    return lines.select("file_name", "line_no", text.alias("record"),
                        F.when(text.rlike(WELL_FORMED), fields).alias("fields"))


def _reason(expected: int):
    r = F.col("record")
    return (F.when(r == "", F.lit(EMPTY))
            .when(r.rlike(UNCLOSED_QUOTE), F.lit(UNCLOSED))
            .when(F.col("fields").isNull() | (F.size("fields") != expected), F.lit(FIELD_COUNT)))


def _unquote(token):
    inner = F.regexp_replace(F.substring(token, 2, 1 << 30), r'"\z', "")
    return (F.when(token.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"')))
            .when(token == "", F.lit(None).cast("string"))
            .otherwise(token))


def classify_lines(lines: DataFrame, expected_fields: int) -> DataFrame:
    """Non-header lines with their parsed fields and, for malformed ones, a reason."""
    body = lines.where(F.col("line_no") != 1)
    return _record(body).withColumn("reason", _reason(expected_fields))


def load_csv_lines(lines: DataFrame, columns=BILLING_COLUMNS) -> DataFrame:
    """Well-formed records by position as an all-string table: file_name, line_no, columns."""
    ok = classify_lines(lines, len(columns)).where(F.col("reason").isNull())
    return ok.select("file_name", "line_no",
                     *[_unquote(F.col("fields")[i]).alias(c) for i, c in enumerate(columns)])


def reject_csv_lines(lines: DataFrame, columns=BILLING_COLUMNS) -> DataFrame:
    """Malformed non-header records with file, line, raw text (no trailing CR) and reason."""
    bad = classify_lines(lines, len(columns)).where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", F.col("record").alias("line"), "reason")


def split_records(lines: DataFrame) -> DataFrame:
    """The lines of records that span several: file_name, line_no and first, the number of the record's first line.

    A line with an odd number of quotes opens such a record or closes it. Only these lines are put in
    order to find where each record begins and ends; all other lines stay as they are. A quote that is
    never closed stays on its own line, so it spoils one record and not the rest of the file.
    """
    odd = lines.where((F.length("line") - F.length(F.replace("line", F.lit('"')))) % 2 == 1).select("file_name", "line_no")
    in_file = Window.partitionBy("file_name").orderBy("line_no")
    spans = odd.select("file_name", F.col("line_no").alias("first"), F.lead("line_no").over(in_file).alias("last"),
                       (F.row_number().over(in_file) % 2 == 1).alias("opens")).where(F.col("opens") & F.col("last").isNotNull())
    return spans.select("file_name", "first", F.explode(F.sequence("first", "last")).alias("line_no"))


def join_split_records(lines: DataFrame, parts: DataFrame | None = None) -> DataFrame:
    """Puts records that span lines together, as rows in the same layout at their first line.

    ``parts`` is what ``split_records`` finds. Where it has been written, Spark knows its size, and broadcasts it
    if it is small, instead of shuffling all lines.
    """
    parts = split_records(lines) if parts is None else parts
    marked = lines.join(parts, ["file_name", "line_no"], "left")
    whole = marked.where(F.col("first").isNotNull()).groupBy("file_name", F.col("first").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("parts"))
    return marked.where(F.col("first").isNull()).select("file_name", "line_no", "line").union(
        whole.select("file_name", "line_no", F.array_join("parts.line", "\n")))


def file_manifest(lines: DataFrame) -> DataFrame:
    """Per file: its line count and its byte size (UTF-8 lines, each ended by a line feed)."""
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"))
