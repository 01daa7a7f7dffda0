"""Delivered CSV files: routing, record parsing, typing and lineage.

Input is any DataFrame of whole files with ``file_path``, ``load_dt`` and
``content`` (binary) columns -- the shape of Spark's ``binaryFile`` source, see
:func:`read_landing`.  The work splits in two:

* :func:`parse_records` tokenizes each file on the executors with a
  ``mapInPandas`` task (one file is the unit of work, as for any CSV with
  quoted newlines).  Python's ``csv`` module only splits records and cells;
* everything else -- trimming, NULL tokens, positional binding, casts,
  strict-column rejection and lineage -- is JVM-side Column code in
  :func:`type_records`.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carewatch.functions.times import ntz_literal
from carewatch.sources.schemas import FILE_PATTERNS, columns, strict_columns


# Cell texts that mean NULL, after trimming.
NULL_TOKENS = ("NULL", "null", "", "NA", "N/A", "---")

RECORD_SCHEMA = "file_path string, load_dt date, record_number bigint, cells array<string>"

# Records emitted per Arrow batch while a file is tokenized.
_CHUNK = 20_000


def read_landing(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed files below ``landing_root`` as (file_path, load_dt, modified_time, size, content)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(landing_root)
    )
    return files.select(
        F.col("path").alias("file_path"),
        F.try_to_date(F.regexp_extract("path", r"load_dt=(\d{4}-\d{2}-\d{2})/", 1), "yyyy-MM-dd").alias("load_dt"),
        F.col("modificationTime").alias("modified_time"),
        F.col("length").alias("size"),
        "content",
    )


def list_source_files(spark: SparkSession, root: str, allowlist: tuple[str, ...] = ()) -> DataFrame:
    """Manifest of the CSV files below ``root``: id (the path), name, modified time and size.

    File contents are not read (the binary source prunes the unused column).
    A non-empty ``allowlist`` keeps only those exact file names.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .load(root)
        .select(
            F.col("path").alias("id"),
            F.element_at(F.split(F.col("path"), "/"), -1).alias("name"),
            F.col("modificationTime").alias("modified_time"),
            F.col("length").alias("size"),
        )
    )
    return files.where(F.col("name").isin(list(allowlist))) if allowlist else files


def route(file_path: Column) -> Column:
    """Raw table a landed path belongs to (first whole-path pattern match), else NULL."""
    expr = F.lit(None).cast("string")
    for table, pattern in reversed(list(FILE_PATTERNS.items())):
        expr = F.when(file_path.rlike("^.*load_dt=.*/" + pattern + "$"), F.lit(table)).otherwise(expr)
    return expr


def _tokenize(batches: Iterator[pd.DataFrame], keep_header: bool = False) -> Iterator[pd.DataFrame]:
    csv.field_size_limit(sys.maxsize)  # a cell may be as long as its file
    for batch in batches:
        for path, load_dt, content in zip(batch["file_path"], batch["load_dt"], batch["content"]):
            text = bytes(content).decode("utf-8", errors="replace")
            reader = csv.reader(io.StringIO(text, newline=""))
            header_seen = False
            number = 0
            out_n, out_cells = [], []
            for record in reader:
                if not record or (len(record) == 1 and record[0].strip() == ""):
                    continue
                if not header_seen:
                    header_seen = True
                    if keep_header:
                        out_n.append(0)
                        out_cells.append(record)
                    continue
                number += 1
                out_n.append(number)
                out_cells.append(record)
                if len(out_n) >= _CHUNK:
                    yield pd.DataFrame(
                        {"file_path": path, "load_dt": load_dt, "record_number": out_n, "cells": out_cells}
                    )
                    out_n, out_cells = [], []
            if out_n:
                yield pd.DataFrame({"file_path": path, "load_dt": load_dt, "record_number": out_n, "cells": out_cells})


def _tokenize_with_header(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _tokenize(batches, keep_header=True)


def _spread(files: DataFrame) -> DataFrame:
    """The files' contents dealt out over tasks; stored together, one task might otherwise parse them all."""
    return files.select("file_path", "load_dt", "content").repartition("file_path")


def parse_records(files: DataFrame, keep_header: bool = False) -> DataFrame:
    """One row per data record: file_path, load_dt, record_number (1-based after the header), cells.

    Invalid UTF-8 bytes become U+FFFD; ``"`` quotes with ``""`` escapes keep
    commas and newlines in a cell; blank lines are skipped.  With
    ``keep_header`` each file's header comes first as record number 0.
    """
    fn = _tokenize_with_header if keep_header else _tokenize
    return _spread(files).mapInPandas(fn, RECORD_SCHEMA)


def parse_named_records(files: DataFrame, names: list[str]) -> DataFrame:
    """As :func:`parse_records`, with each record's cells in the order of ``names``, found by its own file's header.

    Header names match ignoring case, and every run of other characters than
    letters and digits counts as one underscore.  Cells of other columns are
    dropped; columns that a file lacks and cells that a record lacks are NULL.
    """

    def bind(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places: list[int] = []
        for chunk in _tokenize(batches, keep_header=True):
            if chunk["record_number"].iloc[0] == 0:  # a file begins
                header = [re.sub("[^a-z0-9]+", "_", cell.strip().lower()).strip("_") for cell in chunk["cells"].iloc[0]]
                places = [header.index(name) if name in header else sys.maxsize for name in names]
                chunk = chunk.iloc[1:]
            chunk = chunk.assign(cells=[[cells[i] if i < len(cells) else None for i in places] for cells in chunk["cells"]])
            yield chunk

    return _spread(files).mapInPandas(bind, RECORD_SCHEMA)


def type_leniently(records: DataFrame, ddl: list[tuple[str, str]]) -> list[Column]:
    """Columns of the given names and types from the cells in that order; what does not parse is NULL."""
    return [_cast(_clean(F.get(F.col("cells"), i)), kind).alias(name) for i, (name, kind) in enumerate(ddl)]


def normalize_header(name: Column, aliases: dict[str, str] | None = None) -> Column:
    """Header cell to a column name: trimmed, lower case, other characters as '_', then ``aliases``."""
    out = F.regexp_replace(F.regexp_replace(F.lower(F.trim(name)), r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    for src, dst in (aliases or {}).items():
        out = F.when(out == src, F.lit(dst)).otherwise(out)
    return out


def bind_by_header(
    records: DataFrame, table: str, aliases: dict[str, str] | None = None, key_column: str | None = None
) -> DataFrame:
    """Reorder each record's cells into ``table``'s column order by its file's header.

    ``records`` come from :func:`parse_records` with ``keep_header=True``.
    Header names match ignoring case and punctuation, after ``aliases``
    (normalised header -> column name).  Columns a file lacks become NULL and
    extra cells are dropped.  Raises ``ValueError`` naming the files whose
    header does not bind ``key_column`` (default: the table's first column).
    The result has the positional layout :func:`type_records` expects.
    """
    names = [n for n, _ in columns(table)]
    key_column = key_column or names[0]
    headers = records.where(F.col("record_number") == 0).select(
        "file_path", F.transform("cells", lambda h: normalize_header(h, aliases)).alias("_names")
    )
    unbound = headers.where(F.array_position("_names", key_column) == 0).select("file_path").collect()
    if unbound:
        raise ValueError(f"header does not bind {key_column!r} in: {', '.join(r[0] for r in unbound)}")
    data = records.where(F.col("record_number") > 0).join(headers, "file_path", "inner")
    cells = F.array(*[F.get(F.col("cells"), F.array_position("_names", n).cast("int") - 1) for n in names])
    return data.select("file_path", "load_dt", "record_number", cells.alias("cells"))


def _clean(cell: Column) -> Column:
    trimmed = F.trim(cell)
    return F.when(~trimmed.isin(list(NULL_TOKENS)), trimmed)


#: A number as delivered: digits with an optional sign, point and exponent; no NaN, Infinity or type suffix.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _cast(text: Column, typ: str) -> Column:
    if typ == "string":
        return text
    if typ == "date":
        return F.try_to_date(text, "yyyy-MM-dd")
    if typ.startswith(("double", "float", "decimal", "int", "bigint", "smallint", "tinyint")):
        return F.when(text.rlike(PLAIN_NUMBER), text.try_cast(typ))
    return text.try_cast(typ)


def type_records(records: DataFrame, table: str, load_time=None) -> tuple[DataFrame, DataFrame]:
    """Bind cells by position to ``table``'s columns and cast them.

    Returns ``(rows, rejected)``: typed rows with lineage, and one row per
    record whose strict column failed (file_path, record_number, raw_table,
    column_name, raw_value), naming the first failing column.
    """
    cols = columns(table)
    strict = strict_columns(table)
    text = {name: _clean(F.get(F.col("cells"), i)) for i, (name, _) in enumerate(cols)}
    staged = records.select(
        "file_path", "load_dt", "record_number", *[text[name].alias(f"_t_{name}") for name, _ in cols]
    )
    typed = {name: _cast(F.col(f"_t_{name}"), typ) for name, typ in cols}
    failing = [(name, F.col(f"_t_{name}").isNotNull() & typed[name].isNull()) for name in strict]
    first_bad = F.lit(None).cast("string")
    bad_text = F.lit(None).cast("string")
    for name, cond in reversed(failing):
        first_bad = F.when(cond, F.lit(name)).otherwise(first_bad)
        bad_text = F.when(cond, F.col(f"_t_{name}")).otherwise(bad_text)
    checked = staged.withColumns({"_bad_column": first_bad, "_bad_text": bad_text})
    when = F.localtimestamp() if load_time is None else ntz_literal(load_time)
    file_name = F.element_at(F.split(F.col("file_path"), "/"), -1)
    rows = checked.where(F.col("_bad_column").isNull()).select(
        *[typed[name].alias(name) for name, _ in cols],
        when.cast("timestamp_ntz").alias("_load_time"),
        F.col("file_path").alias("_source_file"),
        F.concat_ws("_", file_name, F.col("record_number").cast("string")).alias("_load_id"),
        "load_dt",
    )
    rejected = checked.where(F.col("_bad_column").isNotNull()).select(
        "file_path",
        "record_number",
        F.lit(table).alias("raw_table"),
        F.col("_bad_column").alias("column_name"),
        F.col("_bad_text").alias("raw_value"),
    )
    return rows, rejected


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Trim every string column and turn the NULL tokens into NULL."""
    return df.select(
        *[_clean(F.col(f"`{f.name}`")).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f"`{f.name}`")
          for f in df.schema.fields]
    )


def cast_lenient(df: DataFrame, table: str) -> DataFrame:
    """Cast the text columns of ``table`` to their types; unparsable values become NULL, rows stay."""
    return df.select(*[_cast(F.col(name), typ).alias(name) for name, typ in columns(table)])


def split_bad_rows(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows whose strict columns all parse, and the rejected rows with the first failing column."""
    strict = strict_columns(table)
    bad_column = F.lit(None).cast("string")
    for name in reversed(strict):
        typ = dict(columns(table))[name]
        bad_column = F.when(F.col(name).isNotNull() & _cast(F.col(name), typ).isNull(), F.lit(name)).otherwise(
            bad_column
        )
    flagged = df.withColumn("_bad_column", bad_column)
    good = cast_lenient(flagged.where(F.col("_bad_column").isNull()), table)
    return good, flagged.where(F.col("_bad_column").isNotNull())


def add_lineage(df: DataFrame, load_time, source_file: Column, record_number: Column) -> DataFrame:
    """Add ``_load_time``, ``_source_file`` and ``_load_id`` = '<file name>_<record number>'."""
    file_name = F.element_at(F.split(source_file, "/"), -1)
    return df.withColumns(
        {
            "_load_time": ntz_literal(load_time),
            "_source_file": source_file,
            "_load_id": F.concat_ws("_", file_name, record_number.cast("string")),
        }
    )


def routed_files(files: DataFrame, table: str) -> DataFrame:
    """Files whose whole path routes to ``table``."""
    return files.where(route(F.col("file_path")) == table)
