"""Excel workbook (.xlsx) exports read as cells on the executors, then reshaped with DataFrame operations.

A workbook is a zip of XML parts and cannot be split, so parallelism is
across files: ``binaryFile`` lists them and ``mapInPandas`` turns each into
its cells (file, sheet, row, column, text) with ``zipfile`` and
``xml.etree``. Shared and inline strings, numbers and booleans are read as
text; error cells are null. Everything after that is Spark: headers are
picked out by row, merged month headers are filled forward with a window,
and sheets are pivoted into the layouts of the Parquet exports
(``action_rows``, ``ledger_sheet``, ``acct_flags``), so the same ingest jobs
apply.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arrears import schema as S

CELLS = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("is_number", T.BooleanType()),
    ]
)

#: Cells handed to Spark at a time while a workbook is read.
CELLS_AT_ONCE = 50_000

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def workbook_cells(content: bytes) -> Iterator[tuple[str, int, int, str | None, bool]]:
    """(sheet name, row, column, text, stored as a number) of every cell with a value on a workbook's first sheet.

    The exports keep their table there; further sheets hold notes.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
        targets = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")):
                target = rel.get("Target", "")
                targets[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        book = ET.fromstring(z.read("xl/workbook.xml"))
        for sheet in list(book.find("m:sheets", _NS))[:1]:
            part = targets.get(sheet.get(_REL))
            if part not in names:
                continue
            for cell in ET.fromstring(z.read(part)).iter(f"{{{_NS['m']}}}c"):
                ref = _REF.match(cell.get("r", ""))
                if not ref:
                    continue
                kind = cell.get("t", "n")
                v = cell.find("m:v", _NS)
                if kind == "inlineStr":
                    value = _text(cell)
                elif v is None or v.text is None:
                    continue
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "e":
                    value = None
                else:
                    value = v.text
                yield sheet.get("name"), int(ref.group(2)), _column_number(ref.group(1)), value, kind == "n"


def _cells_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            cells = workbook_cells(bytes(content))
            while piece := [(path, *c) for c in islice(cells, CELLS_AT_ONCE)]:
                yield pd.DataFrame(piece, columns=CELLS.fieldNames())


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Cells of every .xlsx file under ``path``: (path, sheet, row, col, value, is_number), one task per file batch."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInPandas(_cells_of_files, CELLS)


def _stem(path_col: str = "path"):
    return F.regexp_extract(F.col(path_col), r"([^/]+)\.xlsx$", 1)


def excel_date_text(value: str, is_number: str):
    """A date cell as day-first text: numbers are Excel day serials and become dd.MM.yyyy; text is kept."""
    v = F.col(value)
    serial = F.when(F.col(is_number), F.floor(v.try_cast("double")).cast("int"))
    return F.when(serial.isNotNull(), F.date_format(F.date_add(F.lit("1899-12-30").cast("date"), serial), "dd.MM.yyyy")).otherwise(v)


def action_rows_from_cells(cells: DataFrame, account_header: str, date_header: str) -> DataFrame:
    """Action sheets in the ``action_rows`` layout: the top-left cell is the title, row 2 the header, data from row 3.

    ``account_header`` and ``date_header`` name the header cells of the
    account and date columns; the file stem is ``source_file``.
    """
    first = cells.filter((F.col("row") == 1) & (F.col("col") == 1)).select("path", F.col("value").alias("title"))
    header = cells.filter(F.col("row") == 2).select("path", "col", F.trim("value").alias("header"))
    data = cells.filter(F.col("row") >= 3).join(header, ["path", "col"])
    rows = data.groupBy("path", "row").agg(
        F.max(F.when(F.col("header") == account_header, F.col("value"))).alias("account"),
        F.max(F.when(F.col("header") == date_header, F.struct("value", "is_number"))).alias("date"),
    )
    return rows.join(first, "path", "left").select(
        _stem().alias("source_file"),
        F.col("row").cast("bigint").alias("sheet_row"),
        "title",
        F.col("account").try_cast("double").cast("bigint").alias("account_id"),
        excel_date_text("date.value", "date.is_number").alias("action_date"),
    )


def ledger_sheet_from_cells(cells: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """A turnover workbook in the ``ledger_sheet`` layout: ``account_id`` and ``m{year}_{month}_{metric}`` text cells.

    Row 1 holds month headers, merged over each month's columns (only the
    first cell has the text, a day serial or ``dd.MM.yyyy``/``MM.yyyy``);
    they are filled forward along the row. Row 2 holds metric names, trimmed
    and mapped through ``metrics`` (sheet name to start/accr/paid); other
    metrics pass through under their own names. Column 1 is the account.
    """
    mapped = F.create_map(*[x for k, v in metrics.items() for x in (F.lit(k), F.lit(v))])
    metric = cells.filter((F.col("row") == 2) & (F.col("col") > 1)).select(
        "path", "col", F.coalesce(mapped[F.trim("value")], F.trim("value")).alias("metric")
    )
    months = cells.filter((F.col("row") == 1) & (F.col("col") > 1)).select("path", "col", "value", "is_number")
    text = excel_date_text("value", "is_number")
    as_date = F.coalesce(
        F.try_to_timestamp(text, F.lit("dd.MM.yyyy")).cast("date"),
        F.try_to_timestamp(F.concat(F.lit("01."), text), F.lit("dd.MM.yyyy")).cast("date"),
    )
    along = Window.partitionBy("path").orderBy("col").rowsBetween(Window.unboundedPreceding, 0)
    # Every metric column takes the latest month header at or left of it (merged header cells).
    month = (
        metric.join(months.select("path", "col", as_date.alias("period")), ["path", "col"], "left")
        .withColumn("period", F.last("period", ignorenulls=True).over(along))
    )
    names = month.filter(F.col("period").isNotNull()).select(
        "path",
        "col",
        F.format_string("m%d_%d_%s", F.year("period"), F.month("period"), F.col("metric")).alias("name"),
    )
    accounts = cells.filter((F.col("row") >= 3) & (F.col("col") == 1)).select(
        "path", "row", F.col("value").try_cast("double").cast("bigint").alias("account_id")
    )
    values = cells.filter((F.col("row") >= 3) & (F.col("col") > 1)).join(names, ["path", "col"])
    # The column names come from the headers: at most a few per month, read to name the pivot.
    wanted = [r["name"] for r in names.select("name").distinct().orderBy("name").collect()]
    wide = values.groupBy("path", "row").pivot("name", wanted).agg(F.first("value"))
    return accounts.join(wide, ["path", "row"], "left").drop("path", "row")


def acct_flags_from_cells(cells: DataFrame, headers: dict[str, str]) -> DataFrame:
    """An account workbook in the ``acct_flags`` layout: row 1 is the header, one account per later row.

    ``headers`` maps header text to column names (``account_id``,
    ``address_guid`` and the sixteen flags); other columns are dropped.
    """
    header = cells.filter(F.col("row") == 1).select("path", "col", F.trim("value").alias("header"))
    mapped = F.create_map(*[x for k, v in headers.items() for x in (F.lit(k), F.lit(v))])
    data = cells.filter(F.col("row") >= 2).join(header, ["path", "col"]).withColumn("name", mapped[F.col("header")])
    columns = ["account_id", "address_guid", *S.FLAG_COLUMNS]
    wide = data.filter(F.col("name").isNotNull()).groupBy("path", "row").pivot("name", columns).agg(F.first("value"))
    return wide.select(
        F.col("account_id").try_cast("double").cast("bigint").alias("account_id"),
        "address_guid",
        *S.FLAG_COLUMNS,
    )
