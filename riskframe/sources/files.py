"""File sources: headed CSV series, Stata loan files and spreadsheet workbooks.

Stata and workbook files cannot be split, so each file is one task: a
``binaryFile`` scan lists them and ``mapInPandas`` decodes each file's bytes
into rows of the requested schema. Convert to Parquet once and work from
there.
"""

from __future__ import annotations

import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskframe.session import ship_package

# Quotes are doubled, blanks kept, and only a field without quotes can be NULL.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "nullValue": "\x00"}


def read_series_csv(spark: SparkSession, path: str, schema: StructType | str, date_format: str = "yyyy-MM-dd",
                    record: str | None = None, multi_line: bool = False) -> DataFrame:
    """Headed CSV files with a date column, read with a fixed schema.

    ``record`` names a further column for the whole text of each record that
    does not fit the schema; what can be read of it is kept. Fields quoted in
    the usual way may hold any character, line breaks only with ``multi_line``
    (then a file is one task). An empty field is NULL, a quoted empty one is not.
    """
    if record:
        names = schema if isinstance(schema, str) else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        schema = f"{names}, `{record}` string"
    options: dict = CSV_OPTIONS | {"dateFormat": date_format, "multiLine": multi_line, "mode": "PERMISSIVE"}
    if record:
        options["columnNameOfCorruptRecord"] = record
    return spark.read.options(header=True, **options).schema(schema).csv(path)


def _conform(frame, schema: StructType):
    """Columns of ``schema`` in order, typed; absent columns are NULL."""
    import pandas as pd

    out = {}
    for field in schema.fields:
        col = frame[field.name] if field.name in frame.columns else pd.Series([None] * len(frame))
        t = field.dataType.typeName()
        if t in ("double", "float"):
            col = pd.to_numeric(col, errors="coerce").astype("float64")
        elif t in ("long", "integer", "short"):
            col = pd.to_numeric(col, errors="coerce").astype("Int64")
        elif t == "date":
            col = pd.to_datetime(col, errors="coerce").dt.date
        elif t == "timestamp":
            col = pd.to_datetime(col, errors="coerce")
        elif t == "string":
            col = col.astype(object).where(col.notna(), None)
            col = col.map(lambda v: v if v is None or isinstance(v, str) else str(v))
        out[field.name] = col.reset_index(drop=True)
    return pd.DataFrame(out)


def _decode_files(spark: SparkSession, path: str, schema: StructType, decode) -> DataFrame:
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def run(batches):
        for b in batches:
            for content in b["content"]:
                for frame in decode(content):
                    yield _conform(frame, schema)

    return files.mapInPandas(run, schema)


def _stata_frames(content: bytes, chunk_rows: int = 100_000):
    import pandas as pd

    reader = pd.read_stata(io.BytesIO(content), chunksize=chunk_rows, convert_categoricals=False)
    with reader:
        yield from reader


def ingest_stata(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of every Stata file under ``path`` (one task per file, chunked decoding)."""
    return _decode_files(spark, path, schema, _stata_frames)


# Spreadsheet XML namespaces (Office Open XML, SpreadsheetML main and relationships).
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _column_index(ref: str) -> int:
    letters = "".join(ch for ch in ref if ch.isalpha())
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def _workbook_frames(content: bytes):
    """Cell values of the first sheet: shared and inline strings, numbers, blanks, date serials."""
    import zipfile
    import xml.etree.ElementTree as ET

    import pandas as pd

    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        names = set(zf.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ET.fromstring(zf.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        rid = first.get(f"{{{_NS['r']}}}id")
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS) if r.get("Id") == rid)
        sheet_path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        sheet = ET.fromstring(zf.read(sheet_path))
    rows: list[list] = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        values: dict[int, object] = {}
        for c in row.findall("m:c", _NS):
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None:
                val = shared[int(v.text)]
            elif kind == "inlineStr":
                val = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            elif kind in ("str", "b") and v is not None:
                val = v.text
            elif v is not None and v.text is not None:
                val = float(v.text)
            else:
                val = None
            values[_column_index(c.get("r"))] = val
        width = max(values) + 1 if values else 0
        rows.append([values.get(i) for i in range(width)])
    if not rows:
        return
    header = [str(h) for h in rows[0]]
    body = [r + [None] * (len(header) - len(r)) for r in rows[1:]]
    yield pd.DataFrame([r[:len(header)] for r in body], columns=header)


def _excel_dates(frame, schema: StructType):
    import pandas as pd

    for field in schema.fields:
        if field.dataType.typeName() == "date" and field.name in frame.columns:
            col = frame[field.name]
            numeric = pd.to_numeric(col, errors="coerce")
            serial = pd.to_datetime(numeric, unit="D", origin="1899-12-30", errors="coerce")
            frame[field.name] = serial.where(numeric.notna(), pd.to_datetime(col, errors="coerce"))
    return frame


def ingest_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of the first sheet of every workbook under ``path`` (one task per file).

    Numbers in date columns are spreadsheet date serials (days since 1899-12-30).
    """
    def decode(content):
        for frame in _workbook_frames(content):
            yield _excel_dates(frame, schema)

    return _decode_files(spark, path, schema, decode)
