"""File sources round-trip generated files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import zipfile

import pandas as pd
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from riskframe.sources.files import ingest_stata, ingest_workbooks, read_series_csv
from riskframe.sources.ingest import ingest_series_csv

SERIES = StructType([StructField("trade_date", DateType()), StructField("vol", DoubleType()),
                     StructField("price", DoubleType())])


def test_series_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("trade_date,vol,price,extra\n2020-01-02,12.5,3000.1,x\n2020-01-03,0,,y\n")
    rows = read_series_csv(spark, folder, SERIES.add("extra", StringType())).orderBy("trade_date").collect()
    assert [(r.trade_date, r.vol, r.price) for r in rows] == [
        (dt.date(2020, 1, 2), 12.5, 3000.1), (dt.date(2020, 1, 3), 0.0, None)]


def test_ingest_series_csv_keeps_what_it_cannot_read(spark, tmp_path):
    # Records made up for the test, some of them damaged.
    lines = ['01/31/2020,A,12.5,3000.1,5', '02/31/2020,A,12.5,3000.1,5', ',A,1,1,5', '01/30/2020,A,n/a,1,5',
             '01/30/2020,A', '02/01/2020,A,NaN,,', '01/31/2020,"B, ""x""\n",1,2,3,4', '01/31/2020,"B, ""x""\n",1,2,3']
    os.mkdir(tmp_path / "in")
    for i, part in enumerate((lines[:4], lines[4:])):
        (tmp_path / "in" / f"{i}.csv").write_text("\n".join(["trade_date,series_id,vol,price,volume", *part]) + "\n")
    out = f"{tmp_path}/out"
    report = {r[0]: tuple(r)[1:] for r in ingest_series_csv(spark, f"{tmp_path}/in", out).collect()}
    day = dt.date(2020, 1, 31)
    assert report == {"A": (6, 2, 1, 2, 1, day, dt.date(2020, 2, 1), 3000.1, 3000.1),
                      'B, "x"\n': (2, 1, 1, 0, 0, day, day, 2.0, 2.0)}
    rejected = {r["record"]: r["reason"] for r in spark.read.parquet(f"{out}/rejected").collect()}
    assert rejected == {lines[1]: "date", lines[2]: "date", lines[3]: "number", lines[4]: "fields", lines[6]: "fields"}
    assert spark.read.parquet(f"{out}/series").where("vol IS NULL AND price IS NULL AND volume IS NULL").count() == 1


LOANS = StructType([StructField("loan_id", LongType()), StructField("loan_status", StringType()),
                    StructField("loan_amnt", DoubleType())])


def test_stata_files(spark):
    folder = tempfile.mkdtemp(prefix="dta-")
    parts = [pd.DataFrame({"loan_id": [1, 2], "loan_status": ["Current", "Charged Off"], "loan_amnt": [1e3, 2e3]}),
             pd.DataFrame({"loan_id": [3], "loan_status": ["Fully Paid"], "loan_amnt": [5e2]})]
    for i, p in enumerate(parts):
        p.to_stata(os.path.join(folder, f"part{i}.dta"), write_index=False)
    rows = ingest_stata(spark, folder, LOANS).orderBy("loan_id").collect()
    assert [(r.loan_id, r.loan_status, r.loan_amnt) for r in rows] == [
        (1, "Current", 1e3), (2, "Charged Off", 2e3), (3, "Fully Paid", 5e2)]


def _workbook(path: str, header: list[str], rows: list[list]):
    """A minimal spreadsheet file: shared strings for text, numbers inline (made up for the test)."""
    strings: list[str] = []

    def cell(ref, v):
        if v is None:
            return ""
        if isinstance(v, str):
            if v not in strings:
                strings.append(v)
            return f'<c r="{ref}" t="s"><v>{strings.index(v)}</v></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'

    body = []
    for i, r in enumerate([header] + rows, start=1):
        cells = "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(r))
        body.append(f'<row r="{i}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet = f'<worksheet {ns}><sheetData>{"".join(body)}</sheetData></worksheet>'
    shared = f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>"
    book = f'<workbook {ns} {rel_ns}><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", book)
        zf.writestr("xl/_rels/workbook.xml.rels", rels)
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
        zf.writestr("xl/sharedStrings.xml", shared)


def test_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-")
    _workbook(os.path.join(folder, "a.xlsx"), ["loan_id", "loan_status", "loan_amnt", "issue_d"],
              [[1, "Current", 1000, 43831], [2, None, 250.5, None]])
    _workbook(os.path.join(folder, "b.xlsx"), ["loan_id", "loan_status", "loan_amnt", "issue_d"],
              [[3, "Default", 10, 43832]])
    schema = LOANS.add("issue_d", DateType())
    rows = ingest_workbooks(spark, folder, schema).orderBy("loan_id").collect()
    assert [tuple(r) for r in rows] == [(1, "Current", 1000.0, dt.date(2020, 1, 1)),
                                        (2, None, 250.5, None),
                                        (3, "Default", 10.0, dt.date(2020, 1, 2))]
