"""Workbook exports read as cells and reshaped into the raw table layouts."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile
from decimal import Decimal

from arrears.sources import ingest, workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(n: int) -> str:
    s = ""
    while n:
        n, r = divmod(n - 1, 26)
        s = chr(65 + r) + s
    return s


def write_xlsx(path: str, rows: dict[int, dict[int, object]]) -> None:
    """A one-sheet workbook; str cells go to shared strings, ("inline", s) inline, ("error",) an error, numbers as is."""
    shared: list[str] = []
    xml_rows = []
    for r in sorted(rows):
        cells = []
        for c in sorted(rows[r]):
            v, ref = rows[r][c], f"{_col(c)}{r}"
            if isinstance(v, str):
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            elif isinstance(v, tuple) and v[0] == "inline":
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{v[1]}</t></is></c>')
            elif isinstance(v, tuple) and v[0] == "error":
                cells.append(f'<c r="{ref}" t="e"><v>#N/A</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        )
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
        sis = "".join(f"<si><t>{s}</t></si>" for s in shared)
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sis}</sst>')


def _serial(d: dt.date) -> int:
    return (d - dt.date(1899, 12, 30)).days


def test_action_sheet(spark):
    folder = tempfile.mkdtemp(prefix="arrears-xlsx-")
    # Made-up action sheet: title, header row, two dated rows (text and day serial), one row without account.
    write_xlsx(
        f"{folder}/m03_sms_log.xlsx",
        {
            1: {1: "SMS reminder"},
            2: {1: ("inline", "Account"), 2: ("inline", "Date")},
            3: {1: 76000000001, 2: "05.03.2025"},
            4: {1: 76000000002, 2: _serial(dt.date(2025, 3, 6))},
            5: {1: ("error",), 2: "07.03.2025"},
        },
    )
    rows = workbooks.action_rows_from_cells(workbooks.read_cells(spark, folder), "Account", "Date")
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [
        ("m03_sms_log", 3, "SMS reminder", 76000000001, "05.03.2025"),
        ("m03_sms_log", 4, "SMS reminder", 76000000002, "06.03.2025"),
        ("m03_sms_log", 5, "SMS reminder", None, "07.03.2025"),
    ]


def test_ledger_workbook_feeds_the_ledger_ingest(spark):
    folder = tempfile.mkdtemp(prefix="arrears-xlsx-")
    # Made-up turnover sheet: two months, the month header merged over three columns.
    write_xlsx(
        f"{folder}/turnover.xlsx",
        {
            1: {1: "Account", 2: "01.2025", 5: _serial(dt.date(2025, 2, 1))},
            2: {2: "Opening", 3: "Accrued", 4: "Paid", 5: "Opening", 6: "Accrued", 7: "Paid"},
            3: {1: 76000000001, 2: "1 234,50", 3: "100", 4: "34,50", 5: "1200", 6: "90", 7: ("error",)},
        },
    )
    sheet = workbooks.ledger_sheet_from_cells(workbooks.read_cells(spark, folder), {"Opening": "start", "Accrued": "accr", "Paid": "paid"})
    assert "m2025_1_start" in sheet.columns and "m2025_2_paid" in sheet.columns
    ledger = sorted(tuple(r) for r in ingest.ingest_ledger(sheet).collect())
    assert ledger == [
        (76000000001, dt.date(2025, 1, 1), Decimal("1234.50"), Decimal("100.00"), Decimal("34.50")),
        (76000000001, dt.date(2025, 2, 1), Decimal("1200.00"), Decimal("90.00"), None),
    ]


def test_account_workbook(spark):
    folder = tempfile.mkdtemp(prefix="arrears-xlsx-")
    headers = {"Account": "account_id", "Address": "address_guid", "Phone": "has_phone"}
    # Made-up attribute sheet with one flag column filled.
    write_xlsx(f"{folder}/accounts.xlsx", {1: {1: "Account", 2: "Address", 3: "Phone"}, 2: {1: 76000000001, 2: "g-1", 3: "Да"}})
    flags = ingest.ingest_accounts(workbooks.acct_flags_from_cells(workbooks.read_cells(spark, folder), headers)).collect()
    assert len(flags) == 1 and flags[0].has_phone == 1.0 and flags[0].urban == 0.0
    assert os.path.exists(folder)


def test_only_the_first_sheet_is_read():
    # Made-up workbook: a table on the first sheet, a note on the second.
    def sheet(text):
        return f'<worksheet xmlns="{MAIN}"><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>{text}</t></is></c></row></sheetData></worksheet>'

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        listed = "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="rId{i}"/>' for i in (1, 2))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{RELS}"><sheets>{listed}</sheets></workbook>')
        targets = "".join(f'<Relationship Id="rId{i}" Type="worksheet" Target="worksheets/sheet{i}.xml"/>' for i in (1, 2))
        z.writestr("xl/_rels/workbook.xml.rels", f"<Relationships>{targets}</Relationships>")
        z.writestr("xl/worksheets/sheet1.xml", sheet("table"))
        z.writestr("xl/worksheets/sheet2.xml", sheet("note"))
    assert list(workbooks.workbook_cells(buffer.getvalue())) == [("S1", 1, 1, "table", False)]
