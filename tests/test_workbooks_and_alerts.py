"""Workbook tabs, read alerts and the lead state after every batch, on small files made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import zipfile

import pytest

from tagfunnel import streaming as S
from tagfunnel.sources.feeds import MESSAGE_SCHEMA
from tagfunnel.sources.store import TableStore
from tagfunnel.sources.workbook import parse_range, read_workbook_tab, tab_schema

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
SHEET = """<worksheet {ns}><cols><col min="1" max="2"/></cols><sheetData>
<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>0</v></c></row>
<row r="2"><c r="B2" t="s"><v>1</v></c><c r="C2"><v>0.1</v></c><c r="D2" t="s"><v>2</v></c></row>
<row r="3"><c r="A3"><v>42</v></c><c r="B3" t="inlineStr"><is><t xml:space="preserve"> 007 </t></is></c><c r="C3" t="e"><v>#N/A</v></c></row>
<row r="4"/><row><c t="str"><v>x</v></c><c t="b"><v>1</v></c><c t="inlineStr"><is><t></t></is></c></row>
</sheetData></worksheet>"""
STRINGS = """<sst {ns}><si><t>Header</t></si><si><r><rPr><b/></rPr><t>rich </t></r><r><t>é_x000D_text</t></r><rPh><t>reading</t></rPh></si>
<si><t>outside</t></si></sst>"""


def _workbook(path, tab: str) -> None:
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{REL}"><sheets><sheet name="Other" r:id="a"/>'
                                         f'<sheet name="{tab}" r:id="b"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships><Relationship Id="a" Target="worksheets/none.xml"/>'
                                                    '<Relationship Id="b" Target="/xl/worksheets/data.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", STRINGS.format(ns=MAIN))
        book.writestr("xl/worksheets/data.xml", SHEET.format(ns=MAIN))


def test_tabs_are_read_by_name_and_columns(spark, tmp_path):
    _workbook(tmp_path / "a.xlsx", "My tab")
    (tmp_path / "notes.txt").write_text("no workbook")
    schema = tab_schema(("Sent", "Name", "Score"))
    rows = [tuple(r) for r in read_workbook_tab(spark, str(tmp_path), "'My tab'!A:C", schema).collect()]
    assert rows == [(None, "rich é\rtext", 0.1), (42, " 007 ", None), (None, None, None), (None, "true", None)]
    assert read_workbook_tab(spark, str(tmp_path), "My tab!D:D", tab_schema(("Name",)), skip=0).where("Name = 'outside'").count() == 1
    with pytest.raises(Exception, match="no tab"):
        read_workbook_tab(spark, str(tmp_path), "Gone!A:C", schema).collect()
    with pytest.raises(ValueError, match="declared"):
        read_workbook_tab(spark, str(tmp_path), "My tab!A:D", schema)
    assert parse_range("Invoice_Data!A:AB") == ("Invoice_Data", 0, 27)


def _land(spark, folder, rows, schema, number: int) -> None:
    part = f"{folder}-staged-{number}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
    name = next(p for p in os.listdir(part) if p.startswith("part-"))
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{part}/{name}", f"{folder}/{number}.parquet")
    os.utime(f"{folder}/{number}.parquet", (number + 1, number + 1))


def test_alerts_fire_once_at_their_deadline_also_after_a_stop(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)

    def row(number, key, hours, read):
        at = start + dt.timedelta(hours=hours)
        return (number, key, "r", "c", "t", "s", at, at, at if read else None, at)

    waves = [
        [row(1, " Weak ", 0, False), row(2, "weak", 1, True), row(3, "weak", 2, False), row(9, None, 3, False)],
        [row(1, "weak", 4, False), row(4, "good", 5, True), row(5, "late", 20, False)],
        [row(3, "WEAK", 24, True), row(6, "weak", 25, True)],  # at the deadline and later: too late to count
        [row(7, "good", 44, False)],  # the deadline of "late" comes without rows of its own
    ]
    want = [[], [], [("weak", 24, 3, 1)], [("weak", 24, 3, 1), ("late", 44, 1, 0)]]
    for number, (rows, alerts) in enumerate(zip(waves, want)):
        _land(spark, f"{tmp_path}/landing", rows, MESSAGE_SCHEMA, number)
        for _ in range(1 + number % 2):
            got = S.low_read_alerts(spark, f"{tmp_path}/landing", f"{tmp_path}/state").collect()
            assert {tuple(r) for r in got} == {(k, start + dt.timedelta(hours=h), m, r, r / m) for k, h, m, r in alerts}
    whole = S.low_read_alerts(spark, f"{tmp_path}/landing", f"{tmp_path}/again", files_per_batch=1)
    assert {r.utm_key for r in whole.collect()} == {"weak", "late"}


def test_lead_state_is_current_after_every_batch(spark, data_root, tmp_path):
    leads = spark.read.parquet(f"{data_root}/sf0.001/crm_leads.parquet")
    first = leads.orderBy("Updated_At").limit(3).collect()
    store = TableStore(spark, f"{tmp_path}/state")
    for number in range(5):
        newer = [tuple({**r.asDict(), "Updated_At": r.Updated_At + dt.timedelta(days=number), "City": f"c{number}"}.values()) for r in first]
        _land(spark, f"{tmp_path}/landing", newer[:3 - number % 2], leads.schema, number)
        got = S.streaming_lead_state(spark, f"{tmp_path}/landing", f"{tmp_path}/state", merge_every=2)
        cities = [r.City for r in S.lead_state(store).orderBy("Lead_Id").collect()]
        assert sorted(cities) == sorted(r.City for r in got.collect())
        assert cities.count(f"c{number}") >= 2 and store.exists("lead_state") == (number > 0)
