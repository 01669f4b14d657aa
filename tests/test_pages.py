"""Node-page field extraction against Python's html.parser, plus hand-made pages."""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

from stakelens import jobs
from stakelens.sources.pages import page_fields
from tests.conftest import data_dir


class _FirstTable(HTMLParser):
    """Rows of the first <table> as lists of cell text (reference for the tests)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.done = False
        self.rows = None
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
            if self.rows is None:
                self.rows = []
        elif self.depth and tag == "tr":
            self.rows.append([])
        elif self.depth and tag in ("td", "th"):
            self.cell = []

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "table" and self.depth:
            self.depth -= 1
            self.done = self.depth == 0
        elif tag in ("td", "th") and self.cell is not None:
            self.rows[-1].append("".join(self.cell).strip())
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def reference_fields(html: str):
    parser = _FirstTable()
    parser.feed(html)
    rows = parser.rows
    ok = rows is not None and all(len(r) == 2 for r in rows)
    if not ok:
        return False, None, None
    values = {}
    for key, value in rows:
        values[key] = value
    return True, values.get("Client id"), values.get("Client")


def test_landed_pages_match_html_parser(spark):
    pages = spark.read.parquet(f"{data_dir('odd')}/node_pages.parquet")
    want = Counter((p.ip, p.fetched_at) + reference_fields(p.html) for p in pages.collect())
    got = Counter((r.ip, r.fetched_at, r.table_ok, r.client_id, r.client_name)
                  for r in jobs.page_client_fields(spark, data_dir("odd")).collect())
    assert got == want


def test_hand_made_pages(spark):
    # Made-up pages covering the layouts the parser must handle.
    pages = [
        ("two-tables", "<table><tr><td>Client</td><td>geth</td></tr></table><table><tr><td>Client</td><td>besu</td></tr></table>"),
        ("repeated", "<TABLE><TR><TD>Client</TD><TD>a</TD></TR><TR><TD>Client</TD><TD> <b>b</b> </TD></TR></TABLE>"),
        ("three-cols", "<table><tr><td>Client</td><td>geth</td><td>x</td></tr></table>"),
        ("none", "<html><p>Node not found</p></html>"),
        ("entities", "<table><tr><td>Client id</td><td>Geth &amp; co &lt;1&gt; &#65;</td></tr></table>"),
        ("missing-id", "<table><tr><td>Client</td><td><a href='/c'>nimbus</a></td></tr></table>"),
    ]
    df = spark.createDataFrame([(ip, None, html) for ip, html in pages], "ip string, fetched_at timestamp, html string")
    got = {r.ip: (r.table_ok, r.client_id, r.client_name) for r in page_fields(df).collect()}
    assert got["two-tables"] == (True, None, "geth")
    assert got["repeated"] == (True, None, "b")
    assert got["three-cols"] == (False, None, None)
    assert got["none"] == (False, None, None)
    assert got["entities"] == (True, "Geth & co <1> A", None)
    assert got["missing-id"] == (True, None, "nimbus")


def test_map_execution_clients(spark):
    folder = data_dir("odd")
    appended = jobs.map_execution_clients(spark, folder).collect()
    worklist = {r.ip for r in jobs.unmapped_ips(spark, folder).collect()}
    assert {r.ip for r in appended} == worklist
    latest = {}
    for page in spark.read.parquet(f"{folder}/node_pages.parquet").collect():
        if page.ip in worklist and (page.ip not in latest or (page.fetched_at, page.html) > latest[page.ip]):
            latest[page.ip] = (page.fetched_at, page.html)
    expected = {}
    for ip in worklist:
        _, client_id, client_name = reference_fields(latest[ip][1]) if ip in latest else (False, None, None)
        expected[ip] = (client_id or "", client_name or "")
    assert {r.ip: (r.client_id, r.client_name) for r in appended} == expected


def test_character_references(spark):
    from stakelens.functions.html import decode_entities

    df = spark.createDataFrame([("a&#65;b&#x42;c&#128512;d&amp;lt;e&#233;",)], "s string")
    assert df.select(decode_entities("s").alias("d")).first().d == "aAbBc\U0001F600d&lt;eé"
