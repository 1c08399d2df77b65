"""Exports of the stock reports read back unchanged, and a repeated request replaces its export."""

from __future__ import annotations
from orderledger.operators.moves import MoveRequest
from orderledger.plans.stock_exports import  filter_captions
from orderledger.sources.export import current_export, export_report, read_export, replace_export
from orderledger.sources.tables import Tables


def test_any_text_reads_back(spark, tmp_path):
    # Made-up names that would break a plain comma-separated file.
    texts = ['a,b', 'say "hi"', '"', 'line\nbreak', 'two\r\nlines', '  spaced ', '', 'back\\', '\\"', 'tab\t', "#x", 'ends,"\n']
    rows = spark.createDataFrame(list(enumerate(texts, 1)), "row_no long, name string")
    first = replace_export(spark, "names", 1, lambda f: export_report(rows, ("name",), f, headers=("Name, of it",)), str(tmp_path))
    assert [r.name for r in read_export(spark, first, rows.schema).collect()] == texts
    old = read_export(spark, first, rows.schema)
    second = replace_export(spark, "names", 1, lambda f: export_report(rows.limit(2), ("name",), f), str(tmp_path))
    assert current_export(spark, "names", 1, str(tmp_path)) == second != first
    assert old.count() == len(texts) and current_export(spark, "names", 2, str(tmp_path)) is None


def test_captions(spark, odd):
    t = Tables(spark, odd)
    suppliers = tuple(r.id for r in t.partner.where("is_supplier").orderBy("id").limit(2).collect())
    request = MoveRequest(date_from="2024-03-01", partner_ids=suppliers, customer_ids=(1,), product_ids=(10,), state="open")
    shown = {r.caption: r.value for r in filter_captions("receipt", request, t.partner, t.product).orderBy("pos").collect()}
    assert list(shown) == ["Purchase Date", "Store Code", "Supplier Code", "Product Code", "Status"]
    product = t.product.where("id = 10").first()
    assert shown["Product Code"] == (f"[{product.default_code}] " if product.default_code else "") + product.name
    assert shown["Purchase Date"].endswith(" ~ ") and shown["Status"] == "open" and shown["Supplier Code"].count(", ") == 1
