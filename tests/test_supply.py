import re
from collections import Counter
from datetime import date
from decimal import Decimal
from html.parser import HTMLParser
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from tests.awkward import LARGE_INT, NOTE_LINES, PRICE_SHEET_HTML, SKUS
from tests.support import assert_rows_equal, read_raw_rows, table, collect_tuples
from tillhouse.plans.scratch import get_checkpoint_root
from tillhouse.sources.filesystem import SharedPath
from tillhouse.sources.tables import read_tables
from tillhouse.sources.warehouse import Warehouse, open_warehouse
from tillhouse.streaming.replay import split_by_arrival
from tillhouse.supply import costs, jobs, notes, receiving, sheets


def test_note_lines_rescue_values_that_do_not_match_schema(spark):
    content = f'<delivery id="D" supplier="A &amp; B">{"".join(NOTE_LINES)}</delivery>'
    # The second file is deliberately truncated.
    files = [
        dict(path="asn/a.xml", content=content),
        dict(path="asn/b.xml", content=content[:-3]),
    ]
    parsed_notes = notes.read_notes(table(spark, "drop_files", files))
    lines = notes.extract_note_lines(parsed_notes)
    assert collect_tuples(notes.filter_malformed_notes(parsed_notes), "path") == [
        ("asn/b.xml",)
    ]
    assert collect_tuples(
        lines, "position", "line_no", "sku", "qty", "unit_cost", "rescued"
    ) == [
        (1, 1, SKUS[0], 4, Decimal("2.34"), None),
        (2, 2, SKUS[1], 6, Decimal("0.36"), None),
        (3, None, SKUS[1], LARGE_INT, Decimal("2.35"), None),
        (
            4,
            None,
            SKUS[2],
            2,
            None,
            ["_bay=2", "_no=x", "lot=A&B", "unit_cost=999999.995"],
        ),
        (5, None, "", 0, None, ["unit_cost=", "É=1"]),
        (6, None, "UNKNOWN", None, None, ["qty=2147483648", "unit_cost=1e2"]),
        (7, None, None, None, None, None),
    ]
    assert_rows_equal(
        notes.compute_note_totals(lines),
        [("D", "A & B", "asn/a.xml", 7, 3, Decimal("4700000011.52"), 3)],
    )


def _read_delivery_notes(folder):
    """Yield (file, delivery ID, store, lines) in arrival order, with each line as (sku, positive quantity or None)."""

    def get_child_text(line, tag):
        elements = line.getElementsByTagName(tag)
        return (
            "".join(node.data for node in elements[-1].childNodes).strip()
            if elements
            else ""
        )

    def parse_quantity(text):
        return (
            int(text)
            if re.fullmatch(r"\+?[0-9]+", text) and 0 < int(text) < 2**31
            else None
        )

    for file in sorted(
        read_raw_rows(folder, "drop_files"),
        key=lambda file: (file["loaded_at"], file["path"]),
    ):
        if file["path"].startswith("asn/"):
            try:
                root = minidom.parseString(file["content"]).documentElement
            except ExpatError:
                yield file, "", "", None
                continue
            lines = [
                (
                    get_child_text(line, "sku"),
                    parse_quantity(get_child_text(line, "qty")),
                )
                for line in root.getElementsByTagName("line")
            ]
            yield file, root.getAttribute("id"), root.getAttribute("store"), lines


def test_ingests_all_lines_of_well_formed_notes(spark, folder):
    parsed_notes = list(_read_delivery_notes(folder))
    expected = [
        (file["path"], n, sku)
        for file, _, _, lines in parsed_notes
        for n, (sku, _) in enumerate(lines or [], 1)
    ]
    assert_rows_equal(
        jobs.delivery_note_ingest(spark, folder)
        .select("path", "position", "sku")
        .fillna(""),
        expected,
    )
    malformed = [(file["path"],) for file, _, _, lines in parsed_notes if lines is None]
    assert_rows_equal(
        jobs.malformed_delivery_notes(spark, folder).select("path"), malformed
    )


def _book_deliveries_sequentially(folder):
    stock = {}
    for row in sorted(
        read_raw_rows(folder, "shelf_days"), key=lambda row: row["sale_date"]
    ):
        store_sku = row["store_id"], row["sku"]
        stock[store_sku] = (
            stock.get(store_sku, 0) if row["on_hand"] is None else row["on_hand"]
        )
    statuses, receipts, booked_ids = [], [], set()
    for file, delivery_id, store, lines in _read_delivery_notes(folder):
        if not (delivery_id and store):
            statuses.append((file["path"], None, None, "unreadable", 0, 0))
        elif delivery_id in booked_ids:
            statuses.append((file["path"], delivery_id, store, "already booked", 0, 0))
        elif not all(qty and (store, sku) in stock for sku, qty in lines):
            statuses.append((file["path"], delivery_id, store, "bad line", 0, 0))
        else:
            statuses.append(
                (
                    file["path"],
                    delivery_id,
                    store,
                    "committed",
                    len(lines),
                    sum(qty for _, qty in lines),
                )
            )
            booked_ids.add(delivery_id)
            for sku, qty in lines:
                stock[store, sku] += qty
                receipts.append((file["path"], delivery_id, store, sku, qty))
    return (
        statuses,
        receipts,
        [(*store_sku, on_hand) for store_sku, on_hand in stock.items()],
    )


def test_booking_matches_sequential_reference(spark, folder):
    assert_rows_equal(
        jobs.goods_receipt_booking(spark, folder),
        _book_deliveries_sequentially(folder)[0],
    )


def test_incremental_booking_is_idempotent(spark, awkward):
    files, shelf_days = read_tables(spark, awkward, "drop_files", "shelf_days")
    warehouse = open_warehouse(spark)
    for batch in [*split_by_arrival(files, "loaded_at", 2), files]:
        receiving.book_deliveries(warehouse, batch, shelf_days)
    for name, expected in zip(
        (receiving.NOTE_STATUS_TABLE, receiving.RECEIPTS_TABLE, receiving.STOCK_TABLE),
        _book_deliveries_sequentially(awkward),
    ):
        assert_rows_equal(warehouse.read(name), expected)


def test_restock_split_matches_python_reference(spark, folder):
    delivery_date = date(2026, 11, 30)
    sent_notes = [
        note
        for file, *note in _read_delivery_notes(folder)
        if file["sent_at"].date() == delivery_date
    ]
    latest_notes = {
        delivery_id: (store, lines)
        for delivery_id, store, lines in sent_notes
        if delivery_id and store
    }
    received = Counter()
    for store, lines in latest_notes.values():
        for sku, qty in lines:
            if sku and qty:
                received[store, sku] += qty
    free_capacity = {
        (row["store_id"], row["sku"]): max(row["par"] - row["on_hand"], 0)
        for row in read_raw_rows(folder, "shelf_days")
        if row["sale_date"] == delivery_date
        and None not in (row["par"], row["on_hand"])
    }
    expected = [
        (
            *store_sku,
            n,
            (shelf_qty := min(n, free_capacity.get(store_sku, 0))),
            n - shelf_qty,
        )
        for store_sku, n in received.items()
    ]
    assert_rows_equal(jobs.receiving_restock_split(spark, folder), expected)


def _make_cost_files(spark, **skus_by_file):
    files = [
        dict(
            path=f"costs/{name}.csv",
            content="sku,units,case_cost\n"
            + "".join(f"{sku},1,1.00\n" for sku in skus),
        )
        for name, skus in skus_by_file.items()
    ]
    return table(spark, "drop_files", files)


def test_newer_cost_list_fully_replaces_staged_list_and_older_is_ignored(spark):
    staging = open_warehouse(spark)
    costs.stage_latest_costs(
        staging, _make_cost_files(spark, X_2="AB", Y_2="A", Z_2="A")
    )
    staged = costs.stage_latest_costs(
        staging, _make_cost_files(spark, X_3="BC", Y_1="D", Z_3="")
    )
    assert collect_tuples(staged, "supplier", "sku", "delivery") == [
        ("X", "B", "3"),
        ("X", "C", "3"),
        ("Y", "A", "2"),
    ]


def test_restaging_cleans_up_staging_data(spark, awkward):
    assert not jobs.supplier_cost_restage(spark, awkward).isEmpty()
    assert not [
        name
        for name in SharedPath(spark, get_checkpoint_root(spark)).names()
        if name.startswith("cost-staging")
    ]


def test_cost_reload_preserves_comments_and_adds_view_column(spark, awkward, tmp_path):
    jobs.cost_table_reload(spark, awkward, warehouse_dir=str(tmp_path))
    before, after = (
        Warehouse(spark, str(tmp_path)).snapshot(version) for version in (1, 2)
    )
    assert set(after.schema(costs.COSTS_TABLE).names) - set(
        before.schema(costs.COSTS_TABLE).names
    ) == {"unit_cost", "delivery"}
    assert after.comment(costs.COSTS_TABLE) == costs.COSTS_COMMENT
    assert after.read(costs.COSTS_TABLE).schema["case_cost"].metadata == {
        "comment": "Dollars per case"
    }
    assert spark.table("supplier_prices").columns == [
        "supplier",
        "sku",
        "case_cost",
        "unit_cost",
    ]


def test_manifest_diff_reports_removed_changed_and_new_files(spark):
    manifest = costs.fingerprint_files(
        _make_cost_files(spark, X_1="A", Y_1="A", Z_1="A")
    )
    differences = costs.diff_manifest(
        manifest, _make_cost_files(spark, X_1="A", Y_1="B", W_1="A")
    )
    assert_rows_equal(
        differences,
        [
            ("costs/W_1.csv", "new"),
            ("costs/Y_1.csv", "changed"),
            ("costs/Z_1.csv", "removed"),
        ],
    )


def test_sheet_extraction_prefers_tables_over_free_text(spark):
    sheet_costs = sheets.extract_sheet_costs(
        table(
            spark, "drop_files", [dict(path="sheets/a.html", content=PRICE_SHEET_HTML)]
        )
    )
    assert [
        (sku[-1], str(cost), source)
        for _, sku, cost, source in collect_tuples(sheet_costs)
    ] == [
        ("1", "10.50", "table"),
        ("2", "3.50", "text"),
        ("3", "3.25", "table"),
        ("5", "6.00", "text"),
        ("6", "1.00", "text"),
        ("9", "9.99", "text"),
    ]


class _PriceSheetParser(HTMLParser):
    """Collects a sheet's table rows as lists of cell texts, and the text outside tables."""

    def __init__(self, markup):
        super().__init__()
        self.rows = []
        self.loose = ""
        self.in_table = False
        self.feed(markup)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.in_table |= tag == "table"
        if tag == "tr":
            self.rows.append([""])
        elif tag in ("td", "th"):
            self.rows[-1].append("")

    def handle_endtag(self, tag):
        self.in_table &= tag != "table"

    def handle_data(self, data):
        if not self.in_table:
            self.loose += f" {data}"
        elif self.rows:
            self.rows[-1][-1] += f" {data}"


def test_sheet_rows_match_reference_html_parser(spark, folder):
    amount_pattern = r"\b\d{1,4}\.\d\d\b"
    expected = {}
    for file in read_raw_rows(folder, "drop_files"):
        if file["path"].startswith("sheets/"):
            sheet = _PriceSheetParser(file["content"])
            for row in sheet.rows:
                skus = [
                    cell.strip()
                    for cell in row
                    if re.fullmatch(r"P\d{7}", cell.strip())
                ]
                amounts = [
                    cleaned
                    for cell in row
                    if re.fullmatch(
                        amount_pattern, cleaned := cell.replace("$", "").strip()
                    )
                ]
                if skus and amounts:
                    expected.setdefault(
                        (file["path"], skus[0]), (Decimal(amounts[-1]), "table")
                    )
            parts = re.split(r"(P\d{7})", " ".join(sheet.loose.split()))
            for sku, trailing_text in zip(parts[1::2], parts[2::2]):
                if len(trailing_text) <= 80 and (
                    amounts := re.findall(amount_pattern, trailing_text)
                ):
                    expected.setdefault(
                        (file["path"], sku), (Decimal(amounts[-1]), "text")
                    )
    assert_rows_equal(
        jobs.supplier_sheet_rows(spark, folder),
        [key + value for key, value in expected.items()],
    )


def test_sheet_extraction_handles_quoted_brackets_and_nested_tables(spark):
    sheet = """<table><tr><td title="a>b">P0000001</td><td>1.00</td></tr>
        <tr><td>P0000002<td><table><tr><td>P0000003<td>3.00</table><td>2.00</td></tr>
        <tr><td>ask about P0000004 at 4.00</td></tr></table><!-- a > P0000006 6.00 --><p>P0000005 5.00"""
    sheet_costs = sheets.extract_sheet_costs(
        table(spark, "drop_files", [dict(path="sheets/a.html", content=sheet)])
    )
    sources = {1: "table", 2: "table", 3: "table", 5: "text"}
    assert collect_tuples(sheet_costs.drop("path")) == [
        (f"P000000{n}", Decimal(n), source) for n, source in sources.items()
    ]


def test_note_parsing_preserves_text_with_nested_fields_and_namespaces(spark):
    line = '<line no="1"><qty>1<b/>2</qty><lot><code>L9</code></lot></line>'
    content = f'<delivery xmlns="urn:x" id="D">{line}</delivery>'
    lines = notes.extract_note_lines(
        notes.read_notes(
            table(spark, "drop_files", [dict(path="asn/a.xml", content=content)])
        )
    )
    assert collect_tuples(lines, "delivery_id", "line_no", "qty", "rescued") == [
        ("D", 1, 12, ["lot=L9"])
    ]


def test_large_delivery_number_sorts_as_latest_and_is_not_truncated(spark):
    staging = open_warehouse(spark)
    files = _make_cost_files(spark, a_7="A", a_202611300900="B")
    assert collect_tuples(costs.select_cost_files(files, age=1), "path") == [
        ("costs/a_7.csv",)
    ]
    costs.stage_latest_costs(staging, _make_cost_files(spark, a_7="A"))
    staged = costs.stage_latest_costs(staging, files)
    assert collect_tuples(staged, "sku", "delivery") == [("B", "202611300900")]
    with pytest.raises(Exception, match="delivery 202611300900 of a"):
        costs.propose_prices(
            staged, table(spark, "products", [dict(sku="B")])
        ).collect()
