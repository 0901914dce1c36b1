"""Edge-case tables for a small retail chain, with many ties, boundary values, nulls, duplicates and malformed text.

All data here, including the deliberately corrupted files, addresses and reviews, is synthetic.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

STORES = [f"S{n}" for n in range(1, 13)]
SKUS = [f"P{n:07d}" for n in range(60)]
LARGE_INT = 2_000_000_000

BARCODES = [
    "4006381333931",
    " 4006381333931\t",
    "4006381333932",
    "96385074",
    "00012345600012",
    "036000291452",
    "36000291452",
    "",
    "  ",
    "１２３４５６７０",
    "40063813339O1",
    "96385074\n",
    " 96385074",
    "-9638507",
    None,
]
ADDRESSES = [
    "10.0.0.1",
    "10.0.0.65",
    "10.0.1.7",
    "10.9.9.9",
    "192.168.0.1",
    "010.0.0.1",
    "10.0.0",
    "10.0.0.256",
    " 10.0.0.1",
    "10.0.0.1\n",
    "FD00:0:0:1:0:0:0:A",
    "fd00:0:0:1::a",
    "fd00::1:0:0:1",
    "::",
    "::ffff:a00:1",
    "::ffff:10.0.0.1",
    "fe80::1%eth0",
    "fd00::1::2",
    "1:0:2:3:4:5:6:7",
    "",
    "167772161",
    None,
]
SUBNETS = [
    ["10.0.0.0/26", "fd00:0:0:1::/64"],
    ["10.0.0.64/26", "10.0.0.0/26"],
    ["10.0.0.0/8", None],
    ["10.0.1.7/32"],
    ["10.0.1.1/24", "tbd", "10.0.0.0/33", "10.0.0.0", "192.168.0.0/255.255.0.0"],
    ["::/0"],
    ["fd00::/16"],
    [],
    None,
]
PAYLOADS = [
    '{"lane": 1, "qty": 2, "price": 1.005}',
    '{"lane": 1, "qty": -3, "price": 2}',
    '{"lane": 2.0, "qty": "2"}',
    '{"lane": 2147483648, "qty": 1, "price": 1e2}',
    '{"Lane": 1, "qty": 1, "price": "1.5"}',
    ' {"lane": 2} \n',
    '{"lane": 2, "qty": true, "price": 99999999.995}',
    '{"lane": 1} x',
    '{"lane": 1}{"lane": 2}',
    '{"lane": 1}}',
    '{"lane": 1}]',
    "1,2",
    '1,"a":2',
    "{'lane': 1}",
    '{"lane": 1,}',
    '{"price": NaN}',
    '{"lane": 01}',
    '{"lane": 1',
    '[{"lane": 3, "qty": 1}]',
    "null",
    '"text"',
    "7",
    "",
    " ",
    '{"note": "NaN, }", "qty": 4}',
    '{"broken": 1}',
    None,
]
PRODUCT_PAYLOADS = [
    '{"a": null, "labels": [null, "null", null, [null], {"x": null}], "nutriments": {"fat": null, "salt": 1.50}}',
    '{"packaging": {"m": null}, "labels": {"a": 1}, "nutriments": [1, null], "s": "a \\" , null ] \\\\", "z": null}',
    '{"packaging": null, "labels": "[1]", "nutriments": "{}", "null": [[null, null], null, {"a": [null]}]}',
    '{"k\\":null,": 1e3, "packaging": "", "labels": [], "nutriments": {"a": {}, "b": []}}',
    " null ",
    "[null]",
    '"null"',
    '[{"labels": [1]}]',
    "{}",
    '{"a": 1} x',
    '{"a": nul',
    "{'a': 1}",
    "",
    None,
]
PACK_LABELS = [
    "500 g",
    "0.5KG",
    "2 x 250g",
    "4×12 FL. OZ",
    "11 oz (312 g)",
    "500 g x 2",
    "250 g 2 pk 125 g",
    "6ct",
    "0 ct",
    "0 g",
    "1.5 lbs",
    "400 mg",
    "500 mg",
    "2.5 g",
    "3 pack 1 l",
    "2 boxes",
    "12 large",
    "1 gal",
    "10 fl oz",
    "٣ kg",
    "",
    None,
]
NAMES = [
    "Oat milk",
    "oat MILK",
    "Oat  milk ",
    "Plus+ tea",
    "No. 2 rolls",
    "(family) rice",
    "c++ (crisps",
    "[a-c] mix",
    "tea|milk",
    "ri?ce*",
    "a{2}",
    "mix {x}",
    ".*",
    "^oat",
    "rice$",
    "Café crème",
    "İçli köfte",
    "ΟΔΟΣ",
    "\\d rolls",
    "!!!",
    "aaaaaa",
    "Quillow extra fine hazelnut bar",
    "(extra )?fine (hazel|wal)nut",
]
BODIES = [
    "Not BAD at all",
    "badly spoiled",
    "the latest is a chocolate",
    "oat milk",
    "OAT-MLK",
    "plusss tea and plus+ tea",
    "no. 2 rolls, not no 2 rolls",
    "family rice\n",
    "(family) rice",
    "c++ (crisps",
    "b mix {x}",
    "CAFÉ CRÈME",
    "οδος",
    "half a dozen eggs",
    "three 250 g packs, 2 lbs",
    "1.5l x 2.",
    "a couple",
    "the of",
    "aaa",
    "",
    "  ",
    "???",
    "🙂 rice",
    "where is the quillow extra fine hazelnut bar",
    "fine walnut",
    "cook's own - pick",
    None,
]
ITEM = {"sku": "A", "qty": 2, "price_cents": 150}
MANIFESTS = [
    *(
        json.dumps({"totes": totes})
        for totes in (
            [[[ITEM, ITEM]], [ITEM], [[[[[ITEM]]]]]],
            [[["ice [pack]", None, 3, [], {}]]],
            [
                {"sku": 7, "qty": "3", "price_cents": "-20", "subs": None},
                {"sku": "", "qty": 1.0, "subs": [ITEM]},
            ],
            [
                {"sku": "B,]", "qty": LARGE_INT, "price_cents": LARGE_INT},
                {"qty": 2**31},
                {"qty": True},
                {"qty": " 1"},
            ],
            ITEM,
            [],
            None,
            "none",
        )
    ),
    '{"totes": ' + "[" * 1500 + json.dumps(ITEM) + "]" * 1500 + "}",
    '{"totes": [NaN]}',
    '{"totes": [[',
    '[{"totes": [1]}]',
    "{}",
    "",
    None,
]
EXPORT_RECORDS = [
    "S1,2026-11-26,A,2,1.50",
    "S1,2026-11-26,A,+2,-1.5",
    "S1,2026-11-27,,-1,4",
    "S1,,A,1,1.00",
    ",2026-11-26,A,1,",
    "S2,2026-02-30,A,1,1.00",
    "S2,2026-11-26,A,two,1.00",
    "S2,2026-11-26,A,9223372036854775808,1.00",
    "S2,2026-11-26,A",
    'S2,2026-11-26,"A,""x""",1,"2.49"',
    'S2,"2026-11-26","",1,"2,49"',
    "S2,2026-11-26,A, 1,1.00",
    " ",
    "S3,2026-11-26,A,1,1.005",
    "S3,2026-1-26,A,1,123456789",
    "S3,2026-11-26,é,1,1.00,extra",
    "",
    ",,,,",
]
COST_RECORDS = [
    f"{SKUS[1]},x,4,10.02",
    f'{SKUS[1]},"x, tray",8,0.04',
    f"{SKUS[2]},x,3,1.00",
    f"{SKUS[3]},x,6,2.00",
    "UNKNOWN,x,1,0.01",
    f"{SKUS[4]},x,0,1.00",
    f"{SKUS[4]},x,2,1.5",
    ",x,2,1.50",
    f"{SKUS[5]},x,2",
    f"{SKUS[6]},x,1,99999999.99",
]
NOTE_LINES = [
    f'<line no="1"><sku>{SKUS[0]}</sku><qty>4</qty><unit_cost>2.345</unit_cost></line>',
    f'<line no="+2"><sku> {SKUS[1]} </sku><qty>1</qty><qty> 6 </qty><unit_cost>.355</unit_cost></line>',
    f"<line><sku>{SKUS[1]}</sku><qty>{LARGE_INT}</qty><unit_cost>2.34500000000000000000000001</unit_cost></line>",
    f'<line no="x" bay="2"><sku>{SKUS[2]}</sku><qty>2</qty><unit_cost>999999.995</unit_cost><lot>A&amp;B</lot></line>',
    "<line><sku/><qty>0</qty><unit_cost/><É>1</É></line>",
    "<line><sku>UNKNOWN</sku><qty>2147483648</qty><unit_cost>1e2</unit_cost></line>",
    "<line/>",
]
PRICE_SHEET_HTML = f"""<h1>P0000009 from 9.99</h1><TABLE><tr><th>Item</th><th>Cost</th></tr>
<TR class="a"><TD>&nbsp;<b>P0000001</b></TD><td>12.00</td><td>&#36; 10.50</td><td>call</td></TR>
<tr><td>P0000001</td><td>1.00</td></tr><tr><td>P0000002</td><td>12345.00</td></tr>
<tr><th>3.25</th><td>P0000003</td><td>P0000004</td></tr></TABLE>
<p>P0000002 was 4.00, now <em>3.50</em>; P0000001 at 7.00; P0000005 ask; P0000006 1.00 {"x" * 73}
P0000007 2.00 {"x" * 74} P0000008 12345.00 or 1.234 P0000005 &dollar;6.00</p>"""


def _random_sample(rng: random.Random, values: list, max_size: int) -> list:
    return rng.choices(values, k=rng.randint(0, max_size))


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 20
    return rng.sample(all_rows, len(all_rows))


def _vector(rng: random.Random) -> list | None:
    sparse_vector = [float(rng.choice([0, 1, -1])) for _ in range(3)] + [0.0] * 13
    base_vectors = [
        [x * rng.choice([1, 3]) for x in sparse_vector],
        sparse_vector,
        [rng.gauss(0, 1) for _ in range(16)],
    ]
    return rng.choice(
        base_vectors * 4
        + [None, [], [1.0] * 15, [0.0] * 16, [math.nan] * 16, [None] + [1.0] * 15]
    )


def _generate_scans(rng: random.Random) -> list[dict]:
    days = [datetime(2026, 11, day) for day in (1, 2, 15, 16, 22, 23, 24, 29, 30)]
    offsets = [
        timedelta(minutes=m, microseconds=u)
        for m in (0, 15, 45, 90, 135, 181)
        for u in (-1, 0, 0, 1)
    ]
    rows = []
    for scan_id in range(700):
        scanned_at = rng.choice(days) + rng.choice(offsets)
        rows.append(
            dict(
                scan_id=scan_id,
                store_id=(
                    rng.choice(["S1", "S1", "S2", "S3", "s1", "UNKNOWN"])
                    if scan_id
                    else "S4"
                ),
                lane=rng.choice([1, 2]),
                basket_id=rng.randrange(-3, 40),
                channel=rng.choice(["staffed", "pickup", "all", None]),
                scanned_at=scanned_at,
                loaded_at=scanned_at
                + timedelta(
                    seconds=rng.choice([-61, -59, 0, 900, 959, 960, 864_000, 2_000_000])
                ),
                sku=rng.choice([*SKUS[:12], SKUS[0], "UNKNOWN", None]),
                barcode=rng.choice(BARCODES),
                qty=rng.choice([1, 1, 1, 2, 3, 0, -1, 50_000]),
                unit_cents=rng.choice([0, 99, 100, 3500, 70_000, None]),
                voided=bool(scan_id) and rng.random() < 0.1,
                loyalty_id=rng.choice([1, 1, 2, 3, 4, 5, -6, 2**40, None]),
            )
        )
    return _with_duplicates(rng, rows)


def _generate_products(rng: random.Random) -> list[dict]:
    choices = dict(
        barcode=BARCODES[:8] + [None],
        name=NAMES,
        brand=["Acme", "acme", "", None],
        aisle=["A1", "A2", None],
        department=["dairy", "Dairy", "bakery", None],
        category=["milk", "bread", "épices", "milk", None],
        kind=["milk", "milk", "tea", None],
        variant=["mild", "mild", "", None],
        description=BODIES,
        pack_label=PACK_LABELS,
        pack_g=[100, 100, 120, 121, 80, 109, 3, 0, -5, None],
        price_cents=[29, 100, 100, 120, 121, 750, 1005, 0, -35],
        promo_cents=[1, 99, 150, None],
        cost_cents=[70, 90, 0, None],
        tax_bp=[0, 50, 825, None],
        organic=[True, False, False, None],
        nutri_grade=["a", "b", "c", "d", "e", "A", None],
        health_score=[0, 69, 70, 71, 100, -1, None],
        high_risk_additives=[0, 1, None],
        in_stock=[True, True, False, None],
        shelf_level=[1, 2, 3, None],
        facings=[1, 4, LARGE_INT, None],
        weekly_units=[1.5, 20.0, 7.25, 300.0, 0.0, None],
        listed_on=[date(2026, 9, 30), date(2025, 1, 1), date(2026, 10, 1)],
        payload=PRODUCT_PAYLOADS,
        ingredients=[
            "PEANUTS, salt",
            "milk",
            "coconut milk,,",
            "",
            "water, hazelnutty oil 2%",
            "крупа 🙂",
            None,
        ],
        allergens=[
            [],
            ["milk"],
            ["milk", None, "milk"],
            ["peanuts", "Egg"],
            ["tree_nuts"],
            None,
        ],
        badges=[[], ["vegan", None], ["vegan", "gluten_free"], None],
        tag_en=["Milk 1 l now $4.19", "Tea 09", " CAFÉ ", "", None],
        es_keywords=["leche|", "|", "té|Leche", None],
        tag_es=["Leche 1 l ahora 4,19 $", "19 4 1 LECHE", "TÉ 9", "café\n", "", None],
    )
    return [
        {
            name: values[n % len(values)] if len(values) > 10 else rng.choice(values)
            for name, values in choices.items()
        }
        | dict(
            sku=sku,
            substitutes=rng.choice(
                [
                    None,
                    *[
                        _random_sample(
                            rng, [*SKUS[max(n - 3, 0) : n + 3], "UNKNOWN", None], 5
                        )
                    ]
                    * 5,
                ]
            ),
            embedding=_vector(rng),
        )
        for n, sku in enumerate(SKUS)
    ]


def _generate_stores(rng: random.Random) -> list[dict]:
    time_zones = [
        "America/Chicago",
        "Australia/Lord_Howe",
        "America/Havana",
        "UTC",
        "Mars/Olympus",
        "+02:00",
        "PST",
        None,
    ]
    texts = [
        "Équipe Ｍart ﬁne!",
        "--a__b--",
        "x" * 61 + "_-yz",
        "x" * 63,
        "商店",
        " Ops  North ",
        "ops-north",
        None,
    ]
    roads = [
        dict(to_store=store, minutes=minutes)
        for store in [*STORES, "UNKNOWN", None]
        for minutes in (5, 9, None)
    ]
    return [
        dict(
            store_id=store,
            name=rng.choice(texts[:-1]),
            region=["north", "south", None, "North"][n % 4],
            time_zone=time_zones[n % len(time_zones)],
            x_m=rng.choice([0, 0, -2500, 3000, None]),
            y_m=rng.choice([0, 0, 4000, -1]),
            owner=rng.choice(texts),
            cost_center=rng.choice(texts),
            retention_days=rng.choice([7, 0, -30, None]),
            surplus_cases=rng.choice([5, 5, 0, None]),
            short_cases=rng.choice([5, 5, 0, None]),
            subnets=SUBNETS[n % len(SUBNETS)],
            roads=_random_sample(rng, roads, 5) if n else None,
        )
        for n, store in enumerate(STORES)
    ]


def _generate_shelf_days(rng: random.Random) -> list[dict]:
    rows = []
    for store in STORES[:3]:
        for n, sku in enumerate([*SKUS[:7], "UNKNOWN"]):
            end_date = date(2026, 12, 2) if store == "S3" else date(2026, 11, 30)
            num_days = rng.choice([1, 14, 40, 70, 70, 420])
            price = 200
            for days_remaining in range(num_days, 0, -1):
                if n % 2 and rng.random() < 0.25:
                    continue
                day = end_date - timedelta(days=days_remaining - 1)
                price += rng.choice([-10, 0, 10]) if n > 1 else 0
                base_units = [
                    10,
                    10 if days_remaining > 9 else 30,
                    0 if days_remaining > 20 else 13,
                ][n % 3]
                rows.append(
                    dict(
                        store_id=store,
                        sku=sku,
                        sale_date=day,
                        units=(
                            base_units
                            if n < 3
                            else rng.choice(
                                [base_units, base_units + 3, base_units - 3, 0]
                            )
                        ),
                        price_cents=rng.choice([price] * 9 + [None]),
                        on_promo=price < 200 if n == 2 else rng.random() < 0.2,
                        on_hand=rng.choice([5, 5, 5, 20, 0, -4, None]),
                        par=rng.choice([20, 5, None]),
                        pack=rng.choice([5, 6, 0, -1, None]),
                        sell_by=rng.choice(
                            [
                                None,
                                *(
                                    day + timedelta(days=offset)
                                    for offset in range(-1, 5)
                                ),
                            ]
                        ),
                        forecast_units=rng.choice(
                            [4.5, 12.0, 12.0, 0.0, math.nan, math.inf, None]
                        ),
                        stockout=rng.choice([True, False, False, None]),
                        max_temp_c=rng.choice(
                            [
                                -0.0,
                                0.0,
                                -3.5,
                                days_remaining % 5 - 9.0,
                                math.nan,
                                math.inf,
                                None,
                            ]
                        ),
                        foot_traffic=(
                            None
                            if store == "S2"
                            else rng.choice([100, 100 + days_remaining % 3, None])
                        ),
                    )
                )
    return _with_duplicates(rng, rows)


def _generate_logs(rng: random.Random) -> dict[str, str]:
    timestamps = [
        "2026-11-01T00:00:00",
        "2026-11-01T00:00:01",
        "2026-11-02T10:00:00",
        "2026-10-31T23:59:59",
        "soon",
        None,
    ]
    malformed_lines = [
        '{"workspace_id": "W"',
        "[1]",
        "",
        '{"job_id": "1", "name": "store-x"}',
    ]

    def generate_jsonl(count: int, **choices: list) -> str:
        entries = [
            json.dumps({name: rng.choice(values) for name, values in choices.items()})
            for _ in range(count)
        ]
        return "\n".join(entries + malformed_lines + entries[:5])

    job_keys = dict(workspace_id=["W", "X", None], job_id=list("123456"))
    base_tags = [
        {"feature": "close", "store": store, "report": "tax"} for store in ("S1", None)
    ]
    extra_tags = [{}, {"": "x"}, {"@@a": "x"}, {"a@@": None}, {"a.b": ""}]
    extra_tags += [{"k" * 129: "x"}, {"k": "é" * 128}, {"k": "v" * 129}]
    extra_tags += [{f"t{n}": "1" for n in range(count)} for count in (17, 18)]
    return {
        "jobs/a.jsonl": generate_jsonl(
            40,
            **job_keys,
            name=["store-a", "store-b", "Store-c", None],
            change_time=timestamps,
            delete_time=[None] * 9 + timestamps,
        ),
        "runs/a.jsonl": generate_jsonl(
            300,
            **job_keys,
            update_id=["1", "2", "3", None],
            update_type=["REFRESH", "FULL_REFRESH", None],
            result_state=["COMPLETED", "FAILED", "CANCELED", "completed", None, None],
            period_start=timestamps,
            period_end=timestamps,
        ),
        "queries/a.jsonl": generate_jsonl(
            120,
            statement_id=list("abcdef"),
            produced_rows=[1, 20, -3, 2.0, "7", True, None],
            tags=[base | extra for base in base_tags for extra in extra_tags]
            + [{"feature": "Close"}, {"feature": "close"}, None],
        ),
    }


def _generate_drop_files(rng: random.Random) -> list[dict]:
    header = "store_id,scan_date,sku,qty,unit_price"
    files = {
        "exports/S1_2026-11-26.csv": "\n".join([header, *EXPORT_RECORDS * 20]),
        "exports/S2_2026-11-26.csv": "\r\n".join([header, *EXPORT_RECORDS, ""]),
        "exports/S2_2026-11-27.csv": 'qty,"sku",card_last4,Store_id\n5,A,1234,S2\n',
        "exports/S3_2026-11-26.csv": "",
        "exports/S3_2026-11-27.csv": header,
        "exports/S3_2026-11-28.csv.tmp": "x" * 4096,
        "exports/s3_2026-11-29.csv": "é" * 2048 + "x",
        "corrections/S1_2026-11-26.csv": "\n".join([header, *EXPORT_RECORDS[1:6]]),
        "costs/A_1.csv": "\n".join(["sku,product,units,case_cost", *COST_RECORDS]),
        "costs/A_9.csv": "\n".join(["sku,product,units,case_cost", *COST_RECORDS[:3]]),
        "costs/A_10.csv": "\n".join(
            ["sku,product,units,case_cost", *reversed(COST_RECORDS)]
        ),
        "costs/B_C 100%_1.csv": "\n".join(
            ["sku,product,units,case_cost", *COST_RECORDS]
        ),
        "costs/B_C 100%_2.csv": "",
        "costs/D_01.csv": "sku,units,case_cost,contact_email,phone\nA,1,1.00,x,y",
        "costs/_7.csv": "sku,units,case_cost\nA,1,1.00",
        "sandbox/a/b.csv": "email,Email,birthday\r\n",
        "loose.csv": "email",
        "sheets/a.html": PRICE_SHEET_HTML,
        "sheets/empty.html": "",
        "receipts/a.txt": (
            "MILK 1.5L 2 @ 3.39\n\nNO. 2 ROLLS 6 CT 1 @ 0.99\nPLUMS 0.50 LB @ 1.01/LB\nplums 2 oz 1 @ 1.00\n \n"
            "TEA 1 @ 1.00\r\nTEA 1 @ 1.0\nGOLD 9223372036854775807 @ 2.00\nGOLD 99999999999999999999 @ 0.00\npacked\n"
            "A\rB ٣ 3 @ 1.00\n$1 \\ 2 LB 1 @ 1.00"
        ),
        "receipts/b.txt": "THANK YOU\n",
        "receipts/c.txt": "",
        "asn/cut.xml": '<delivery id="D1" store="S1">' + NOTE_LINES[0],
        "asn/empty.xml": "",
        "asn/no-store.xml": f'<delivery id="D1">{NOTE_LINES[0]}</delivery>',
    }
    for n in range(40):
        lines = "".join(_random_sample(rng, NOTE_LINES[:4] * 3 + NOTE_LINES, 3))
        root_attrs = f'id="D{rng.randrange(12)}" supplier="A &amp; B" store="{rng.choice(["S1", "S2", "S9"])}"'
        files[f"asn/{n}.xml"] = (
            f'<?xml version="1.0" encoding="UTF-8"?><delivery {root_attrs}>{lines}</delivery>'
        )
    timestamps = [
        datetime(2026, 11, 30),
        datetime(2026, 11, 30, 2, 1),
        datetime(2026, 11, 30, 23),
        datetime(2026, 12, 1),
    ]
    return [
        dict(path=path, content=content, store_id=rng.choice(["S1", None]))
        | dict(sent_at=rng.choice(timestamps), loaded_at=rng.choice(timestamps))
        for path, content in (files | _generate_logs(rng)).items()
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def generate_rows(
        count: int, id_col: str | None = None, **choices: list
    ) -> list[dict]:
        return [
            ({id_col: n} if id_col else {})
            | {name: rng.choice(values) for name, values in choices.items()}
            for n in range(count)
        ]

    timestamps = [datetime(2026, 11, day, 8) for day in (1, 10, 20, 23, 24, 30)]
    coordinates = [
        0,
        1,
        -1,
        1500,
        2000,
        2500,
        2501,
        -2500,
        -5000,
        512,
        4096,
        1_000_000_000,
        None,
    ]
    slots = generate_rows(
        40,
        sku=[*SKUS[:12], "UNKNOWN", None],
        kind=["pct", "pct", "off", "PCT", None],
        amount=[0, 15, 50, 100, 101, -5, None],
        min_qty=[1, 2, 3, 0, None],
    )
    dst_transitions = [
        datetime(2026, 11, 1),
        datetime(2026, 3, 8),
        datetime(2026, 10, 4),
        datetime(2026, 4, 5),
    ]
    words = ["a", "é🙂", "x y", "end\n", "\ttab", "cr\r", "gap \n \r\n", "\f"]
    return {
        "scans": _generate_scans(rng),
        "products": _generate_products(rng),
        "stores": _generate_stores(rng),
        "shelf_days": _generate_shelf_days(rng),
        "drop_files": _generate_drop_files(rng),
        "homes": generate_rows(
            150,
            "home_id",
            x_m=coordinates,
            y_m=coordinates,
            loyalty_id=[1, 3, 99, 2**40, None],
            emailed=[True, False, None],
        ),
        "flyers": generate_rows(
            60,
            "flyer_id",
            x1=coordinates,
            y1=coordinates,
            x2=coordinates,
            y2=coordinates,
            households=[10, LARGE_INT, None],
            slots=[None, [None], *(_random_sample(rng, slots, 6) for _ in range(30))],
        ),
        "lane_events": _with_duplicates(
            rng,
            generate_rows(
                400,
                "event_id",
                store_id=STORES[:4],
                lane=[1, 1, 1, 2],
                read_at=timestamps[:3],
                raw_ip=ADDRESSES,
                scan_counter=[0, 5, 5, 9, 2**40, None],
                payload=PAYLOADS,
            )
            + [dict(event_id=-1, store_id="S9", scan_counter=3)],
        ),
        "price_files": generate_rows(
            150,
            store_id=[*STORES[:4], "S999999"],
            file_version=[1, 2, 5, 9, 10],
            sku=[*SKUS[:7], "UNKNOWN"],
            price_cents=[0, 80, 80, 80, 100, -16],
            cost_cents=[79, 101, None],
            on_promo=[True, False, None],
            sent_at=timestamps,
            loaded_at=timestamps,
        ),
        "price_feed": generate_rows(
            500,
            feed_batch=[1, 2, 3, 31, 32, 46, 53, 60],
            sku=SKUS[:9],
            price_cents=[100, 100, 133, 0, -7],
            layer=["chain"] * 5
            + ["promo", "clearance", "region:north", "store:S2", "Chain"],
            effective_date=[ts.date() for ts in timestamps] + [date(2026, 12, 1)],
        ),
        "web_orders": _with_duplicates(
            rng,
            generate_rows(
                400,
                "order_id",
                store_id=[*STORES[:3] * 3, *STORES[3:8], "UNKNOWN"],
                promise_hours=[0, 1, 2, 24, -1, None],
                placed_local=[
                    day + timedelta(minutes=m)
                    for day in dst_transitions
                    for m in (-1350, -30, 30, 90, 105, 135)
                ],
                doc=MANIFESTS,
                voids=[0, 0, 1, 3, 4, -1, None],
                picks=[
                    None,
                    [],
                    [SKUS[0]],
                    [SKUS[1], None, SKUS[1]],
                    ["UNKNOWN", SKUS[2], SKUS[3], SKUS[3]],
                ],
            ),
        ),
        "shopper_texts": [
            row | dict(embedding=_vector(rng))
            for row in generate_rows(
                400,
                "text_id",
                kind=["review", "search", "receipt", "list"],
                store_id=[*STORES, None],
                written_at=timestamps,
                body=BODIES,
                sku=[*SKUS[:9], "UNKNOWN", None],
                issue=["price", "staff", "none", "Price", None],
                sentiment=["mixed", "negative", None],
                problem=[True, False, None],
            )
        ],
        "products_next": [
            dict(sku=sku, description=body, aisle="A1")
            for sku, body in zip(SKUS[2:], BODIES)
        ],
        "benchmark": [
            dict(text=text)
            for text in [
                None,
                " ",
                "in no document",
                *(" ".join(words[:n]).upper()[1:] for n in (1, 2, 3, 3)),
            ]
        ],
        "documents": [
            dict(text=text)
            for text in [
                None,
                "",
                " \n",
                *(" ".join(rng.choices(words, k=n)) for n in (1, 100, 101, 500, 2345)),
            ]
        ],
    }
