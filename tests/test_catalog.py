import json
import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, frame, read_raw_rows, table, collect_tuples
from tillhouse.catalog import jobs, labels, nutrition, translation, upkeep
from tillhouse.functions import named
from tillhouse.functions.json_values import strip_nulls
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import open_warehouse


def test_surrogate_keys_are_stable_across_loads_and_reruns(spark):
    def load(load_no, *barcodes):
        upkeep.load_barcodes(
            warehouse,
            table(spark, "products", [dict(sku=b, barcode=b) for b in barcodes]),
            load_no,
        )
        return collect_tuples(
            warehouse.read(upkeep.MASTER_TABLE), "barcode", "product_key", "load_no"
        )

    warehouse = open_warehouse(spark)
    assert load(1, "m", "x") == [("m", 1000, 1), ("x", 1010, 1)]
    assert (
        load(2, "a", "x")
        == load(3, "a", "m")
        == [("a", 1020, 2), ("m", 1000, 1), ("x", 1010, 1)]
    )


def test_rejects_caller_supplied_surrogate_keys(spark):
    products = table(spark, "products", [dict(sku="A", barcode="1")]).withColumn(
        "product_key", F.lit(5)
    )
    with pytest.raises(ValueError, match="can't be supplied"):
        upkeep.load_barcodes(open_warehouse(spark), products, 1)


def test_catalog_backfill_is_idempotent(spark, sample):
    warehouse = open_warehouse(spark)
    products = read_table(spark, sample, "products")
    with warehouse.commit() as commit:
        commit.overwrite(upkeep.CATALOG_TABLE, products)
    first_run = upkeep.backfill_tag_columns(warehouse)
    second_run = upkeep.backfill_tag_columns(warehouse)
    assert collect_tuples(first_run) == collect_tuples(second_run)
    assert collect_tuples(second_run, *products.columns) == collect_tuples(products)


def _without_nulls(value, removed):
    if isinstance(value, dict | list):
        removed += [
            x
            for x in (value.values() if isinstance(value, dict) else value)
            if x is None
        ]
    if isinstance(value, dict):
        return {
            key: _without_nulls(x, removed) for key, x in value.items() if x is not None
        }
    return (
        [_without_nulls(x, removed) for x in value if x is not None]
        if isinstance(value, list)
        else value
    )


def _field_length(document, field, expected_type):
    return (
        len(document[field])
        if isinstance(document, dict) and isinstance(document.get(field), expected_type)
        else 0
    )


def test_payload_null_stripping_matches_python_reference(spark, folder):
    results_by_sku = {
        sku: rest
        for sku, *rest in collect_tuples(jobs.product_payload_slimming(spark, folder))
    }
    totals = Counter()
    for product in read_raw_rows(folder, "products"):
        minified, *counts = results_by_sku.pop(product["sku"])
        try:
            parsed = json.loads(product["payload"] or "")
        except ValueError:
            assert [minified, *counts] == [None] * 6
            continue
        removed = []
        stripped = _without_nulls(parsed, removed)
        sizes = [
            _field_length(stripped, "nutriments", dict),
            _field_length(stripped, "labels", list),
            _field_length(parsed, "labels", list),
        ]
        assert json.loads(minified) == stripped and not re.search(
            r"\s", re.sub(r'"(\\.|[^"\\])*"', "", minified)
        )
        assert counts == [
            len(removed),
            *sizes,
            isinstance(stripped, dict) and "packaging" in stripped,
        ]
        totals.update(
            n=1,
            nulls=len(removed),
            before=len(product["payload"].encode()),
            after=len(minified.encode()),
        )
    assert not results_by_sku
    assert collect_tuples(jobs.product_payload_savings(spark, folder)) == [
        tuple(totals.values())
    ]


def test_array_nulls_can_be_kept_and_stripping_is_idempotent(spark):
    text = F.col("text")
    document = frame(
        spark, "text string", [('{"a": [null, {"b": null}, 1.50], "c": null}',)]
    )
    stripped = document.select(
        strip_nulls(text, keep_array_nulls=True), strip_nulls(strip_nulls(text))
    )
    assert collect_tuples(stripped) == [('{"a":[null,{},1.50]}', '{"a":[{},1.50]}')]


def _round_half_up(value):
    return int(math.copysign(math.floor(abs(value) + Fraction(1, 2)), value))


def _parse_pack_size(label):
    text = (label or "").lower().replace("×", "x")
    patterns = (named.AMOUNT_PATTERN, named.COUNT_PATTERN)
    amount_regex, count_regex = (
        re.compile(pattern.replace("(?U:", "(?u:"), re.ASCII) for pattern in patterns
    )
    amount_match = [None, *amount_regex.finditer(text)][-1]
    count_match = count_regex.search(
        text[: amount_match.start()] if amount_match else text
    )
    if amount_match is None:
        return (int(count_match[1]), "ct") if count_match else (None, None)
    unit = "floz" if amount_match[2].startswith("fl") else amount_match[2]
    size = (
        Fraction(amount_match[1])
        * Fraction((named.GRAMS | named.MILLILITRES)[unit])
        * int(count_match[1] if count_match else 1)
    )
    return _round_half_up(size), "g" if unit in named.GRAMS else "ml"


def test_unit_price_ranks_match_exact_fraction_reference(spark, folder):
    expected = []
    priced_rows = []
    rank_by_group = Counter()
    for product in read_raw_rows(folder, "products"):
        row = (
            product["sku"],
            product["category"],
            *_parse_pack_size(product["pack_label"]),
        )
        if row[2]:
            priced_rows.append(
                (
                    Fraction(
                        product["price_cents"] * (10 if row[3] == "ct" else 1000),
                        row[2],
                    ),
                    row,
                )
            )
        else:
            expected.append((*row, None, None))
    for unit_price, row in sorted(priced_rows):
        rank_by_group[row[1], row[3]] += 1
        expected.append(
            (*row, _round_half_up(unit_price), rank_by_group[row[1], row[3]])
        )
    assert_rows_equal(jobs.pack_size_value_ranks(spark, folder), expected)


def test_parses_pack_labels(spark):
    packs = {
        "4×12 FL. OZ": (1420, "ml"),
        "11 oz (312 g)": (312, "g"),
        "500 g x 2": (500, "g"),
        "6ct": (6, "ct"),
    }
    products = table(
        spark, "products", [dict(sku=label, pack_label=label) for label in packs]
    )
    assert {
        sku: tuple(size)
        for sku, *size in collect_tuples(
            labels.rank_by_unit_price(products), "sku", "base_qty", "unit"
        )
    } == packs


def test_pack_price_labels_match_exact_fraction_reference(spark, folder):
    expected = []
    for product in read_raw_rows(folder, "products"):
        (size, unit), grams, price_label, size_matches = (
            _parse_pack_size(product["pack_label"]),
            product["pack_g"] or 0,
            None,
            None,
        )
        if size:
            cents = _round_half_up(
                Fraction(product["price_cents"] * (1 if unit == "ct" else 100), size)
            )
            price_label = f"${cents / 100:.2f} " + (
                "each" if unit == "ct" else f"/ 100 {unit}"
            )
        if unit in ("g", "ml") and grams > 0:
            size_matches = abs(Fraction(size, grams) - 1) <= Fraction(1, 5)
        expected.append((product["sku"], size, unit, price_label, size_matches))
    assert_rows_equal(jobs.pack_price_labels(spark, folder), expected)

    checks = [
        size_matches
        for _, _, unit, _, size_matches in expected
        if unit == "g" and size_matches is not None
    ]
    scores = jobs.pack_price_label_scores(spark, folder).filter("unit = 'g'")
    assert_rows_equal(
        scores.select("checked", "agreement"),
        [(len(checks), sum(checks) / len(checks))],
    )


@pytest.mark.parametrize("job", [jobs.shelf_badge_scores, jobs.allergen_flag_scores])
def test_label_models_are_accurate_on_held_out_products(spark, sample, job):
    scores = job(spark, sample).first()
    assert scores.labelled >= 20 and scores.f1_score >= 0.9


def test_label_predictions_ignore_case_and_held_out_labels(spark, sample):
    def collect_predictions(products):
        flags = nutrition.predict_labels_from_ingredients(
            products,
            jobs.NEW_PRODUCT_CUTOFF,
            "allergens",
            nutrition.ALLERGENS,
            "allergen",
        )
        return collect_tuples(flags, "sku", "allergen", "predicted")

    products = read_table(spark, sample, "products")
    is_new = F.col("listed_on") >= jobs.NEW_PRODUCT_CUTOFF
    mislabelled = F.when(is_new, F.lit(["soy"])).otherwise(F.col("allergens"))
    column_overrides = {"ingredients": F.upper("ingredients"), "allergens": mislabelled}
    assert collect_predictions(
        products.withColumns(column_overrides)
    ) == collect_predictions(products)


def test_held_out_translations_match_agency_reference(spark, sample):
    products = read_table(spark, sample, "products")
    is_training = F.col("listed_on") < jobs.NEW_PRODUCT_CUTOFF
    valid_tags = translation.check_tags(products.filter(~is_training)).filter(
        "numbers_kept AND product_word AND changed"
    )
    reference_tags = dict(collect_tuples(valid_tags, "sku", "tag_es"))
    phrases = translation.build_phrase_table(products.filter(is_training))
    translated = translation.translate_tags(
        products.filter(~is_training), phrases
    ).collect()
    assert len(reference_tags) >= 20 and all(tag.numbers_kept for tag in translated)
    assert sum(
        reference_tags.get(tag.sku) == tag.tag_es for tag in translated
    ) >= 0.85 * len(reference_tags)


def test_new_phrases_are_translated_word_by_word_and_unknown_words_are_counted(spark):
    tags = [
        ("Goat milk 1 l now $2.00", "Leche 1 l ahora 2,00 $"),
        ("Rye loaf 500 g now $3.00", "Pan 500 g ahora 3,00 $"),
        ("Pears 500 g now $1.00", "Peras 500 g ahora 1,00 $"),
        ("Pears 500 g now $1.00", "Manzanas 500 g ahora 9,00 $"),
        ("Zesty rye loaf now $10.25", None),
    ]
    products = table(
        spark,
        "products",
        [dict(sku=str(n), tag_en=en, tag_es=es) for n, (en, es) in enumerate(tags)],
    )
    translated = translation.translate_tags(
        products, translation.build_phrase_table(products)
    )
    assert collect_tuples(translated, "sku", "tag_es", "unknown_words")[3:] == [
        ("3", "Peras 500 g ahora 1,00 $", 0),
        ("4", "Zesty pan ahora 10,25 $", 1),
    ]
