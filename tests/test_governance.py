from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows_equal, frame, read_raw_rows, table, collect_tuples
from tillhouse.governance import access, copies, jobs, labels
from tillhouse.sources.warehouse import open_warehouse

LABEL_CASES = {
    "Équipe Ｍart ﬁne!": ("equipe-mart-fine", False),
    "--a__b--": ("a__b", False),
    "Ops — North": ("ops-north", False),
    "Ops—North": ("opsnorth", False),
    "商店": ("", False),
    "x" * 63: ("x" * 63, False),
    "x" * 61 + "_-yz": ("x" * 61, True),
    None: ("", False),
}


def test_normalizes_label_values(spark):
    stores = table(
        spark,
        "stores",
        [dict(store_id=str(n), owner=text) for n, text in enumerate(LABEL_CASES)],
    )
    owners = labels.build_store_labels(stores).filter("label_key = 'owner'")
    assert [row[2:] for row in collect_tuples(owners)] == list(LABEL_CASES.values())


def test_label_cleanup_is_idempotent(spark, folder):
    cleaned = collect_tuples(jobs.store_label_cleanup(spark, folder), "label_value")
    assert len(cleaned) == 6 * len(read_raw_rows(folder, "stores"))
    cleaned_twice = labels.build_store_labels(
        table(spark, "stores", [dict(store_id=value) for (value,) in cleaned])
    )
    assert (
        collect_tuples(cleaned_twice.filter("label_key = 'store'"), "label_value")
        == cleaned
    )


@pytest.mark.parametrize(
    "label", [("9lives", "ok"), ("", "ok"), ("owner", "Ops"), ("owner", "x" * 64)]
)
def test_invalid_label_fails_validation(spark, label):
    with pytest.raises(PySparkException, match="invalid label"):
        labels.validate_labels(
            frame(spark, "label_key string, label_value string", [label])
        ).count()


def test_owner_summary_groups_by_normalized_name(spark):
    stores = [
        dict(store_id="1", owner="Ops North", cost_center="KS 1", retention_days=7),
        dict(store_id="2", owner="ops-north!", cost_center="ks/1", retention_days=30),
        dict(store_id="3", owner="OPS NORTH"),
    ]
    assert_rows_equal(
        labels.summarize_by_owner(
            labels.build_store_labels(table(spark, "stores", stores))
        ),
        [("ops-north", 3, 1, 7, 30)],
    )


def test_detects_drift_from_swapped_prices_and_deleted_category(spark):
    def make_price_book(*rows):
        return frame(spark, "sku string, category string, price_cents int", rows)

    source = open_warehouse(spark)
    replica = open_warehouse(spark)
    copies.write_price_book(
        source,
        make_price_book(("A", "x", 1), ("B", "x", 2), ("C", None, 3), ("D", "y", 4)),
    )
    copies.copy_price_book(source, replica)
    copies.write_price_book(
        source, make_price_book(("A", "x", 2), ("B", "x", 1), ("C", None, 3))
    )
    assert_rows_equal(
        copies.compare_price_books(source, replica),
        [
            ("all", None, 3, 4, 6, 10, False),
            ("category", None, 1, 1, 3, 3, True),
            ("category", "x", 2, 2, 3, 3, False),
            ("category", "y", 0, 1, 0, 4, False),
        ],
    )


def test_price_view_filters_by_store_and_masks_cost_for_non_buyers(spark):
    files = table(
        spark, "price_files", [dict(cost_cents=75), dict(store_id="S2", cost_cents=1)]
    )
    assert collect_tuples(
        access.price_view(files, "S1", "buyer"), "store_id", "cost_cents", "margin_pct"
    ) == [("S1", 75, 25)]
    assert collect_tuples(
        access.price_view(files, "S1", "Buyer"), "cost_cents", "margin_pct"
    ) == [(None, None)]
    assert access.price_view(files, "S3", "buyer").isEmpty()


@pytest.mark.parametrize("store_id, role", [(None, "buyer"), ("S1", None)])
def test_rejects_request_missing_store_or_role(spark, store_id, role):
    files = table(spark, "price_files", [{}])
    with pytest.raises(ValueError, match="needs a store and a role"):
        access.price_view(files, store_id, role)
    with pytest.raises(PySparkException, match="a request has no"):
        access.serve_price_requests(
            files, frame(spark, "store_id string, role string", [(store_id, role)])
        ).collect()


def test_audits_custom_policies(spark):
    prices = frame(
        spark, "store_id string, price_cents int", [("S1", 5), ("S1", 50), ("S2", None)]
    )
    audit = access.audit_policies(
        prices, {"cheap": "price_cents < 10", "free": "price_cents = 0"}
    )
    expected = [
        ("cheap", 1, 1, False),
        ("free", 0, 0, True),
        ("visible", 1, 1, False),
        ("uncovered", 2, 2, False),
    ]
    assert_rows_equal(audit, expected)


def test_job_run_report_filters_by_start_date_and_name_pattern(spark, sample):
    def get_update_counts(**kwargs):
        return dict(
            collect_tuples(
                jobs.job_run_report(spark, sample, **kwargs), "name", "updates"
            )
        )

    all_counts = get_update_counts(name_pattern="%")
    recent_counts = get_update_counts(since=date(2026, 11, 20))
    assert set(recent_counts) < set(all_counts)
    assert all(
        name.startswith("store") and recent_counts[name] < all_counts[name]
        for name in recent_counts
    )


def test_loads_policies_from_file(spark, awkward, tmp_path):
    policy_file = tmp_path / "policies.json"
    policy_file.write_text('{"paid": "price_cents > 0"}')
    audit = dict(
        collect_tuples(
            jobs.price_policy_audit(spark, awkward, policy_file=str(policy_file)),
            "scope",
            "n_rows",
        )
    )
    uncovered = collect_tuples(
        jobs.uncovered_price_rows(spark, awkward, policy_file=str(policy_file)),
        "price_cents",
    )
    assert (
        audit["paid"] == audit["visible"] > 0
        and audit["uncovered"] == len(uncovered)
        and max(uncovered) == (0,)
    )


def test_store_scoped_prices_filters_by_request_and_rejects_missing_role(
    spark, awkward
):
    expected = jobs.store_scoped_prices(spark, awkward).filter(
        "store_id = 'S1' AND role = 'clerk'"
    )
    assert (
        collect_tuples(
            jobs.store_scoped_prices(spark, awkward, store_id="S1", role="clerk")
        )
        == collect_tuples(expected)
        != []
    )
    with pytest.raises(ValueError, match="a store and a role"):
        jobs.store_scoped_prices(spark, awkward, store_id="S1")
