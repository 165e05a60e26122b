"""Tests for dataset settings and dependency ordering."""

import pytest

from understudy.errors import SettingsError
from understudy.settings import Catalog


def test_marketplace_levels_follow_dependency_order():
    assert [
        [dataset.name for dataset in level] for level in Catalog.marketplace().levels()
    ] == [
        ["products", "sellers", "customers"],
        ["geolocation", "orders"],
        ["order_items", "payments", "reviews"],
    ]


def test_default_daily_row_count_matches_documentation():
    assert (
        sum(dataset.target_rows_per_day for dataset in Catalog.marketplace())
        == 1_570_000
    )


def test_ratios_are_exact():
    catalog = Catalog.from_yaml(
        "datasets: {a: {target_rows_per_day: 1, daily_ratio: 0.57}}"
    )
    assert catalog["a"].daily_rows(100) == 57


def test_child_is_ordered_after_parent_regardless_of_configured_level():
    catalog = Catalog.from_yaml("""
        datasets:
          child:
            target_rows_per_day: 1
            level: 0
            date_column: null
            dependencies: [{dataset: parent, foreign_key: parent_id, reference_key: id}]
          parent: {target_rows_per_day: 1, level: 3, dependencies: []}
        """)
    assert [(dataset.name, dataset.level) for dataset in catalog] == [
        ("parent", 3),
        ("child", 4),
    ]


def test_prefix_applies_to_file_patterns_and_dependencies():
    orders = Catalog.marketplace().with_prefix("x_")["x_orders"]
    assert orders.file_pattern == "x_orders.parquet"
    assert orders.dependencies[0].dataset == "x_customers"


@pytest.mark.parametrize(
    "setting",
    [
        "dependencies: [{dataset: a, foreign_key: k}]",
        "dependencies: [{dataset: missing, foreign_key: k}]",
        "dependencies: [{dataset: b, foreign_key: k, sample_strategy: newest}]",
        "time_sequence: [placed, sent]",
        "misspelt: 1",
    ],
)
def test_invalid_settings_are_rejected(setting):
    datasets = (
        f"a: {{target_rows_per_day: 1, {setting}}}, b: {{target_rows_per_day: 1}}"
    )
    with pytest.raises(SettingsError):
        Catalog.from_yaml(f"datasets: {{{datasets}}}")


def test_unknown_dataset_raises():
    with pytest.raises(SettingsError, match="unknown dataset"):
        Catalog.marketplace()["returns"]
