"""Tests for fitted models, using brute-force references and goodness-of-fit checks."""

import math
import re
from datetime import date, time

import numpy as np
import pandas as pd
import pytest

from tests.support import (
    ks_distance,
    open_duckdb,
    fetch_sql_values,
)
from understudy.functions.draws import Draws
from understudy.models.centres import fit_kmeans
from understudy.models.copula import Copula
from understudy.models.detector import score_rows
from understudy.models.marketplace import MarketplaceModel
from understudy.models.mixture import describe_log_mixture
from understudy.models.outliers import trim_outliers
from understudy.models.regression import fit_least_squares
from understudy.queries import tables as t
from understudy.queries.tables_sql import finite_or_null
from understudy.session import create_local_df


def finite_values(data_dir, table, column_name):
    return np.array(
        fetch_sql_values(
            data_dir,
            f"SELECT {finite_or_null(column_name)} AS v FROM {table} WHERE v NOTNULL",
        )
    )


def assert_same_distribution(synthetic, history):
    """Assert that all synthetic values occur in the history and the KS distance is small."""
    ranks = {value: rank for rank, value in enumerate(sorted(set(history), key=repr))}
    distance = ks_distance(
        [ranks[value] for value in synthetic], [ranks[value] for value in history]
    )
    assert distance <= 2 / math.sqrt(len(synthetic))


def compute_trimmed_stats(values):
    initial_count, passes = len(values), 0
    while (
        passes < 20
        and (is_outlier := abs(values - values.mean()) > 3 * values.std(ddof=1)).any()
    ):
        values, passes = values[~is_outlier], passes + 1
    statistics = (values.mean(), values.std(ddof=1), values.min(), values.max())
    return passes, len(values), initial_count - len(values), *statistics


def test_trim_outliers_stops_after_twenty_passes_and_keeps_constants(spark):
    df = spark.range(100).selectExpr(
        "pow(4, id) AS steep", "0.1D AS flat", "double(NULL) AS none"
    )
    stats = {row[1]: row[2:] for row in trim_outliers({"t": df}).collect()}
    assert stats["steep"][0] == 20 and stats["steep"] == pytest.approx(
        compute_trimmed_stats(4.0 ** np.arange(100))
    )
    assert stats["flat"] == (0, 100, 0, 0.1, 0, 0.1, 0.1)
    assert stats["none"] == (0, 0, 0, None, None, None, None)


def assert_valid_centroids(centroid_rows, points):
    """Assert that the centroids have converged and report correct counts and squared errors.

    The total error must not exceed that of splitting the sorted points into three chunks.
    """
    assert {row[0] for row in centroid_rows} == {state for state, *_ in points}
    for state in {row[0] for row in centroid_rows}:
        state_points = np.array(
            sorted(point for point_state, *point in points if point_state == state)
        )
        cluster_ids, *coordinates, counts, errors = zip(
            *sorted(row[1:] for row in centroid_rows if row[0] == state)
        )
        centroids = list(zip(*coordinates))
        assert centroids == sorted(set(centroids))
        assert cluster_ids == (1, 2, 3)[: len(np.unique(state_points, axis=0))]
        squared_distances = ((state_points[:, None] - centroids) ** 2).sum(axis=2)
        for index, centroid in enumerate(centroids):
            is_member = squared_distances.argmin(axis=1) == index
            assert counts[index] == is_member.sum() > 0
            assert errors[index] == pytest.approx(
                squared_distances[is_member, index].sum()
            )
            assert math.dist(centroid, state_points[is_member].mean(axis=0)) <= 0.01
        chunks = [chunk for chunk in np.array_split(state_points, 3) if len(chunk)]
        assert (
            sum(errors)
            <= sum(((chunk - chunk.mean(axis=0)) ** 2).sum() for chunk in chunks) + 1e-9
        )


def test_kmeans_handles_few_or_duplicate_points(spark):
    points = [("one", 0.1, 0.7)] * 7 + [("two", 0.1, 0.1), *[("two", 0.3, 0.3)] * 9]
    points += [("heap", 5.1, 5.1)] * 90 + [
        ("heap", 5.1, 5.1001),
        ("heap", 5.0999, 5.1),
        ("heap", 6.0, 7.0),
    ]
    points += [("alone", 1.0, 2.0)]
    df = create_local_df(spark, points, "state string, lat double, lng double")
    assert_valid_centroids(fit_kmeans(df, "state").collect(), points)


def assert_valid_mixture_fit(components, log_values):
    def weighted_densities(weights, means, stds):
        z = (log_values[:, None] - means) / stds
        return weights * np.exp(-z * z / 2) / stds / math.sqrt(2 * math.pi)

    def mean_log_likelihood(*mixture):
        return np.log(weighted_densities(*mixture).sum(axis=1)).mean()

    def run_m_step(posteriors):
        means = log_values @ posteriors / posteriors.sum(axis=0)
        variances = (posteriors * (log_values[:, None] - means) ** 2).sum(
            axis=0
        ) / posteriors.sum(axis=0)
        return posteriors.mean(axis=0), means, np.maximum(np.sqrt(variances), 0.05)

    component_ids, weights, means, stds, reported_log_likelihood = np.array(
        sorted(components)
    ).T
    assert list(component_ids) == [1, 2, 3] and list(means) == sorted(means)
    assert (
        weights.min() > 0 and weights.sum() == pytest.approx(1) and stds.min() >= 0.05
    )
    assert weights @ means == pytest.approx(log_values.mean(), abs=0.01)
    log_likelihood = mean_log_likelihood(weights, means, stds)
    assert reported_log_likelihood == pytest.approx(log_likelihood)
    densities = weighted_densities(weights, means, stds)
    tertiles = np.eye(3)[3 * log_values.argsort().argsort() // len(log_values)]
    for posteriors in (
        densities / densities.sum(axis=1, keepdims=True),
        tertiles,
        np.ones((len(log_values), 1)),
    ):
        assert mean_log_likelihood(*run_m_step(posteriors)) < log_likelihood + 0.001


@pytest.mark.parametrize(
    "prices", [[5.0] * 4, [1.0, 2.0, 1e9], [9.9] * 50 + [1.0, 3.0, 80.0, 90.0]]
)
def test_mixture_handles_few_or_identical_values(spark, prices):
    df = create_local_df(spark, [(price,) for price in prices], "price double")
    assert_valid_mixture_fit(
        describe_log_mixture(df, "price").collect(), np.log(prices)
    )


def assert_same_marginals_and_correlations(synthetic, real):
    tolerance = 2 / math.sqrt(len(synthetic))
    for name in real:
        assert (
            real[name].min() <= synthetic[name].min()
            and synthetic[name].max() <= real[name].max()
        )
        assert ks_distance(synthetic[name], real[name]) <= 0.005 + tolerance
    assert (
        synthetic.corr("spearman") - real.corr("spearman")
    ).abs().max().max() <= 0.02 + tolerance


def test_copula_corrects_for_heavy_ties(spark):
    real_df = spark.range(3000).selectExpr(
        "greatest(id, 2000) AS mostly_equal",
        "int(id + pmod(hash(id), 1500) > 2500) AS flag",
        "pmod(hash(id, 1), 900) - id AS falling",
        "4 AS constant",
    )
    synthetic_df = (
        Copula.fit(real_df, real_df.columns)
        .draw(spark.range(20_000), Draws.of(1, "id"))
        .drop("id")
    )
    assert_same_marginals_and_correlations(synthetic_df.toPandas(), real_df.toPandas())


def area_under_curve(scored, scores):
    bins = scored.groupby(scores)[["history_rows", "synthetic_rows"]].sum()
    history_rows_below = bins.history_rows.cumsum() - bins.history_rows / 2
    return (history_rows_below * bins.synthetic_rows).sum() / bins.sum().prod()


def test_detector_cannot_distinguish_identical_distributions(spark):
    def make_sample(seed):
        return spark.range(4000).selectExpr(
            *(f"rint(rand({seed + n}) * 1e5) / 100 AS v{n}" for n in (0, 1))
        )

    scored = score_rows(make_sample(100), make_sample(200), ["v0", "v1"]).toPandas()
    assert area_under_curve(scored, scored.score) == pytest.approx(0.5, abs=0.03)
    single_class_df = score_rows(make_sample(100), make_sample(200).limit(0), ["v0"])
    assert {row.score for row in single_class_df.collect()} == {0.5}


@pytest.mark.parametrize("second", ["0.1D", "0.3D * id + 7"])
def test_rank_deficient_fit_returns_no_coefficients(spark, second):
    df = spark.range(50).selectExpr("id", f"{second} AS other", "id * id AS target")
    assert fit_least_squares(df, ["id", "other"], "target") == (50, None)


def test_generated_marketplace_tables_are_consistent(spark, any_dir):
    tables = {
        name.removeprefix(t.PREFIX): df
        for name, df in t.load_all(spark, any_dir).items()
    }
    database = open_duckdb(any_dir)
    model = MarketplaceModel.learn(tables)
    assert model.links["account"].row_count == tables["customers"].count()
    assert model.links["price"].row_count == tables["order_items"].count()
    synthetic = model.generate(spark, 900, 300, date(2025, 1, 1))
    for name, df in synthetic.items():
        database.register(f"new_{name}", df.toArrow())
    assert database.sql(
        "SELECT count(DISTINCT order_id) FROM new_orders"
    ).fetchall() == [(900,)]
    for violations_sql in (
        "new_orders ANTI JOIN new_customers USING (customer_id)",
        "new_order_items ANTI JOIN new_orders USING (order_id)",
        "new_payments ANTI JOIN new_orders USING (order_id)",
        f"new_orders WHERE approved_at < {t.PURCHASE_TIME} OR delivered_at < approved_at",
        """new_order_items ANTI JOIN shop_order_items USING (product_id, seller_id)
           WHERE product_id || seller_id IS NOT NULL""",
        "new_order_items ANTI JOIN new_products USING (product_id) WHERE product_id IS NOT NULL",
        "new_order_items ANTI JOIN new_sellers USING (seller_id) WHERE seller_id IS NOT NULL",
        f"new_order_items NATURAL JOIN new_orders WHERE shipping_limit_date < {t.PURCHASE_TIME}",
        "new_reviews JOIN new_orders USING (order_id) WHERE created_at < delivered_at",
        """new_customers n ANTI JOIN shop_customers h
           ON n.customer_zip_code_prefix IS NOT DISTINCT FROM h.customer_zip_code_prefix
              AND n.customer_state IS NOT DISTINCT FROM h.customer_state""",
        """(SELECT order_id, sum(ifnull(price, 0) + ifnull(freight_value, 0)) AS due
            FROM new_order_items GROUP BY ALL)
           JOIN (SELECT order_id, sum(payment_amount) AS paid FROM new_payments GROUP BY ALL)
           USING (order_id) WHERE abs(due - paid) > 0.005""",
    ):
        assert database.sql(f"FROM {violations_sql}").fetchall() == [], violations_sql
    assert {name: df.columns for name, df in synthetic.items()} == {
        name: df.columns for name, df in tables.items()
    }
    join_clause = "USING (product_id, seller_id, price, freight_value)"
    leaked_rows = database.sql(
        f"FROM new_order_items SEMI JOIN shop_order_items {join_clause}"
    ).fetchall()
    assert len(leaked_rows) < 0.01 * synthetic["order_items"].count()

    def get_freight_correlations(prefix: str) -> list[float]:
        items = database.sql(
            f"""SELECT freight_value, weight_g, price
                FROM {prefix}_order_items JOIN {prefix}_products USING (product_id)"""
        ).df()
        return items.astype(float).corr("spearman").freight_value[1:].tolist()

    assert get_freight_correlations("new") == pytest.approx(
        get_freight_correlations("shop"), abs=0.12
    )
    assert min(get_freight_correlations("new")) > 0.1


def test_intermediate_tables_exclude_generated_ids(spark, small_dir):
    tables = {
        name.removeprefix(t.PREFIX): df
        for name, df in t.load_all(spark, small_dir).items()
    }
    synthetic = MarketplaceModel.learn(tables).generate(spark, 90, 30, date(2025, 1, 1))
    for name in ("customers", "orders", "order_items"):
        intermediate_columns = spark.read.parquet(*synthetic[name].inputFiles()).columns
        assert not {"order_id", "customer_id", "customer_unique_id"} & set(
            intermediate_columns
        )
