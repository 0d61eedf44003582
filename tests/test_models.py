"""Tests that compare the models with simple baselines on held-out data and cover degenerate input."""

import math

import numpy as np
import pandas as pd
import pytest

from partlife.jobs.relations_sql import WITH_RELATIONS
from partlife.models.part_types import infer_component_type
from partlife.models.predictions import (
    first_year_retirement_risk,
    predict_retirement_km,
)
from partlife.models.products import product_catalog_from_names
from partlife.models.riding_styles import (
    bike_riding_clusters,
    lifetimes_by_riding_style,
)
from partlife.models.wear_out import fit_weibull, weibull_life_fit
from partlife.plans.terms_sql import LISTED_SQL
from tests.building import (
    bike,
    detail,
    make_listing,
    make_installation,
    usage,
    write_tables,
)
from tests.comparing import rows_of, run_sql


def load_listed_components(data_dir: str) -> pd.DataFrame:
    sql = f"WITH {LISTED_SQL} SELECT id AS component_id, name, type, status, km FROM listed"
    return run_sql(data_dir, sql).to_pandas()


def get_train_test_split(
    predictions_df, data_dir: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    merged_pdf = (
        predictions_df.drop("type")
        .toPandas()
        .merge(load_listed_components(data_dir), on="component_id")
    )
    return (
        merged_pdf[merged_pdf.split == "train"],
        merged_pdf[merged_pdf.split == "test"],
    )


def fit_weibull_by_ternary_search(
    km: np.ndarray, failed: np.ndarray
) -> tuple[float, float]:
    """Return the maximum-likelihood Weibull shape and scale using ternary search on log(shape)."""
    normalized_km = km / km.max()

    def estimate_scale(shape: float) -> float:
        return ((normalized_km**shape).sum() / failed.sum()) ** (1 / shape)

    def log_likelihood(log_shape: float) -> float:
        shape = math.exp(log_shape)
        log_cum_hazard = shape * np.log(normalized_km / estimate_scale(shape))
        return (log_shape + log_cum_hazard[failed]).sum() - np.exp(log_cum_hazard).sum()

    low, high = -4.0, 12.0
    for _ in range(100):
        a, b = (2 * low + high) / 3, (low + 2 * high) / 3
        low, high = (a, high) if log_likelihood(a) < log_likelihood(b) else (low, b)
    return math.exp(low), estimate_scale(math.exp(low)) * km.max()


def test_weibull_fits_maximize_likelihood(spark, sample_dir, hostile_dir):
    for data_dir in (sample_dir, hostile_dir):
        lifetimes_pdf = (
            load_listed_components(data_dir)
            .query("km > 0")
            .assign(failed=lambda x: x.status == "retired")
        )
        failures = lifetimes_pdf.groupby("type").failed.sum()
        fits = weibull_life_fit(spark, data_dir).collect()
        assert {fit.type: fit.failures for fit in fits} == failures[
            failures >= 20
        ].to_dict()
        for fit in fits:
            type_pdf = lifetimes_pdf[lifetimes_pdf.type == fit.type]
            expected = fit_weibull_by_ternary_search(
                type_pdf.km.to_numpy(), type_pdf.failed.to_numpy()
            )
            assert (fit.shape, fit.scale_km) == pytest.approx(expected, rel=1e-6)
            assert math.exp(
                -((fit.b10_km / fit.scale_km) ** fit.shape)
            ) == pytest.approx(0.9)


def test_weibull_converges_from_poor_initial_estimate(spark):
    cases = {
        "tight": [(1000 + n / 100, True) for n in range(20)],
        "outlived": [(1000 + n / 100, True) for n in range(20)] + [(1e12, False)] * 500,
        "identical": [(0.1, True)] * 30 + [(9.0, False)],
    }
    rows = [
        (name, *lifetime) for name, lifetimes in cases.items() for lifetime in lifetimes
    ]
    fits_df = fit_weibull(
        spark.createDataFrame(rows, "type string, km double, failed boolean")
    )
    shapes = dict(rows_of(fits_df, "type", "shape"))
    assert set(shapes) == {"tight", "outlived"}
    for name, shape in shapes.items():
        expected_shape, _ = fit_weibull_by_ternary_search(
            *map(np.array, zip(*cases[name]))
        )
        assert shape == pytest.approx(expected_shape, rel=1e-5)


def test_distance_model_outperforms_type_median_baseline(spark, large_sample_dir):
    train, test = get_train_test_split(
        predict_retirement_km(spark, large_sample_dir), large_sample_dir
    )
    medians = test.type.map(train.groupby("type").km.median()).fillna(train.km.median())
    assert (test.actual_km == test.km).all()
    assert (test.predicted_km - test.km).abs().mean() < 0.95 * (
        medians - test.km
    ).abs().mean()


def test_risk_model_auc_exceeds_type_rate_baseline(spark, large_sample_dir):
    predictions_df = first_year_retirement_risk(spark, large_sample_dir)
    train, test = (
        pdf.astype({"label": bool})
        for pdf in get_train_test_split(predictions_df, large_sample_dir)
    )

    def roc_auc(score: pd.Series) -> float:
        positives = test.label.sum()
        negatives = (~test.label).sum()
        return (score.rank()[test.label].mean() - (positives + 1) / 2) / negatives

    base_rates = test.type.map(train.groupby("type").label.mean()).fillna(
        train.label.mean()
    )
    assert roc_auc(test.risk) > roc_auc(base_rates) + 0.03
    assert test.risk.mean() == pytest.approx(test.label.mean(), abs=0.03)


def test_risk_labels_and_splits(spark, tmp_path):
    lifecycles = {
        "in-time": ("2020-01-01T00:00:00Z", "retired", "2020-12-31T00:00:00Z"),
        "just-late-0": ("2020-01-01T00:00:00Z", "retired", "2020-12-31T00:00:01Z"),
        "in-use": ("2020-01-01T00:00:00Z", "installed", "2020-02-01T00:00:00Z"),
        "undated": ("2020-01-01T00:00:00Z", "retired", "soon"),
        "recent": ("2024-07-01T00:00:00Z", "retired", "2024-08-01T00:00:00Z"),
        "never-installed": ("unknown", "retired", None),
    }
    data_dir = write_tables(
        tmp_path,
        component_list=[
            make_listing(c, feed, retired_at=retired_at)
            for c, (_, feed, retired_at) in lifecycles.items()
        ],
        component_details=[
            detail(c, make_installation(c, "B1", added_at=lifecycle[0]))
            for c, lifecycle in lifecycles.items()
        ],
    )
    assert rows_of(first_year_retirement_risk(spark, data_dir).drop("risk")) == [
        ("in-time", "train", True),
        ("in-use", "train", False),
        ("just-late-0", "test", False),
        ("recent", "apply", None),
        ("undated", "train", False),
    ]


def test_type_classifier_outperforms_name_lookup_baseline(spark, large_sample_dir):
    train, test = get_train_test_split(
        infer_component_type(spark, large_sample_dir), large_sample_dir
    )
    lookup_types = test.name.map(
        train.groupby("name").type.agg(lambda types: types.mode().iloc[0])
    )
    lookup_is_correct = lookup_types.fillna(train.type.mode()[0]) == test.type
    is_correct = test.predicted_type == test.type
    assert is_correct.mean() > lookup_is_correct.mean() + 0.05
    assert (
        is_correct[lookup_types.isna()].mean()
        > 4 * lookup_is_correct[lookup_types.isna()].mean()
    )
    assert (test.groupby("name").predicted_type.nunique() == 1).all()


@pytest.mark.parametrize(
    "model, is_valid",
    [
        (predict_retirement_km, lambda km: 0 < km < math.inf),
        (first_year_retirement_risk, lambda risk: 0 <= risk <= 1),
        (infer_component_type, lambda name: name is not None),
    ],
)
def test_predictions_handle_adversarial_input_and_empty_training_set(
    spark, hostile_dir, tmp_path, model, is_valid
):
    rows = model(spark, hostile_dir).collect()
    assert len(rows) == len({row.component_id for row in rows}) > 0
    assert all(is_valid(row[-1]) for row in rows)

    test_only_dir = write_tables(
        tmp_path,
        component_list=[make_listing("c1", "retired", usage=usage(5000))],
        component_details=[
            detail("c1", make_installation("c1", "B1", added_at="2020-01-01T00:00:00Z"))
        ],
    )
    assert [(row.split, row[-1]) for row in model(spark, test_only_dir).collect()] == [
        ("test", None)
    ]


def test_clusters_have_lower_inertia_than_single_feature_bins(spark, large_sample_dir):
    bikes_pdf = bike_riding_clusters(spark, large_sample_dir).toPandas()
    log_features = np.log1p(bikes_pdf[["km_per_ride", "km_per_hour", "climb_per_km"]])
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(bikes_pdf.cluster_no).mean()
    nearest_cluster = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_cluster == bikes_pdf.cluster_no).mean() >= 0.99
    for feature in features:
        bins = pd.qcut(features[feature].rank(method="first"), 5, labels=False)
        assert compute_inertia(bikes_pdf.cluster_no) < compute_inertia(bins)


@pytest.mark.parametrize("ridden", [0, 1, 3])
def test_clustering_handles_too_few_or_identical_bikes(spark, tmp_path, ridden):
    totals = usage(30_000, rides=2, moving_time=5400, elevation_gain=0)
    bikes = [bike(f"B{n}", usage=totals) for n in range(ridden)] + [
        bike("unused", usage=usage(0))
    ]
    clusters_df = bike_riding_clusters(spark, write_tables(tmp_path, bike_list=bikes))
    assert rows_of(clusters_df) == [
        (f"B{n}", 15.0, 20.0, 0.0, 0) for n in range(ridden)
    ]


def test_lifetimes_are_aggregated_by_type_and_cluster(spark, sample_dir, hostile_dir):
    sql = f"{WITH_RELATIONS} FROM summary WHERE status = 'retired' AND distance_km > 0"
    for data_dir in (sample_dir, hostile_dir):
        bikes_pdf = bike_riding_clusters(spark, data_dir).toPandas()
        lifetimes_pdf = (
            run_sql(data_dir, sql).to_pandas().merge(bikes_pdf, on="bike_id")
        )
        expected = lifetimes_pdf.groupby(["type", "cluster_no"]).distance_km
        actual = lifetimes_by_riding_style(spark, data_dir).collect()
        assert {row[:2]: row.retired for row in actual} == expected.size().to_dict()
        assert {row[:2]: row.mean_km for row in actual} == pytest.approx(
            expected.mean().to_dict()
        )


def test_spelling_size_and_language_variants_map_to_same_product(spark, tmp_path):
    # The brands, models and typos are synthetic.
    products = {
        "acme swift chain": [
            *["Acme Swift"] * 12,
            "ACME  swift 11s",
            "Acme Swift Kette",
            "Acme Swift waxed, #2",
            "Acme Swft",
            "AcmeSwift",
            "New Acme Swift",
        ],
        "acme stout chain": ["Acme Stout", "Acme Stout Kette", "Acme Stout waxed"],
        "acme wifty chain": ["Acme Wifty"],
        "borealis one chain": ["Borealis One", "Borealis One 12s"],
        "unbranded chain": [*["Kette"] * 6, "Ktte", "Kette 11s", "waxed", ""],
    }
    names = [name for spellings in products.values() for name in spellings]
    rows = [
        make_listing(f"c{n}", "retired", name=name, usage=usage(2000))
        for n, name in enumerate(names)
    ]
    catalog_df = product_catalog_from_names(
        spark, write_tables(tmp_path, component_list=rows)
    )
    assert rows_of(
        catalog_df, "name", "product", "product_components", "product_mean_km"
    ) == sorted(
        (name, product, len(spellings), 2.0)
        for product, spellings in products.items()
        for name in set(spellings)
    )


def test_names_with_different_suffixes_or_model_numbers_remain_distinct(
    spark, tmp_path
):
    # The brands and models are synthetic.
    common_names = ["Acme Trek Plus", "Acme Ridge XT", "Borealis GP 5000", "Cirrus 105"]
    rare_names = [
        "Acme Trek Racer",
        "Acme Ridge",
        "Acme Ridge LX",
        "Acme Ridge XTR",
        "Borealis GP 4000",
    ]
    model_by_name = {
        name: name for name in [*common_names, *rare_names, "Cirrus 600"]
    } | {
        "Acme Trek Pluss": "Acme Trek Plus",
        "Acme Trek Plus 32mm": "Acme Trek Plus",
        "Borealis GP 5000 28mm": "Borealis GP 5000",
    }
    rows = [
        make_listing(f"c{n}", "retired", name=name)
        for n, name in enumerate([*model_by_name, *common_names * 6])
    ]
    catalog_df = product_catalog_from_names(
        spark, write_tables(tmp_path, component_list=rows)
    )
    assert dict(rows_of(catalog_df, "name", "product")) == {
        name: f"{model.lower()} chain" for name, model in model_by_name.items()
    }


def test_catalog_covers_all_named_components(spark, large_sample_dir, hostile_dir):
    for data_dir in (hostile_dir, large_sample_dir):
        catalog_pdf = product_catalog_from_names(spark, data_dir).toPandas()
        assert (
            catalog_pdf.components.sum()
            == load_listed_components(data_dir).name.notna().sum()
        )
        assert not catalog_pdf.duplicated(["name", "product"]).any()
    assert catalog_pdf["product"].nunique() < catalog_pdf.name.nunique() / 5
