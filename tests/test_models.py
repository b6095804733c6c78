"""Validate the models against holdout data and brute-force reference results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from larder.plans.models.alternatives import better_scored_alternative
from larder.plans.models.category import propose_categories
from larder.plans.models.grade import propose_grades
from larder.plans.models.profiles import cluster_by_nutrients, nutrient_clusters
from larder.plans.models.score import fit_score, fit_score_model
from larder.plans.products import cleaned_products
from larder.schema import ENERGY_COLUMNS, GRADES, NUTRIENT_COLUMNS
from larder.settings import BROADCAST_BYTES, session_settings
from larder.sources import tables
from larder.sql_text import equivalent_sql
from tests.support import (
    make_product_dump,
    product,
    make_cleaned_products,
    run_sql,
    stages_run,
    collect_sorted_tuples,
)


def load_cleaned_products(data_dir):
    return run_sql(data_dir, equivalent_sql(cleaned_products)).to_pylist()


def has_valid_nutrients(record, columns):
    return all(
        record[name] is not None and 0 <= record[name] <= 100 for name in columns
    )


def make_products_with_nutrients(spark, rows, *extra_columns):
    """Build cleaned products from tuples of the four nutrients followed by ``extra_columns``."""
    columns = [*NUTRIENT_COLUMNS, *extra_columns]
    return make_cleaned_products(
        spark, [dict(zip(columns, map(str, row))) for row in rows]
    )


def compute_lift_over_majority_baseline(result):
    held_out = [
        (label, predicted)
        for _, label, is_held_out, predicted in collect_sorted_tuples(result.rows)
        if is_held_out
    ]
    accuracy = np.mean([label == predicted for label, predicted in held_out])
    assert result.report == {
        "n_held_out": len(held_out),
        "accuracy": pytest.approx(accuracy),
    }
    return accuracy - max(Counter(label for label, _ in held_out).values()) / len(
        held_out
    )


class TestGrades:
    def test_held_out_accuracy(self, spark, sample_dir):
        result = propose_grades(cleaned_products(spark, sample_dir))
        assert compute_lift_over_majority_baseline(result) >= 0.2

    def test_predicts_grade_for_every_product_with_valid_nutrients(
        self, spark, any_dir
    ):
        rows = collect_sorted_tuples(
            propose_grades(cleaned_products(spark, any_dir)).rows
        )
        expected = [
            record["row_id"]
            for record in load_cleaned_products(any_dir)
            if has_valid_nutrients(record, NUTRIENT_COLUMNS)
        ]
        assert [row[0] for row in rows] == sorted(expected)
        for row_id, label, is_held_out, predicted in rows:
            assert (
                is_held_out == (label is not None and row_id % 5 == 0)
                and predicted in GRADES
            )

    @pytest.mark.parametrize("learned, expected", [("A", "a"), ("?", "c")])
    def test_held_out_grades_are_excluded_from_training(self, spark, learned, expected):
        rows = [(1, 1, 1, 1, learned)] * 4 + [(9, 90, 9, 0, "e")]
        result = propose_grades(
            make_products_with_nutrients(spark, rows, "nutriscore_grade")
        )
        assert (
            collect_sorted_tuples(result.rows, "predicted_grade") == [(expected,)] * 5
        )


class TestCategories:
    def test_held_out_accuracy(self, spark, sample_dir):
        result = propose_categories(tables.product_dump(spark, sample_dir))
        assert compute_lift_over_majority_baseline(result) >= 0.4

    def test_predicts_from_features_or_falls_back_to_majority_class(
        self, spark, either_size
    ):
        cases = [
            ("plum jam", "Spreads", "Spreads"),
            ("fig jam", "Spreads", "Spreads"),
            ("lime jam", "Spreads", "Spreads"),
            ("green tea", "Drinks", "Drinks"),
            ("unseen words", "Only held out", "Spreads"),
            ("mint tea", "Drinks", "Drinks"),
            ("word " * 500 + "TEA", " ", "Drinks"),
            ("\t123", None, "Spreads"),
        ]
        records = [
            product(product_name=name, categories=label) for name, label, _ in cases
        ]
        predictions_df = propose_categories(
            make_product_dump(spark, [*records, product(product_name=" ")])
        ).rows
        assert [row[-1] for row in collect_sorted_tuples(predictions_df)] == [
            expected for _, _, expected in cases
        ]

    def test_frequent_features_are_not_shuffled_when_model_exceeds_broadcast_threshold(
        self, spark
    ):
        names = [f"{'x' * (n % 150 + 1)} fine old sweet plum jam" for n in range(1000)]
        records = [
            product(product_name=name, categories=str(len(name) % 3)) for name in names
        ]
        dump_df = make_product_dump(spark, records)
        with session_settings(spark, {BROADCAST_BYTES.key: 4000}), stages_run(
            spark
        ) as stages:
            actual = collect_sorted_tuples(propose_categories(dump_df).rows)
        assert actual == collect_sorted_tuples(propose_categories(dump_df).rows)
        assert max(stage.shuffleWriteRecords() for stage in stages) < 5 * len(names)

    def test_predicts_null_without_training_data(self, spark):
        predictions_df = propose_categories(
            make_product_dump(spark, [product(categories="")])
        ).rows
        assert collect_sorted_tuples(predictions_df) == [(1, None, False, None)]


class TestScore:
    def check(self, fit_df, rows):
        data = np.array([[1, *row] for row in rows], dtype=float)
        features, scores = data[:, :-1], data[:, -1]
        expected = features @ np.linalg.lstsq(features, scores)[0]
        terms = fit_df.collect()
        assert [row.term for row in terms] == ["intercept", *NUTRIENT_COLUMNS]
        assert features @ [row.coefficient for row in terms] == pytest.approx(
            expected, abs=1e-8
        )
        assert terms[0].rmse == pytest.approx(
            np.sqrt(np.mean((expected - scores) ** 2)), abs=1e-9
        )
        assert terms[0].n_products == len(rows)

    def test_matches_least_squares(self, spark, any_dir):
        rows = [
            [record[name] for name in (*NUTRIENT_COLUMNS, "nutriscore_score")]
            for record in load_cleaned_products(any_dir)
            if has_valid_nutrients(record, NUTRIENT_COLUMNS)
            and record["nutriscore_score"] is not None
        ]
        fit_df = fit_score_model(spark, any_dir)
        if rows:
            self.check(fit_df, rows)
        else:
            assert (
                collect_sorted_tuples(fit_df, "coefficient", "n_products", "rmse")
                == [(None, 0, None)] * 5
            )

    @pytest.mark.parametrize("n_rows", [1, 2, 40])
    def test_constant_and_collinear_nutrients(self, spark, either_size, n_rows):
        rows = [(0.1, n, 2 * n, n % 3, n * n % 7) for n in range(n_rows)]
        self.check(
            fit_score(make_products_with_nutrients(spark, rows, "nutriscore_score")),
            rows,
        )


class TestProfiles:
    def test_assigns_products_to_nearest_centroid(self, spark, any_dir, sample_dir):
        products = [
            record
            for record in load_cleaned_products(any_dir)
            if has_valid_nutrients(record, ENERGY_COLUMNS)
        ]
        points = {
            record["row_id"]: [record[name] for name in ENERGY_COLUMNS]
            for record in products
        }
        rows = collect_sorted_tuples(nutrient_clusters(spark, any_dir))
        assert [row[0] for row in rows] == sorted(points)
        centroids = sorted({row[1:] for row in rows})
        assert [centroid[0] for centroid in centroids] == list(
            range(8 if points else 0)
        )

        assigned_distances = np.array(
            [math.dist(points[row[0]], row[2:]) for row in rows]
        )
        min_distances = [
            min(math.dist(points[row[0]], centroid[1:]) for centroid in centroids)
            for row in rows
        ]
        assert assigned_distances == pytest.approx(min_distances)
        if any_dir == sample_dir:
            assert (
                np.mean(assigned_distances**2)
                <= 0.15 * np.var(list(points.values()), axis=0).sum()
            )

    @pytest.mark.parametrize("n_points", [1, 3, 8, 11])
    def test_points_under_one_gram_apart_still_form_separate_clusters(
        self, spark, n_points
    ):
        rows = [(0, n / 100, 1, 1) for n in range(n_points)] * 2
        clusters_df = cluster_by_nutrients(make_products_with_nutrients(spark, rows))
        assert {row.cluster_no for row in clusters_df.collect()} == set(
            range(min(n_points, 8))
        )


def test_alternative_is_approximate_nearest_neighbour_with_better_score(spark, any_dir):
    points_by_category = defaultdict(dict)
    for record in load_cleaned_products(any_dir):
        point = [record[name] for name in ("nutriscore_score", *ENERGY_COLUMNS)]
        if None not in point:
            points_by_category[record["categories"]][record["row_id"]] = point
    candidates = {
        row_id: {
            other_id: math.dist(p[1:], q[1:])
            for other_id, q in points.items()
            if q[0] < p[0]
        }
        for points in points_by_category.values()
        for row_id, p in points.items()
    }
    rows = collect_sorted_tuples(better_scored_alternative(spark, any_dir))
    assert [row[0] for row in rows] == sorted(
        product_id for product_id, distances in candidates.items() if distances
    )
    for row_id, _, alternative_id, distance in rows:
        assert distance == pytest.approx(candidates[row_id][alternative_id])
        assert distance <= 1.1 * min(candidates[row_id].values()) + 0.1
