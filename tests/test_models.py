"""Tests for the models: accuracy on held-out months, data leakage and edge cases."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from blotter.models import timely_outcome
from blotter.models.clusters import cluster_centres, refine_centres
from blotter.models.crime_type import infer_types
from blotter.models.linkage import link_copies
from blotter.models.outcome_chain import final_chances
from blotter.queries import learning, learning_sql
from tests import awkward
from tests.support import (
    JOIN_STRATEGIES,
    to_multiset,
    create_raw_df,
    incident,
    outcome,
    run_sql,
    measure_shuffle,
    write_tables,
)


@pytest.fixture(scope="module", params=["delivered", "larger", "awkward"])
def tables_dir(request, data_dir, larger_data_dir, tmp_path_factory):
    if request.param == "awkward":
        return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())
    return data_dir if request.param == "delivered" else larger_data_dir


def test_final_outcome_probabilities_match_markov_chain_solution(spark, tables_dir):
    transitions = run_sql(tables_dir, learning_sql.SPELLS_AND_SUCCESSORS).to_pydict()
    labels = sorted(set(transitions["outcome_type"]))
    counts = np.zeros((len(labels), len(labels) + 1))
    for source, target in zip(transitions["outcome_type"], transitions["next_type"]):
        counts[
            labels.index(source), -1 if target is None else labels.index(target)
        ] += 1
    transition_probs = counts / counts.sum(axis=1, keepdims=True)
    absorption_probs = np.linalg.solve(
        np.eye(len(labels)) - transition_probs[:, :-1], np.diag(transition_probs[:, -1])
    )
    expected = {
        (labels[a], labels[b]): absorption_probs[a, b]
        for a, b in zip(*(absorption_probs > 1e-14).nonzero())
    }
    result = {
        row[:2]: row[2]
        for row in learning.final_outcome_chances(spark, tables_dir).collect()
    }
    assert result == pytest.approx(expected)


def test_final_outcome_probabilities_handle_cycles(spark, tmp_path):
    rows = [
        outcome(sequence, label, outcome_month=f"2021-0{month}")
        for sequence in ("ABAC", "BD")
        for month, label in enumerate(sequence, 1)
    ]
    probabilities_df = final_chances(create_raw_df(spark, tmp_path, "outcomes", rows))
    result = {row[0] + row[1]: row[2] for row in probabilities_df.collect()}
    expected = {"AC": 2 / 3, "AD": 1 / 3, "BC": 1 / 3, "BD": 2 / 3, "CC": 1, "DD": 1}
    assert result == pytest.approx(expected)


def test_cluster_statistics_match_nearest_centre_assignment(spark, tables_dir):
    points = run_sql(tables_dir, learning_sql.CRIME_POINTS).to_pandas().to_numpy()
    centres = sorted(learning.crime_cluster_centres(spark, tables_dir).collect())
    expected_k = min(40, len(set(map(tuple, points))))
    assert [row.centre_number for row in centres] == list(range(1, expected_k + 1))
    squared_distances = (
        (points[:, None] - np.array([row[1:3] for row in centres])) ** 2
    ).sum(axis=2)
    for index, row in enumerate(centres):
        cluster_mask = squared_distances.argmin(axis=1) == index
        assert row.crimes == cluster_mask.sum() > 0
        assert row.squared_error == pytest.approx(
            squared_distances[cluster_mask, index].sum()
        )
        assert math.dist(row[1:3], points[cluster_mask].mean(axis=0)) <= 0.01
    assert (
        squared_distances.min(axis=1).sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 10
    )


def test_empty_clusters_are_reseeded(spark):
    points_df = spark.range(6).selectExpr(
        "double(id * id) AS longitude", "1D AS latitude", "2L AS crimes"
    )
    centres = refine_centres(
        points_df, [(0.0, 1.0), (0.0, 1.0), (170.0, 80.0)], k=4
    ).collect()
    assert sorted(row.centre_number for row in centres) == [1, 2, 3, 4]
    assert sum(row.crimes for row in centres) == 12


def test_single_distinct_point_produces_one_cluster(spark, tmp_path):
    centres_df = cluster_centres(
        create_raw_df(spark, tmp_path, "incidents", [incident("a"), incident("b")])
    )
    assert to_multiset(centres_df) == to_multiset([(1, -1.5, 52.5, 2, 0.0)])


def test_timely_outcome_model_beats_base_rate(spark, tables_dir):
    predictions = learning.predict_timely_outcome(spark, tables_dir).toArrow()
    crimes = run_sql(tables_dir, learning_sql.LABELLED_CRIMES).to_pandas()
    holdout = crimes[crimes.crime_month.between("2023-01", "2023-06")]
    assert to_multiset(predictions.drop_columns("probability")) == to_multiset(
        holdout.itertuples(index=False)
    )
    y_true = predictions["resolved"].to_numpy()
    y_prob = predictions["probability"].to_numpy()
    assert ((y_prob >= 0) & (y_prob <= 1)).all()
    if len(predictions) >= 1000:
        base_rate = crimes.resolved[crimes.crime_month < "2023-01"].mean()
        assert ((y_prob - y_true) ** 2).mean() <= 0.95 * (
            (base_rate - y_true) ** 2
        ).mean()


def test_saved_model_scores_unseen_categories_at_base_rate(spark, output):
    train_df = spark.range(400).selectExpr(
        "string(id % 4) AS reported_by",
        "'Theft' AS crime_type",
        "id % 4 = 0 AS resolved",
    )
    timely_outcome.train(train_df, output)
    rows = [(district, "Arson") for district in ("0", "1", "new")]
    crimes_df = spark.createDataFrame(rows, timely_outcome.FEATURES)
    probabilities = {
        row[0]: row[2] for row in timely_outcome.score(crimes_df, output).collect()
    }
    assert probabilities["1"] < 0.1 < probabilities["new"] == pytest.approx(0.25)
    assert probabilities["0"] > 0.7


def test_districts_are_inferred_from_coordinates(spark, tables_dir):
    predictions = learning.infer_missing_district(spark, tables_dir).toArrow()
    expected = run_sql(tables_dir, learning_sql.INCIDENTS_TO_LOCATE)
    assert to_multiset(predictions.drop_columns("predicted_district")) == to_multiset(
        expected
    )
    assert predictions["predicted_district"].null_count == 0
    holdout = predictions.to_pandas().dropna(subset="reported_by")
    if len(holdout) >= 1000:
        assert (holdout.reported_by == holdout.predicted_district).mean() >= 0.8


def test_crime_type_model_beats_majority_class_baseline(spark, tables_dir):
    predictions = learning.infer_missing_crime_type(spark, tables_dir).toArrow()
    expected = run_sql(tables_dir, learning_sql.INCIDENTS_TO_CLASSIFY)
    assert to_multiset(predictions.drop_columns("predicted_type")) == to_multiset(
        expected
    )
    assert predictions["predicted_type"].null_count == 0
    holdout = predictions.to_pandas().dropna(subset="crime_type")
    if len(holdout) >= 1000:
        baseline_accuracy = holdout.crime_type.value_counts(normalize=True).max()
        assert (
            holdout.crime_type == holdout.predicted_type
        ).mean() >= baseline_accuracy + 0.03


def test_full_street_names_distinguish_high_cardinality_crime_types(
    spark, tmp_path, output
):
    train_rows = [
        incident(str(n), street=f"{n} Lane", crime_type=f"type {n}")
        for n in range(10_001)
    ]
    test_rows = [
        incident(n, street=f"{n} Lane", crime_type=None)
        for n in ("7", "10000", "unseen")
    ]
    predictions_df = infer_types(
        create_raw_df(spark, tmp_path, "incidents", train_rows + test_rows),
        "2023-07",
        output,
    )
    expected = {"7": "type 7", "10000": "type 10000", "unseen": "type 0"}
    assert (
        dict(predictions_df.select("crime_id", "predicted_type").collect()) == expected
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (learning.infer_missing_district, "reported_by"),
        (learning.infer_missing_crime_type, "crime_type"),
    ],
)
def test_scored_rows_do_not_leak_into_training(spark, tmp_path, query, label):
    def append_and_predict(rows):
        return [
            row[-1]
            for row in query(spark, write_tables(tmp_path, incidents=rows)).collect()
        ]

    test_rows = [
        incident(str(n), crime_month="2023-07", **{label: "Recent"}) for n in range(9)
    ]
    assert append_and_predict(test_rows) == 9 * [None]
    train_row = incident(
        "p", crime_month="2023-06", longitude=179.0, latitude=-89.0, **{label: "Past"}
    )
    assert append_and_predict([train_row]) == 9 * ["Past"]


def test_forecast_beats_seasonal_naive_baseline(spark, tables_dir):
    crimes = run_sql(tables_dir, learning_sql.LABELLED_CRIMES)
    counts = to_multiset(crimes.select(["reported_by", "crime_type", "crime_month"]))
    series = {key[:2] for key in counts if key[2] < "2023-07"}
    prior_year_month = {
        f"2023-{month:02d}": f"2022-{month:02d}" for month in range(7, 13)
    }
    forecasts = learning.forecast_monthly_crimes(spark, tables_dir).collect()
    expected = (
        (*key, month, counts[*key, month])
        for key in series
        for month in prior_year_month
    )
    assert to_multiset(row[:4] for row in forecasts) == to_multiset(expected)
    assert all(0 <= row.forecast < math.inf for row in forecasts)
    if sum(row.actual for row in forecasts) >= 1000:
        baseline_error = sum(
            abs(row.actual - counts[*row[:2], prior_year_month[row[2]]])
            for row in forecasts
        )
        assert (
            sum(abs(row.actual - row.forecast) for row in forecasts)
            < 0.9 * baseline_error
        )


def test_forecast_horizon_does_not_leak_into_training(spark, tmp_path):
    def append_and_forecast(counts):
        rows = [
            incident(f"{m}/{n}", crime_month=m)
            for m in counts
            for n in range(counts[m])
        ]
        forecasts_df = learning.forecast_monthly_crimes(
            spark, write_tables(tmp_path, incidents=rows)
        )
        return [row.forecast for row in forecasts_df.collect()]

    assert append_and_forecast({"1901-01": 5, "2023-04": 5, "2023-05": 5}) == 6 * [5.0]
    assert append_and_forecast({"2023-07": 90, "2024-03": 90}) == 6 * [5.0]


@pytest.mark.parametrize("kind", ["same_state", "new_state", "no_ids"])
def test_linkage_finds_injected_duplicates_among_coincidental_matches(
    spark, tmp_path, kind
):
    rng = random.Random(0)

    def make_source_path(month):
        return f"feed/2021-{month:02d}/north.csv"

    def make_incident(i):
        month = rng.randint(1, 10)
        return incident(
            f"crime {i}",
            crime_month=f"2021-{month:02d}",
            longitude=0.5 if i % 3 == 0 else rng.randrange(1500) / 1000,
            crime_type=str(rng.randrange(10)),
            last_outcome_category=str(rng.randrange(6)),
            source_file=make_source_path(month + (rng.random() < 0.04)),
        )

    rows = [make_incident(i) for i in range(9000)]
    expected_links = Counter()
    for i in rng.sample(range(1, 9000, 3), 90):
        original = rows[i]
        new_id = None if i % 2 else f"copy {i}"
        overrides = {
            "crime_id": new_id,
            "source_file": make_source_path(12),
            "reported_by": "NORTH ",
        }
        if kind == "new_state":
            overrides["last_outcome_category"] = "Closed"
        if kind == "no_ids":
            original["crime_id"] = overrides["crime_id"] = None
        rows.append(original | overrides)
        expected_links[
            overrides["crime_id"], original["crime_id"], original["longitude"]
        ] += 1
    # These rows keep their original crime IDs, so they are updates rather than duplicates.
    update = {"last_outcome_category": "Closed", "source_file": make_source_path(12)}
    rows += [rows[i] | update for i in range(2, 600, 3)]
    links_df = link_copies(create_raw_df(spark, tmp_path, "incidents", rows))
    predicted_links = to_multiset(
        links_df.select("crime_id", "original_id", "longitude")
    )
    true_positives = (predicted_links & expected_links).total()
    # A duplicate with a changed outcome is ambiguous when two crimes share a location, month and type.
    assert (
        true_positives
        >= (0.9 if kind == "new_state" else 0.95) * expected_links.total()
    ), "recall"
    assert true_positives >= 0.95 * predicted_links.total(), "precision"


def test_ids_in_same_delivery_are_linked_only_by_matching_remarks(spark, tmp_path):
    unrelated = [
        incident(str(n), longitude=n / 100, crime_type=str(n % 9)) for n in range(900)
    ]
    without_remarks = [incident("a"), incident("b"), incident("b")]
    with_remarks = [
        incident("c", latitude=50.0, remarks="Rear gate forced"),
        incident(
            "d",
            latitude=50.0,
            remarks="rear  gate forced",
            last_outcome_category="Fined",
        ),
    ]
    links_df = link_copies(
        create_raw_df(
            spark, tmp_path, "incidents", unrelated + without_remarks + with_remarks
        )
    )
    (link,) = links_df.collect()
    assert (link.crime_id, link.original_id, link.evidence) == (
        "d",
        "c",
        "same_remarks",
    )


def test_linkage_shuffles_incidents_only_once(spark, tmp_path):
    rows = [
        incident(str(n), longitude=n % 100 / 100, crime_type=str(n % 9))
        for n in range(20_000)
    ]
    incidents_df = create_raw_df(spark, tmp_path, "incidents", rows)
    assert (
        len(rows)
        <= measure_shuffle(spark, lambda: link_copies(incidents_df)).rows
        < 1.2 * len(rows)
    )


def test_salting_skewed_groups_produces_same_links(spark, tmp_path, configure):
    rng = random.Random(0)

    def make_incident(longitude):
        return incident(
            rng.choice([None, "reused", str(rng.random())]),
            longitude=longitude,
            crime_month=f"2021-0{1 + round(longitude * 100) % 7}",
            last_outcome_category=rng.choice([None, "Open", "Fined"]),
            remarks=rng.choice([None, None, f"Seen at {longitude}"]),
            source_file=f"feed/2021-0{rng.randint(7, 9)}/{rng.choice('ab')}.csv",
        )

    rows = [make_incident(0.0 if n % 4 == 0 else n % 301 / 100) for n in range(1200)]
    incidents_df = create_raw_df(spark, tmp_path, "incidents", rows)
    links_df = link_copies(incidents_df, min_confidence=0)
    assert (
        links_df.filter("longitude = 0").count()
        and links_df.filter("longitude > 0").count()
    )
    configure(JOIN_STRATEGIES["salted"])
    assert to_multiset(link_copies(incidents_df, min_confidence=0)) == to_multiset(
        links_df
    )
