"""Test models against brute-force fits, optimality conditions and held-out data."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, sort_array, when

from fevertrace.models.change_point import find_change_points
from fevertrace.models.forecast import forecast_cases
from fevertrace.models.kmeans import cluster_points
from fevertrace.models.least_squares import fit_two_predictor_ols
from fevertrace.models.logistic import fit_logistic
from fevertrace.models.topics import TOPIC_PRIOR, WORD_PRIOR, fit_topic_model
from fevertrace.operators.outliers import sigma_clipped_means
from fevertrace.plans import books, cases, studies, weather
from fevertrace.plans.books_sql import NORMALISED_WORD
from fevertrace.plans.shared_sql import CASES_CTE, READINGS_CTE, WORDS_CTE, month
from fevertrace.plans.studies_sql import DAILY_PANEL
from fevertrace.sources.folders import materialise
from tests.support import assert_rows, create_df, fetch_sql_rows, write_tables

JUNE = date(2020, 6, 1), date(2020, 6, 30)


def clip(values):
    """Return the count and mean of the values left after iterative sigma clipping."""
    mean = statistics.mean(values)
    threshold = 3 * statistics.stdev(values) if values[1:] else 0
    inliers = [value for value in values if abs(value - mean) <= threshold]
    return (len(inliers), mean) if inliers == values else clip(inliers)


def test_clipped_temperatures_match_python_reference(spark, data_dir):
    sql = f"""WITH {READINGS_CTE} SELECT province, {month("weather_date")}, list(avg_temp) FROM readings
        WHERE province NOTNULL AND weather_date NOTNULL AND avg_temp NOTNULL GROUP BY 1, 2"""
    expected = [
        (*key, len(values), *clip(values))
        for *key, values in fetch_sql_rows(data_dir, sql)
    ]
    assert_rows(weather.clipped_monthly_temperature(spark, data_dir), expected)


@pytest.mark.parametrize("max_histogram_size", [0, 4, 10_000])
def test_sigma_clipping_iterates_until_no_outliers_remain(spark, max_histogram_size):
    groups = {
        "peeled one by one": [0.0, 0.5, 1.0] * 9
        + [100.0**power for power in range(1, 5)],
        "equal after one pass": [0.1] * 30 + [9.0],
        "exactly on the limit": [-3.0, 3.0] + [0.0] * 17,
        "alone": [7.0],
    }
    df = create_df(
        spark, "g string, x double", [(g, x) for g, xs in groups.items() for x in xs]
    )
    actual = sigma_clipped_means(df, "x", ["g"], max_histogram_size=max_histogram_size)
    assert_rows(
        actual, [(name, len(values), *clip(values)) for name, values in groups.items()]
    )


def test_imputed_temperatures_match_least_squares_fit(spark, data_dir):
    def build_design_matrix(ordinals):
        x = 2 * np.pi * (np.array(ordinals) - date(2020, 1, 1).toordinal()) / 365.25
        return np.column_stack([np.ones_like(x), np.sin(x), np.cos(x)])

    sql = f"""WITH {READINGS_CTE} SELECT station, list((weather_date, avg_temp)) FROM readings
        WHERE station NOTNULL AND weather_date NOTNULL AND avg_temp NOTNULL
        GROUP BY 1 HAVING count(DISTINCT weather_date) >= 30"""
    expected = []
    for station, readings in fetch_sql_rows(data_dir, sql):
        days, temperatures = zip(*[(day.toordinal(), value) for day, value in readings])
        missing = sorted(set(range(min(days), max(days))) - set(days))
        imputed = (
            build_design_matrix(missing)
            @ np.linalg.lstsq(build_design_matrix(days), temperatures)[0]
        )
        expected += [
            (station, date.fromordinal(n), x, len(days))
            for n, x in zip(missing, imputed)
        ]
    assert_rows(
        weather.seasonal_temperature_fill(spark, data_dir), expected, tolerance=1e-7
    )


def test_case_regression_matches_numpy_least_squares(spark, data_dir):
    sql = f"""SELECT ln(n_cases), 1, mean_search, mean_temp FROM ({DAILY_PANEL})
        WHERE n_cases > 0 AND mean_search NOTNULL AND mean_temp NOTNULL"""
    samples = np.array(fetch_sql_rows(data_dir, sql))
    expected_fit = [None] * 4
    if len(samples):
        coefficients, (squared_error,), *_ = np.linalg.lstsq(
            samples[:, 1:], samples[:, 0]
        )
        expected_fit = [
            *coefficients,
            1 - squared_error / (len(samples) * samples[:, 0].var()),
        ]
    assert_rows(
        studies.case_regression(spark, data_dir), [(len(samples), *expected_fit)]
    )


@pytest.mark.parametrize(
    ("y", "v", "expected"),
    [
        ("sin(id)", "0.1 * id + 3", (None, None, None, None)),
        ("sin(id)", "0.1 + 0 * id", (None, None, None, None)),
        ("0.7 + 0 * id", "sin(id)", (0.7, 0.0, 0.0, None)),
    ],
)
def test_ols_handles_collinear_predictors_and_constant_target(spark, y, v, expected):
    columns = [F.expr(expr).cast("double") for expr in (y, "id", v)]
    assert_rows(fit_two_predictor_ols(spark.range(98), *columns), [(98, *expected)])


def test_change_point_ties_resolve_to_earliest_date(spark):
    series = {
        "tie": [0.1, 0.7, 0.7, 0.1],
        "step": [0.3, 0.3, 0.3, 0.0],
        "flat": [0.1] * 4,
    }
    rows = [
        (name, date(2020, 1, n), x)
        for name, xs in series.items()
        for n, x in enumerate(xs, 1)
    ]
    rows += [("one day", date(2020, 1, 1), 1.0), ("one day", date(2020, 1, 1), 2.0)]
    actual = find_change_points(
        create_df(spark, "s string, d date, x double", rows), "x", ["s"], "d"
    )
    expected_tie = ("tie", date(2020, 1, 2), 1, 3, 0.1, 0.5)
    assert_rows(actual, [expected_tie, ("step", date(2020, 1, 4), 3, 1, 0.3, 0.0)])


def assert_penalised_optimum(design, trials, events, probabilities):
    """Assert that the penalised log-likelihood has zero gradient; the intercept is unpenalised."""
    weights = np.linalg.lstsq(design, np.log(probabilities / (1 - probabilities)))[0]
    assert design.T @ (events - trials * probabilities) == pytest.approx(
        [0, *weights[1:]], abs=1e-5
    )


def test_fatality_risks_maximise_penalised_likelihood(spark, data_dir):
    sql = """SELECT age, sex, count(*), count(*) FILTER (outcome = 'deceased') FROM patient_info
        WHERE outcome IN ('released', 'deceased') AND sex IN ('female', 'male')
          AND regexp_full_match(age, '([1-9]|10)?0s') GROUP BY 1, 2"""
    risks_df = cases.fatality_risk_model(spark, data_dir)
    assert_rows(risks_df.drop("risk"), fetch_sql_rows(data_dir, sql))
    if rows := risks_df.collect():
        design = np.array(
            [(1, int(row.age[:-1]) / 10, row.sex == "male") for row in rows]
        )
        assert_penalised_optimum(design, *np.array([row[2:] for row in rows]).T)


def test_logistic_fit_handles_separable_and_single_class_outcomes(spark):
    df = create_df(spark, "x int, n bigint, events bigint", [(0, 10**9, 0), (10, 5, 5)])
    probabilities = df.select(fit_logistic(df, [col("x")], "n", "events")).collect()
    design = np.array([[1, 0], [1, 10]])
    trials = np.array([1e9, 5])
    events = np.array([0, 5])
    assert_penalised_optimum(design, trials, events, np.ravel(probabilities))
    no_events_df = df.where("events = 0")
    assert no_events_df.select(
        fit_logistic(no_events_df, [col("x")], "n", "events")
    ).first() == (None,)


def assert_kmeans_converged(rows):
    """Assert that (point, cluster, centroid) rows are a k-means fixed point and return the SSE."""
    points, labels, centroids = np.hsplit(
        np.array(rows, dtype=float).reshape(-1, 5), [2, 3]
    )
    assert set(labels.flat) == set(range(min(4, len(np.unique(points, axis=0)))))
    for point, label, centroid in zip(points, labels, centroids):
        assert centroid == pytest.approx(
            points[labels.flat == label].mean(axis=0), abs=1e-8
        )
        assert (
            math.dist(point, centroid)
            <= np.linalg.norm(centroids - point, axis=1).min() + 0.002
        )
    return ((points - centroids) ** 2).sum()


def brute_force_min_error(points):
    def compute_sse(labels):
        clusters = [points[np.array(labels) == label] for label in set(labels)]
        return sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)

    return min(
        compute_sse((0, *rest))
        for rest in itertools.product(range(4), repeat=len(points) - 1)
    )


def test_climate_clusters_match_brute_force_optimum(spark, data_dir):
    sql = f"""WITH {READINGS_CTE} SELECT station, avg(avg_temp), stddev_samp(avg_temp) FROM readings
        WHERE station NOTNULL GROUP BY 1 HAVING count(avg_temp) >= 30"""
    climates_df = weather.station_climate_clusters(spark, data_dir)
    assert_rows(
        climates_df.select("station", "mean_temp", "sd_temp"),
        fetch_sql_rows(data_dir, sql),
    )
    if rows := climates_df.drop("station").collect():
        assert assert_kmeans_converged(rows) == pytest.approx(
            brute_force_min_error(np.array(rows)[:, :2])
        )


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 1.0)] * 3,
        [(1.0, 1.0), (1.0, 1.0), (2.0, 1.0), (1.0, 1.000001)],
        [(0, 0), (0, 0.1), (5, 0), (5, 0.1), (9, 0), (9, 0.1), (1e7, 1e7)],
    ],
)
def test_clustering_handles_duplicate_points_and_extreme_outliers(spark, points):
    rows = cluster_points(
        create_df(spark, "x double, y double", points), "x", "y", 4
    ).collect()
    assert assert_kmeans_converged(rows) == pytest.approx(
        brute_force_min_error(np.array(points))
    )


def test_empty_cluster_is_reseeded_at_farthest_point(spark, monkeypatch):
    initial_centroids = np.array([(0.0, 0.0), (5.0, 0.0), (900.0, 0.0), (999.0, 0.0)])
    monkeypatch.setattr(
        "fevertrace.models.kmeans._best_start", lambda *_: initial_centroids
    )
    points_df = create_df(
        spark, "x double, y double", [(0, 0), (1, 0), (5, 0), (9, 0), (9, 4)]
    )
    assert_kmeans_converged(cluster_points(points_df, "x", "y", 4).collect())


@pytest.mark.parametrize("faulty", ["1e120", "-1.7e308"])
def test_station_with_extreme_reading_forms_singleton_cluster(spark, tmp_path, faulty):
    base_temps = {"a": 0, "b": 0.1, "c": 10, "d": 10.1, "e": 20, "f": 20.1, "g": 20}
    readings = [
        (name, str(temp + day % 2))
        for name, temp in base_temps.items()
        for day in range(30)
    ]
    rows = [
        (name, None, None, value, *[None] * 4)
        for name, value in [*readings, ("g", faulty)]
    ]
    climates_df = weather.station_climate_clusters(
        spark, write_tables(tmp_path, weather=rows)
    )
    clusters = (
        climates_df.groupBy("climate")
        .agg(sort_array(collect_list("station")))
        .collect()
    )
    assert sorted("".join(stations) for _, stations in clusters) == [
        "ab",
        "cd",
        "ef",
        "g",
    ]


def test_clustering_rejects_infinite_points(spark):
    with pytest.raises(ValueError, match="not finite"):
        cluster_points(
            create_df(spark, "x double, y double", [(0, 0), (1, math.inf)]), "x", "y", 4
        )


def test_clustering_many_points_converges_regardless_of_partitioning(spark):
    points_df = create_df(
        spark, "x double, y double", np.random.default_rng(8).normal(0, 9, (2000, 2))
    )
    rows = cluster_points(points_df, "x", "y", 4).collect()
    assert_kmeans_converged(rows)
    assert_rows(cluster_points(points_df.repartition(3), "x", "y", 4), rows)


def test_forecast_covers_all_of_june_for_provinces_with_prior_cases(spark, data_dir):
    sql = f"WITH {CASES_CTE} SELECT province, confirmed_date FROM cases WHERE province NOTNULL"
    counts = Counter(
        (name, day.toordinal()) for name, day in fetch_sql_rows(data_dir, sql) if day
    )
    first_day, last_day = (day.toordinal() for day in JUNE)
    expected = [
        (name, date.fromordinal(day), counts[name, day], counts[name, day - 7])
        for name in {name for name, day in counts if day < first_day}
        for day in range(first_day, last_day + 1)
    ]
    forecast_df = studies.case_forecast(spark, data_dir)
    assert_rows(forecast_df.drop("forecast"), expected)
    assert all(0 <= row.forecast < math.inf for row in forecast_df.collect())


@pytest.fixture(scope="module")
def panel(spark, larger_dir):
    return materialise(studies.daily_panel(spark, larger_dir))


@pytest.mark.parametrize("days", [(date(2020, 5, 1), date(2020, 5, 31)), JUNE])
def test_forecast_beats_seasonal_naive_baseline_on_held_out_days(panel, days):
    mae_exprs = [
        avg(F.abs(col(name) - col("n_cases"))) for name in ("forecast", "baseline")
    ]
    model_mae, baseline_mae = forecast_cases(panel, *days).agg(*mae_exprs).first()
    assert model_mae < 0.9 * baseline_mae


def test_forecast_uses_only_data_at_least_seven_days_old(panel):
    scale_factor = when(col("panel_date") >= date(2020, 6, 10), 9).otherwise(1)
    measures = ("n_cases", "mean_search", "mean_temp")
    perturbed_df = panel.withColumns(
        {name: col(name) * scale_factor for name in measures}
    )
    before, after = (
        forecast_cases(df, *JUNE).where("forecast_date < '2020-06-17'").drop("n_cases")
        for df in (panel, perturbed_df)
    )
    assert_rows(after, before.collect())


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(9)
    themes = ["sea", "war", "farm"]
    counts = Counter(
        (book, f"{themes[book % 3]}-{rng.randrange(12)}")
        for book in range(18)
        for _ in range(150)
    )
    counts_df = create_df(
        spark,
        "book int, word string, n bigint",
        [(*key, n) for key, n in counts.items()],
    )
    model = fit_topic_model(counts_df, "book", 3, n_leading_words=5)
    themes_by_topic = defaultdict(set)
    for row in model.words.collect():
        themes_by_topic[row.topic].add(row.word.split("-")[0])
    dominant_topics = model.mixes.where("weight > 0.9").collect()
    assert {row.book: themes_by_topic[row.topic] for row in dominant_topics} == {
        book: {themes[book % 3]} for book in range(18)
    }


def test_rare_words_rank_highest_in_their_topic(spark):
    common = [(book, f"c{word}", 2) for book in range(30) for word in range(4200)]
    rare = [(book, f"sea{word}", 9) for book in range(30, 36) for word in range(300)]
    model = fit_topic_model(
        create_df(spark, "book int, word string, n bigint", common + rare), "book", 2
    )
    (topic,) = {
        row.topic for row in model.mixes.where("book >= 30 AND weight > 0.99").collect()
    }
    assert [row.word[:3] for row in model.words.collect() if row.topic == topic] == [
        "sea"
    ] * 10


def test_topic_model_uses_all_counts_in_large_corpus(spark, at_any_size):
    counts_df = spark.range(3000).selectExpr(
        "id AS book", "'own' || id AS word", "id % 7 + 1 AS n"
    )
    total = sum(book % 7 + 1 for book in range(3000)) + 3000 * WORD_PRIOR
    expected = [
        (0, f"own{book}", (book % 7 + 1 + WORD_PRIOR) / total) for book in range(3000)
    ]
    assert_rows(
        fit_topic_model(counts_df, "book", 1, n_leading_words=3000, n_passes=2).words,
        expected,
    )


def test_topic_weights_sum_to_one_for_each_book_with_content_words(spark, data_dir):
    sql = f"""WITH {WORDS_CTE} SELECT book_id, {NORMALISED_WORD} AS form FROM words
        WHERE form <> '' AND form NOT IN (SELECT {NORMALISED_WORD} FROM stopwords)"""
    content_words = fetch_sql_rows(data_dir, sql)
    report = books.book_topics(spark, data_dir, n_topics=3, n_words=4).collect()
    weight_sums = Counter()
    for row in report:
        weight_sums[row.book_id] += row.weight
    del weight_sums[None]
    assert weight_sums == pytest.approx({book: 1 for book, *_ in content_words})
    top_words = [row.word for row in report if row.kind == "topic_word"]
    assert len(top_words) == (12 if content_words else 0)
    assert set(top_words) <= {word for *_, word in content_words}


def test_topic_iterations_aggregate_without_joins(spark, as_if_large, stored_plans):
    counts_df = spark.range(600).selectExpr(
        "id % 20 AS book", "'w' || id % 31 AS word", "1 AS n"
    )
    fit_topic_model(counts_df, "book", 2, n_passes=2)
    aggregate_plans = [plan for plan in stored_plans if "Aggregate" in plan]
    assert ["Join" in plan for plan in aggregate_plans[1:]] == [False, False]


def test_tiled_topic_iterations_match_dense_matrix_reference(spark, monkeypatch):
    monkeypatch.setattr("fevertrace.models.topics.COUNTS_PER_TILE", 12)
    counts = np.random.default_rng(4).integers(0, 4, (6, 40))
    counts[0] += 1
    rows = [
        (f"b{book}", str(word), int(counts[book, word]))
        for book, word in np.argwhere(counts)
    ]
    counts_df = create_df(spark, "book string, word string, n bigint", rows)

    def fit_matrices(n_passes):
        model = fit_topic_model(
            counts_df, "book", 3, n_leading_words=40, n_passes=n_passes
        )
        doc_topic = np.zeros((6, 3))
        topic_word = np.zeros((3, 40))
        for book, topic, weight in model.mixes.collect():
            doc_topic[int(book[1:]), topic] = weight
        for topic, word, weight in model.words.collect():
            topic_word[topic, int(word)] = weight
        return doc_topic, topic_word

    doc_topic, topic_word = fit_matrices(0)
    for _ in range(2):
        ratio = counts / (doc_topic @ topic_word)
        sums = (
            doc_topic * (ratio @ topic_word.T) + TOPIC_PRIOR,
            topic_word * (doc_topic.T @ ratio) + WORD_PRIOR,
        )
        doc_topic, topic_word = (
            matrix / matrix.sum(axis=1, keepdims=True) for matrix in sums
        )
    for actual, expected in zip(fit_matrices(2), (doc_topic, topic_word), strict=True):
        assert actual == pytest.approx(expected, rel=1e-9)
