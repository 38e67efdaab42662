"""Test model accuracy on held-out data and check for data leakage."""

import math
from collections import Counter, defaultdict

import numpy
import pytest
from pyspark.sql.functions import col, lit, when

from storylake.functions.dates import add_days
from storylake.functions.text import terms
from storylake.models import forecast, hits, next_day, queries, recommendations, sql
from storylake.models.queries import SPLIT_DATE
from storylake.sources.tables import STORIES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    run_sql,
    story,
    collect_tuples,
    write_table,
)


@pytest.fixture
def model(tmp_path):
    return str(tmp_path / "model")


def area_under_curve(labels, probabilities):
    positives = labels.sum()
    u_statistic = probabilities.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def root_mean_square(errors):
    return math.sqrt((errors**2).mean())


def with_altered_february(spark, data_dir):
    factor = when(col("run_date") >= "2024-02", 2).otherwise(1)
    overrides = {
        "score": col("score") * factor,
        "time": col("time") - (factor - 1) * 10**6,
    }
    return STORIES.read(spark, data_dir).withColumns(overrides)


def filter_january(df):
    return df.where(col("run_date") < "2024-02")


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.7), ("large_dir", 0.75)]
)
def test_hit_classifier_meets_auc_threshold(spark, tables, least, request):
    data_dir = request.getfixturevalue(tables)
    result = queries.hit_story_classifier(spark, data_dir)
    assert_matches_sql(result.drop("hit_probability"), sql.NEW_STORY_OUTCOMES, data_dir)
    predictions = result.toPandas()
    assert area_under_curve(predictions.is_hit, predictions.hit_probability) >= least
    assert predictions.hit_probability.mean() == pytest.approx(
        predictions.is_hit.mean(), abs=0.05
    )


def test_hit_classifier_has_no_target_leakage(spark, sample_dir, model):
    original = queries.hit_story_classifier(spark, sample_dir, root=model)
    overrides = {
        "score": 5000 - col("score"),
        "descendants": lit(1),
        "kids_count": lit(9),
    }
    altered = hits.predict(
        STORIES.read(spark, sample_dir).withColumns(overrides), model, SPLIT_DATE
    )
    assert_same_rows(altered.drop("is_hit"), original.drop("is_hit"))


def test_score_model_beats_naive_baseline_without_lookahead(spark, sample_dir, model):
    result = queries.next_day_score_model(spark, sample_dir, root=model)
    assert_matches_sql(result.drop("predicted_score"), sql.NEXT_DAY_SCORES, sample_dir)
    log_scores = numpy.log1p(result.drop("id", "run_date").toPandas())
    rmsle = root_mean_square(log_scores.predicted_score - log_scores.next_score)
    assert rmsle <= 0.7 * root_mean_square(log_scores.score - log_scores.next_score)

    altered = next_day.predict_score(
        with_altered_february(spark, sample_dir), model, SPLIT_DATE
    )
    assert_same_rows(
        *(filter_january(df).drop("next_score") for df in (altered, result))
    )


def test_survival_model_meets_auc_threshold_without_lookahead(spark, sample_dir, model):
    result = queries.story_survival_model(spark, sample_dir, root=model)
    assert_matches_sql(result.drop("stay_probability"), sql.NEXT_DAY_STAYS, sample_dir)
    predictions = result.toPandas()
    assert area_under_curve(predictions.stays, predictions.stay_probability) >= 0.6

    altered = next_day.predict_survival(
        with_altered_february(spark, sample_dir), model, SPLIT_DATE
    )
    assert_same_rows(filter_january(altered), filter_january(result))


@pytest.mark.parametrize("training", ["nothing", "alike", "mixed"])
@pytest.mark.parametrize(
    ("query", "statement", "ceiling"),
    [
        (queries.hit_story_classifier, sql.NEW_STORY_OUTCOMES, 1),
        (queries.next_day_score_model, sql.NEXT_DAY_SCORES, 2**64),
        (queries.story_survival_model, sql.NEXT_DAY_STAYS, 1),
    ],
    ids=["hit", "score", "survival"],
)
def test_predicts_for_edge_case_rows(
    spark, tmp_path, training, query, statement, ceiling
):
    training_sets = {
        "nothing": [],
        "alike": [story(1, "2024-01-01"), story(1, "2024-01-02")],
        "mixed": [
            story(n, f"2024-01-0{d}", score=n * d)
            for n in (2, 3, 6)
            for d in range(1, n)
        ],
    }
    blank = {
        "title": "",
        "url": None,
        "domain": "",
        "by": None,
        "time": None,
        "descendants": None,
    }
    edge_cases = [
        blank,
        {"score": 2**62, "time": -(2**62)},
        {"time": 2**62},
        {"score": None},
    ]
    holdout_rows = [
        story(10 + n, day, **fields)
        for n, fields in enumerate(edge_cases)
        for day in ("2024-02-01", "2024-02-02")
    ]
    write_table(
        tmp_path,
        STORIES,
        [*training_sets[training], *holdout_rows, story(None, "2024-02-01")],
    )
    result = query(spark, str(tmp_path))
    assert_matches_sql(result.drop(result.columns[-1]), statement, tmp_path)
    assert all(0 <= row[-1] <= ceiling for row in collect_tuples(result))


def similarity_totals(term_sets):
    """Return the total cosine similarity and count of ordered title pairs, excluding self-pairs."""
    weights = Counter()
    for words in term_sets:
        weights.update(dict.fromkeys(words, len(words) ** -0.5))
    size = len(term_sets)
    return numpy.array([sum(w * w for w in weights.values()) - size, size * (size - 1)])


def titles_by_topic(result):
    topics = defaultdict(list)
    for topic, words in collect_tuples(result.select("topic", terms(col("title")))):
        topics[topic].append(frozenset(words))
    return topics


def test_topic_clusters_are_balanced_and_coherent_with_valid_summaries(
    spark, sample_dir, model
):
    result = queries.title_topic_clusters(spark, sample_dir, root=model)
    assert_matches_sql(result.drop("topic"), sql.TITLES_WITH_TERMS, sample_dir)
    topics = titles_by_topic(result)
    all_titles = [words for titles in topics.values() for words in titles]
    assert sorted(topics) == list(range(12))
    assert max(map(len, topics.values())) <= len(all_titles) / 2
    within = sum(map(similarity_totals, topics.values()))
    overall = similarity_totals(all_titles)
    assert within[0] / within[1] >= 1.8 * overall[0] / overall[1]

    summaries = spark.read.json(model).collect()
    assert {row.topic: row.size for row in summaries} == {
        t: len(v) for t, v in topics.items()
    }
    for row in summaries:
        assert set() < set(row.leading_terms) <= set().union(*topics[row.topic])


def test_identical_titles_share_topic_on_small_dataset(spark, awkward_dir):
    result = queries.title_topic_clusters(spark, awkward_dir)
    assert_matches_sql(result.drop("topic"), sql.TITLES_WITH_TERMS, awkward_dir)
    term_sets = [
        words for titles in titles_by_topic(result).values() for words in set(titles)
    ]
    assert len(term_sets) == len(set(term_sets))


def assert_valid_suggestions(suggestions, train_pairs):
    domains = {domain for _, domain in train_pairs}
    ranks_by_author = defaultdict(dict)
    for author, rank, domain in suggestions:
        assert domain in domains and (author, domain) not in train_pairs
        ranks_by_author[author][domain] = rank
    for author, count in Counter(author for author, _ in train_pairs).items():
        expected_ranks = list(range(1, min(5, len(domains) - count) + 1))
        assert sorted(ranks_by_author.pop(author, {}).values()) == expected_ranks
    assert not ranks_by_author


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    links = collect_tuples(run_sql(sql.AUTHOR_DOMAIN_LINKS, sample_dir))
    train_pairs = {(author, domain) for author, domain, is_train in links if is_train}
    held_out = {(author, domain) for author, domain, is_train in links if not is_train}
    suggestions = collect_tuples(
        queries.author_domain_recommendations(spark, sample_dir)
    )
    assert_valid_suggestions(suggestions, train_pairs)

    popularity = Counter(domain for _, domain in train_pairs)
    ranking = sorted(popularity, key=lambda domain: (-popularity[domain], domain))
    baseline = {
        (author, domain)
        for author in {author for author, _ in train_pairs}
        for domain in [
            domain for domain in ranking if (author, domain) not in train_pairs
        ][:5]
    }
    assert len({(a, d) for a, _, d in suggestions} & held_out) > 1.2 * len(
        baseline & held_out
    )


def test_recommends_unseen_domains_to_high_coverage_and_isolated_authors(spark):
    domains = [f"d{n}.test" for n in range(recommendations.RANKS_PER_BLOCK + 50)]
    pairs = (
        {("all", d) for d in domains}
        | {("most", d) for d in domains[2:]}
        | {("new", "x.test")}
    )
    stories = make_dataframe(
        spark, STORIES, [story(1, by=author, domain=domain) for author, domain in pairs]
    )
    assert_valid_suggestions(
        collect_tuples(recommendations.suggest_domains(stories)), pairs
    )


def test_forecast_beats_previous_week_baseline(spark, large_dir):
    actual = run_sql(sql.FINAL_WEEK_DOMAIN_STORIES, large_dir).to_pandas()
    forecasts = queries.domain_volume_forecast(
        spark, large_dir, "2024-02-04"
    ).toPandas()
    forecasts = forecasts.merge(actual, "left").fillna(0)
    rmse = root_mean_square(forecasts.forecast_stories - forecasts.actual)
    assert rmse < 0.9 * root_mean_square(forecasts.stories_last_week - forecasts.actual)
    assert (
        forecasts.actual.between(forecasts.forecast_low, forecasts.forecast_high).mean()
        >= 0.85
    )


def test_constant_volume_forecast_ignores_missing_load_days(spark):
    days = [add_days("2024-01-01", n) for n in range(24) if n not in (10, 20, 21)]
    rows = [story(2 * n + k, day) for n, day in enumerate(days) for k in (0, 1, 1)]
    rows += [
        story(None, days[0]),
        story(99, days[0], domain=""),
        story(98, "2024-01-25"),
    ]
    (row,) = forecast.forecast_domains(
        make_dataframe(spark, STORIES, rows), "2024-01-24"
    ).collect()
    assert (row.domain, row.week_start, row.week_end) == (
        "a.test",
        "2024-01-25",
        "2024-01-31",
    )
    assert row.forecast_low < row.forecast_stories == pytest.approx(14)
    assert row.forecast_high > 14


def test_forecast_includes_domain_inactive_for_twenty_weeks(spark, tmp_path):
    rows = [story(n, add_days(queries.AS_OF, -7 * n)) for n in range(20)]
    rows.append(story(99, add_days(queries.AS_OF, -140), domain="old.test"))
    write_table(tmp_path, STORIES, rows)
    result = queries.domain_volume_forecast(spark, str(tmp_path))
    forecast_by_domain = dict(
        collect_tuples(result.select("domain", "forecast_stories"))
    )
    assert 0 < forecast_by_domain["old.test"] < forecast_by_domain["a.test"]
