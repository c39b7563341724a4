"""The model queries on the medium tables: the right rows, and skill on matches held out."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from pitchledger.functions.outcomes import PROBABILITIES, RESULT_CAPTIONS, RESULTS
from pitchledger.plans.catalog import (
    get_reference_sql,
    discover_queries,
    with_shared_sql,
)
from pitchledger.plans.forecasts import queries as forecasts
from pitchledger.plans.streams.queries import (
    serve_prediction_requests,
    stream_request_outcomes,
    stream_score_matches,
)
from tests.support import run_sql

TEAM_COLUMNS = ["home_team", "away_team"]
CURRENT_SEASON_SQL = "SELECT * FROM season_matches WHERE match_date >= '2025-08-01'"

# How far a model must be ahead of always predicting a home win.
MIN_SKILL_MARGIN = 0.005


@pytest.fixture(scope="module")
def result(spark, medium_tables):
    def run(query):
        return query(spark, medium_tables).toArrow().to_pandas()

    models = [
        q for q in discover_queries().values() if q.__module__ == forecasts.__name__
    ]
    with ThreadPoolExecutor(5) as pool:
        runs = {
            q.__name__: pool.submit(run, q)
            for q in (*models, stream_score_matches, serve_prediction_requests)
            if not get_reference_sql(q)
        }
    return lambda name: runs[name].result()


@pytest.fixture(scope="module")
def sql(medium_tables):
    return lambda statement: run_sql(
        medium_tables, with_shared_sql(statement)
    ).to_pandas()


@pytest.fixture(scope="module")
def history(sql):
    return sql("SELECT * FROM history_matches")


def assert_same_rows(actual, expected, *columns):
    first, second = (
        f[list(columns)].sort_values(list(columns)).values.tolist()
        for f in (actual, expected)
    )
    assert first == second


def collect_probabilities(scored):
    probabilities = scored[list(PROBABILITIES)].to_numpy()
    assert (probabilities >= 0).all()
    assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-9)
    return probabilities


def assert_has_skill(scored):
    assert (scored.prediction == scored.label).mean() >= (
        scored.label == 0
    ).mean() + MIN_SKILL_MARGIN
    assert (
        scored.p_home[scored.label == 0].mean()
        > scored.p_home[scored.label == 2].mean()
    )


def test_train_outcome_model(result, sql):
    scored = result("train_outcome_model")
    lines = sql(
        "SELECT *, coalesce(1 - sign(home_goals - away_goals), 1) AS label FROM season_lines"
    )
    assert_same_rows(scored, lines, "line_id", *TEAM_COLUMNS, "label")
    assert scored.accuracy.unique() == pytest.approx(
        [(scored.prediction == scored.label).mean()]
    )
    assert scored.groupby(TEAM_COLUMNS).p_home.nunique().max() == 1
    assert_has_skill(scored)


def test_predict_requested_matches(result, sql):
    answers = result("predict_requested_matches")
    seen = sql("SELECT home_team, away_team FROM history_lines WHERE complete")
    requests = sql(
        "SELECT DISTINCT request_id, home_team, away_team FROM prediction_requests"
    )
    assert_same_rows(answers, requests, "request_id", *TEAM_COLUMNS)
    assert answers.home_known.equals(answers.home_team.isin(seen.home_team))
    assert answers.away_known.equals(answers.away_team.isin(seen.away_team))
    assert list(answers.predicted_result) == [
        RESULT_CAPTIONS[int(p)] for p in answers.prediction
    ]
    assert answers.prediction[
        answers.home_known & answers.away_known
    ].mode().tolist() == [0]
    shares = sql(
        "SELECT home_team, avg((label = 0)::INT) AS share FROM history_matches GROUP BY 1"
    )
    hosts = answers.merge(shares).groupby("prediction").share.mean()
    assert hosts[0] > hosts[2] + 0.05
    assert_same_rows(
        result("prediction_explanations"), answers, "request_id", "predicted_result"
    )


def test_request_accuracy(result, medium_tables):
    settled = run_sql(
        medium_tables, get_reference_sql(stream_request_outcomes)
    ).to_pandas()
    judged = settled.merge(result("predict_requested_matches"), on="request_id")
    hits = judged.prediction == judged.result.map(RESULTS.index)
    by_week = hits.groupby(judged.requested_at.dt.to_period("W").dt.start_time.dt.date)
    weeks = result("request_accuracy").set_index("week_start")
    assert weeks.settled.to_dict() == by_week.size().to_dict()
    assert weeks.accuracy.to_dict() == pytest.approx(by_week.mean().to_dict())


def test_predict_upcoming_fixtures(result, sql):
    forecast = result("predict_upcoming_fixtures")
    fixtures = sql(
        """SELECT DISTINCT competition_id, read_time(match_date)::DATE AS match_date,
               home_team, away_team
        FROM page_cards
        WHERE page_id IN (SELECT arg_max(page_id, (fetched_at, page_id))
                          FROM result_pages GROUP BY url)
          AND home_score = '-' AND away_score = '-' AND home_team <> '' AND away_team <> ''"""
    ).dropna()
    assert_same_rows(forecast, fixtures, *fixtures.columns)
    likeliest = collect_probabilities(forecast).argmax(axis=1)
    assert list(forecast.predicted_result) == [
        RESULT_CAPTIONS[label] for label in likeliest
    ]
    shares = sql(
        "SELECT home_team, avg((label = 0)::INT) AS share FROM history_matches GROUP BY 1"
    )
    assert forecast.merge(shares)[["p_home", "share"]].corr().iloc[0, 1] > 0.4


def test_serve_prediction_requests(result, sql):
    answers = result("serve_prediction_requests")
    requests = sql(
        "SELECT DISTINCT request_id, home_team, away_team FROM prediction_requests"
    )
    assert_same_rows(answers, requests, "request_id", *TEAM_COLUMNS)
    assert list(answers.model_version) == list(
        1 + (answers.requested_at >= "2026-01-01 00:00Z")
    )
    assert answers.groupby(["model_version", *TEAM_COLUMNS]).p_home.nunique().max() == 1
    shares = sql(
        "SELECT home_team, avg((label = 0)::INT) AS share FROM history_matches GROUP BY 1"
    )
    assert (
        answers[answers.teams_known]
        .merge(shares)[["p_home", "share"]]
        .corr()
        .iloc[0, 1]
        > 0.4
    )


def test_season_place_odds(result):
    odds = result("season_place_odds")
    members = result("season_points_projection")
    assert_same_rows(odds[odds.place == 1], members, "competition_id", "team", "points")
    for column in ("team", "place"):
        totals = odds.groupby(["competition_id", column]).probability.sum()
        assert totals.to_numpy() == pytest.approx(1, abs=1e-9)


def test_model_confusion_matrix(result, sql):
    matrix = result("model_confusion_matrix").set_index("label").sort_index()
    counts = matrix.filter(like="predicted_").to_numpy()
    assert (
        matrix.support.to_dict()
        == sql(CURRENT_SEASON_SQL).label.value_counts().to_dict()
    )
    assert list(counts.sum(axis=1)) == list(matrix.support)
    assert (
        counts.trace() / counts.sum()
        >= matrix.support[0] / counts.sum() + MIN_SKILL_MARGIN
    )


def test_model_calibration(result, sql):
    bands = result("model_calibration")
    current = sql(CURRENT_SEASON_SQL)
    happened = (bands.forecasts * bands.observed_share).groupby(bands.result).sum()
    assert set(bands.groupby("result").forecasts.sum()) == {len(current)}
    assert list(happened[list(RESULTS)]) == pytest.approx(
        list(np.bincount(current.label.astype(int)))
    )
    assert (bands.mean_probability - bands.band_start).between(0, 0.1).all()
    home_wins = bands[(bands.result == "home_win") & (bands.forecasts > 50)]
    assert (
        len(home_wins) > 2 and home_wins.band_start.corr(home_wins.observed_share) > 0.8
    )


def test_unlikely_scores(result, sql):
    flagged = result("unlikely_scores")
    current = sql(CURRENT_SEASON_SQL)
    assert 0 < len(flagged) < len(current) / 100
    assert flagged.line_id.isin(current.line_id).all()
    assert (flagged.home_goals + flagged.away_goals).min() > 5


def test_model_backtest(result, history):
    tests = result("model_backtest")
    assert sorted(tests.season_year) == sorted(history.season_year.unique())[-3:]
    for row in tests.itertuples():
        season = history[history.season_year == row.season_year]
        assert (row.train_rows, row.test_rows) == (
            (history.season_year < row.season_year).sum(),
            len(season),
        )
        assert row.baseline_accuracy == pytest.approx((season.label == 0).mean())
        assert row.accuracy >= row.baseline_accuracy + MIN_SKILL_MARGIN


def test_model_tuning(result, history):
    trials = result("model_tuning").sort_values(
        ["num_trees", "max_depth"], ignore_index=True
    )
    season = history[history.season_year == history.season_year.max()]
    assert trials[["num_trees", "max_depth"]].values.tolist() == [
        [20, 5],
        [20, 8],
        [100, 5],
        [100, 8],
    ]
    assert set(zip(trials.train_rows, trials.validation_rows)) == {
        (len(history) - len(season), len(season))
    }
    assert list(trials.index[trials.chosen]) == [trials.accuracy.idxmax()]
    assert trials.accuracy.max() >= (season.label == 0).mean() + MIN_SKILL_MARGIN


def test_model_refresh(result, sql, history):
    models = result("model_refresh").set_index("model_role")
    test = sql("SELECT * FROM season_matches WHERE match_date >= '2026-02-01'")
    known = pd.concat(
        [history, sql("SELECT * FROM season_matches WHERE match_date < '2026-02-01'")]
    )
    fixtures = known.drop_duplicates(["competition_id", "match_date", *TEAM_COLUMNS])
    assert models.train_rows.to_dict() == {
        "incumbent": len(history),
        "candidate": len(fixtures),
    }
    assert set(models.test_rows) == {len(test)}
    better = models.accuracy["candidate"] > models.accuracy["incumbent"]
    assert models.in_service.to_dict() == {"incumbent": not better, "candidate": better}
    assert models.accuracy.max() >= (test.label == 0).mean() + MIN_SKILL_MARGIN


def test_form_outcome_probabilities(result, history):
    scored = result("form_outcome_probabilities")
    assert_same_rows(scored, history[history.season_year >= 2023], "line_id", "label")
    probabilities = collect_probabilities(scored)
    labels = scored.label.astype(int)
    assert list(scored.prediction) == list(probabilities.argmax(axis=1))
    shares = history.label[history.season_year < 2023].value_counts(normalize=True)
    assert (
        np.log(probabilities[scored.index, labels]).mean()
        > np.log(shares[labels]).mean()
    )


def test_expected_goals_model(result, history):
    forecast = result("expected_goals_model")
    goals = ["home_goals", "away_goals"]
    assert_same_rows(
        forecast, history[history.season_year >= 2023], "line_id", *TEAM_COLUMNS, *goals
    )
    actual = forecast[goals].to_numpy()
    expected = forecast.filter(like="expected_").to_numpy()
    means = history[history.season_year < 2023][goals].mean().to_numpy()
    assert (expected > 0).all()
    assert ((actual - expected) ** 2).sum() <= 0.99 * ((actual - means) ** 2).sum()


def test_per_competition_models(result, sql, history):
    scored = result("per_competition_models")
    assert_same_rows(
        scored, sql(CURRENT_SEASON_SQL), "line_id", "competition_id", "label"
    )
    sizes = history.competition_id[history.season_year < 2025].value_counts()
    assert list(scored.train_rows) == list(scored.competition_id.map(sizes).fillna(0))
    assert scored.prediction.isna().equals(scored.train_rows == 0)
    scored = scored.dropna()
    assert list(scored.prediction) == list(collect_probabilities(scored).argmax(axis=1))
    assert_has_skill(scored)


def test_stream_score_matches(result, sql):
    scored = result("stream_score_matches")
    valid = sql(
        "SELECT *, 1 - sign(home_goals - away_goals) AS label FROM decoded_messages m "
        "WHERE match_fault(m) IS NULL"
    )
    assert_same_rows(scored, valid, "message_id", *TEAM_COLUMNS, "label")
    assert scored.hit.equals(scored.prediction == scored.label)
    assert scored.groupby(TEAM_COLUMNS).prediction.nunique().max() == 1
    assert scored.hit.mean() >= (scored.label == 0).mean() + MIN_SKILL_MARGIN


def test_season_points_projection(result, sql):
    teams = result("season_points_projection")
    members = sql("""SELECT competition_id, team, count(*) AS played
        FROM (SELECT *, unnest([home_team, away_team]) AS team FROM season_matches)
        JOIN competitions USING (competition_id)
        WHERE kind = 'league' AND match_date BETWEEN '2025-08-01' AND '2026-07-31'
        GROUP BY ALL HAVING played >= 5""")
    assert_same_rows(teams, members, *members.columns)
    teams = teams.assign(added=teams.projected_points - teams.points)
    assert teams.added.between(0, 3 * teams.remaining).all()
    leagues = teams.groupby("competition_id")[["added", "remaining"]].sum()
    assert leagues.added.between(leagues.remaining, 1.5 * leagues.remaining).all()
    assert (teams.added / teams.remaining).corr(teams.points / teams.played) > 0


def test_team_style_clusters(result, sql):
    teams = result("team_style_clusters")
    regulars = sql(
        "SELECT team, count(*) AS played FROM history_appearances GROUP BY team HAVING played >= 30"
    )
    assert_same_rows(teams, regulars, "team", "played")
    points = teams[["scored", "conceded"]].to_numpy()
    clusters = teams.groupby("cluster_id").mean(numeric_only=True)
    centres = clusters[["centre_scored", "centre_conceded"]].to_numpy()
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    assert list(clusters.index) == [0, 1, 2, 3]
    assert list(distances.argmin(axis=1)) == list(teams.cluster_id)
    assert centres == pytest.approx(
        clusters[["scored", "conceded"]].to_numpy(), abs=0.02
    )
    assert (
        distances.min(axis=1).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )
