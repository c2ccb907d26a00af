"""Tests for the ML models: out-of-time accuracy, data leakage, model persistence and edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tallyhouse.learning import (
    churn,
    forecast,
    outliers,
    recommendations,
    segments,
    value,
)
from tallyhouse.learning.features import daily_activity
from tallyhouse.operators.frames import from_rows
from tallyhouse.plain_sql import statement
from tallyhouse.plans.staging import transactions
from tallyhouse.schema import PLAYERS, RAW_TABLES
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    to_multiset,
    read_tables,
    fetch_sql_rows,
    collect_tuples,
    write_tables,
)


def copy_tables_before_cutoff(data_dir, cutoff, output_dir):
    """Copy the tables to ``output_dir``, dropping raw rows dated on or after ``cutoff``."""
    rows = read_tables(data_dir)
    for table in RAW_TABLES:
        if table.date_column:
            date_index = table.columns.index(table.date_column)
            rows[table.name] = [
                row for row in rows[table.name] if row[date_index] < cutoff
            ]
    return write_tables(output_dir, rows)


def get_predictions_by_key(df):
    """Map each row's key (all but the last two columns) to its prediction (the last column)."""
    return {row[:-2]: row[-1] for row in collect_tuples(df)}


def test_churn_model_meets_auc_threshold_without_leakage(spark, medium, tmp_path):
    result = churn.churn_prediction(spark, medium, model_dir=str(tmp_path / "model"))
    assert to_multiset(result.select("player_id", "churned")) == to_multiset(
        fetch_sql_rows(
            medium,
            """SELECT player_id, NOT bool_or(game_date - DATE '2025-11-01' BETWEEN 0 AND 59) FROM games
               GROUP BY 1 HAVING bool_or(DATE '2025-11-01' - game_date BETWEEN 1 AND 90)""",
        )
    )
    scores = result.toArrow().to_pandas()
    churned, retained = (
        scores.churn_score[scores.churned == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(churned[:, None] - retained).mean() + 1) / 2 >= 0.8
    assert scores.churn_score.mean() == pytest.approx(scores.churned.mean(), abs=0.06)

    snapshot = Warehouse(
        spark, copy_tables_before_cutoff(medium, churn.CUTOFF, tmp_path / "past")
    )
    assert get_predictions_by_key(
        churn.churn_prediction(spark, snapshot.root)
    ) == pytest.approx(get_predictions_by_key(result), abs=1e-9)
    saved_model = PipelineModel.load(str(tmp_path / "model"))
    rescored_df = churn.score(
        saved_model,
        daily_activity(transactions(snapshot)),
        snapshot.read(PLAYERS),
        churn.CUTOFF,
    )
    assert get_predictions_by_key(rescored_df) == pytest.approx(
        get_predictions_by_key(result), abs=1e-12
    )


def test_value_model_meets_error_threshold_without_leakage(spark, medium, tmp_path):
    result = value.player_value_prediction(
        spark, medium, model_dir=str(tmp_path / "model")
    )
    assert to_multiset(result.select("player_id", "actual_usd")) == to_multiset(
        fetch_sql_rows(
            medium,
            f"""SELECT player_id, coalesce(sum(amount_usd) FILTER (txn_date - DATE '2025-10-01' BETWEEN 0 AND 89), 0)
                FROM ({statement("stg_deposits")}) GROUP BY 1 HAVING min(txn_date) < DATE '2025-10-01'""",
        )
    )
    actual, predicted = np.log1p(
        [(max(float(row[1]), 0), row[2]) for row in collect_tuples(result)]
    ).T
    assert np.mean((predicted - actual) ** 2) <= 0.5 * actual.var()

    snapshot = Warehouse(
        spark, copy_tables_before_cutoff(medium, value.CUTOFF, tmp_path / "past")
    )
    assert get_predictions_by_key(
        value.player_value_prediction(spark, snapshot.root)
    ) == pytest.approx(get_predictions_by_key(result), rel=1e-8)
    rescored_df = value.score(
        PipelineModel.load(str(tmp_path / "model")),
        value.daily_deposits(snapshot),
        value.CUTOFF,
    )
    assert get_predictions_by_key(rescored_df) == pytest.approx(
        get_predictions_by_key(result), rel=1e-9
    )


def test_segments_are_compact_and_reproducible_from_saved_model(
    spark, medium, tmp_path
):
    result = segments.player_segments(spark, medium, model_dir=str(tmp_path / "model"))
    assert to_multiset(result.drop("segment")) == to_multiset(
        fetch_sql_rows(
            medium,
            f"""SELECT player_id, count_if(kind = 'deposit'), count_if(kind = 'withdrawal'), count_if(kind = 'bet'),
                       max(max(txn_date)) OVER () - max(txn_date)
                FROM ({statement("transactions")}) GROUP BY 1""",
        )
    )
    rows = np.array(collect_tuples(result))
    points, labels = np.log1p(rows[:, 1:5]), rows[:, 5]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == set(range(5))
    distances = np.stack(
        [
            ((points - points[labels == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ],
        axis=1,
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert distances[np.arange(len(labels)), labels].sum() <= 0.4 * (points**2).sum()

    rescored_df = PipelineModel.load(str(tmp_path / "model")).transform(
        result.drop("segment")
    )
    assert to_multiset(rescored_df.select(*result.columns)) == to_multiset(result)


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, medium, tmp_path
):
    history, holdout = defaultdict(set), set()
    plays_sql = "SELECT player_id, game_id, game_date FROM games WHERE game_id IN (SELECT id FROM games_map)"
    for player, game, day in fetch_sql_rows(medium, plays_sql):
        (
            history[player].add(game)
            if day < recommendations.CUTOFF
            else holdout.add((player, game))
        )
    player_counts = Counter(game for games in history.values() for game in games)
    popular = sorted(player_counts, key=lambda game: (-player_counts[game], game))
    baseline = {
        (player, game)
        for player in history
        for game in [g for g in popular if g not in history[player]][:5]
    }

    rows = sorted(collect_tuples(recommendations.game_recommendations(spark, medium)))
    assert [row[:2] for row in rows] == [
        (player, rank) for player in sorted(history) for rank in range(1, 6)
    ]
    assert all(
        game in player_counts and game not in history[player]
        for player, _, game, _ in rows
    )
    assert all(a[3] >= b[3] for a, b in zip(rows, rows[1:]) if a[0] == b[0])
    assert len({(row[0], row[2]) for row in rows} & holdout) >= 2 * len(
        baseline & holdout
    )

    snapshot_dir = copy_tables_before_cutoff(medium, recommendations.CUTOFF, tmp_path)
    snapshot_rows = sorted(
        collect_tuples(recommendations.game_recommendations(spark, snapshot_dir))
    )
    assert [row[:3] for row in snapshot_rows] == [row[:3] for row in rows]


def test_recommends_remaining_games_when_few_are_unplayed(spark):
    games_by_player = {2**40: range(12), -1: range(10), 3: [11]}
    pairs = [
        (player, 2**35 + game)
        for player, games in games_by_player.items()
        for game in games
    ]
    interactions_df = from_rows(spark, pairs, "player_id bigint, game_id bigint")
    rows = collect_tuples(
        recommendations.recommend(interactions_df, games_per_broadcast=5)
    )
    assert Counter(row[0] for row in rows) == {-1: 2, 3: 5}
    assert {row[2] - 2**35 for row in rows if row[0] == -1} == {10, 11}


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, large, tmp_path):
    daily_sql = "SELECT country, deposit_date, count(*) FROM deposits JOIN players p ON p.id = player_id GROUP BY ALL"
    counts = Counter({row[:2]: row[2] for row in fetch_sql_rows(large, daily_sql)})
    result = forecast.deposit_forecast(spark, large)
    rows = collect_tuples(result)
    assert len({row[:2] for row in rows}) == len(rows) == 186
    assert all(actual == counts[country, day] for country, day, actual, _ in rows)
    last_week = [date(2025, 11, 24 + weekday) for weekday in range(7)]
    baseline_error = sum(
        abs(actual - counts[country, last_week[day.weekday()]])
        for country, day, actual, _ in rows
    )
    assert (
        sum(abs(actual - predicted) for *_, actual, predicted in rows)
        < 0.8 * baseline_error
    )

    snapshot_tables = {
        "players": fetch_sql_rows(large, "FROM players"),
        "deposits": fetch_sql_rows(
            large, "FROM deposits WHERE deposit_date < DATE '2025-12-01'"
        ),
    }
    snapshot_result = forecast.deposit_forecast(
        spark, write_tables(tmp_path, snapshot_tables)
    )
    assert get_predictions_by_key(snapshot_result) == pytest.approx(
        get_predictions_by_key(result), rel=1e-9
    )


def test_synthetic_laundering_account_ranks_above_all_customers(
    spark, medium, tmp_path
):
    # Inject a synthetic account with large deposits and withdrawals across many providers, and no bets.
    rows = read_tables(medium)
    currencies = ["USD", "EUR", "GBP"] * 4
    rows["deposits"] += [
        (n, 1, "2025-06-02", n, "5000", currency)
        for n, currency in enumerate(currencies)
    ]
    rows["withdrawals"] += [
        (n, 1, "2025-06-03", 20 + n, "4990", currency)
        for n, currency in enumerate(currencies)
    ]
    ranking = (
        outliers.unusual_player_scores(spark, write_tables(tmp_path, rows))
        .orderBy("place")
        .collect()
    )
    # Skip house accounts (country ZZ): they book negative amounts and are expected to be just as anomalous.
    top_customer = next(row for row in ranking if row.country != "ZZ")
    assert (top_customer.player_id, top_customer.country) == (1, None)
    assert [row.place for row in ranking] == list(range(1, len(ranking) + 1))
    assert [row.score for row in ranking] == sorted(
        (row.score for row in ranking), reverse=True
    )
    assert len(ranking) == len(
        {row[1] for name in ("deposits", "withdrawals", "games") for row in rows[name]}
    )


@pytest.mark.parametrize("dataset", ["awkward", "worked_example", "empty"])
@pytest.mark.parametrize(
    "query, column, options",
    [
        (churn.churn_prediction, "churn_score", {"cutoff": date(2024, 5, 1)}),
        (value.player_value_prediction, "predicted_usd", {"cutoff": date(2024, 5, 1)}),
        (segments.player_segments, "segment", {}),
        (recommendations.game_recommendations, "place", {}),
        (forecast.deposit_forecast, "forecast_cnt", {}),
        (outliers.unusual_player_scores, "score", {}),
    ],
)
def test_predictions_are_finite_on_edge_case_and_sparse_data(
    spark, request, dataset, query, column, options
):
    predictions = collect_tuples(
        query(spark, request.getfixturevalue(dataset), **options).select(column)
    )
    assert all(
        math.isfinite(prediction) and prediction >= 0 for (prediction,) in predictions
    )
