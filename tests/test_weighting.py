"""Test the rank correlation between weighted scores and ratings against a pandas reference."""

import numpy as np
import pandas as pd
import pytest

from cohortlens.plans.players import sql
from cohortlens.plans.players.queries import (
    player_value_scores,
    score_weight_validation,
)
from cohortlens.sources.release import get_latest_release
from tests.support import (
    assert_same_rows,
    collect_as_map,
    add_row_ids,
    run_sql,
    write_tables,
)

POSITIONS = ("Goalkeeper", "Defender", "Midfielder", "Forward")


def spearman(left, right):
    ranks = [series.round(9).rank() for series in (left, right)]
    return (
        float(np.corrcoef(ranks)[0, 1])
        if min(series.nunique() for series in ranks) > 1
        else None
    )


@pytest.mark.parametrize("source", ["sample_tables", "awkward_tables", "empty_tables"])
def test_standard_and_equal_weight_validation_matches_pandas(spark, request, source):
    tables = request.getfixturevalue(source)
    passing = f"SELECT player_id, percentile passing FROM ({sql.POSITION_PERCENTILES}) WHERE metric = 'pass_accuracy'"
    rating = f"SELECT player_id, tournament_rating AS rating FROM ({sql.PLAYER_ROLLUP})"
    scores, passing, rating = (
        run_sql(tables, query).to_pandas()
        for query in (sql.PLAYER_VALUE_SCORES, passing, rating)
    )
    players = (
        scores.merge(passing).merge(rating).rename(columns={"value_score": "standard"})
    )
    shot_stopping_score = (
        players["standard"]
        - 0.20 * players["passing"]
        - 0.25 * players["score_reliability"]
    ) / 0.55
    goalkeeper_score = (
        shot_stopping_score + players["passing"] + players["score_reliability"]
    ) / 3
    outfield_score = players.filter(like="score_").mean(axis=1, skipna=False)
    players["equal"] = goalkeeper_score.where(
        players["position"] == "Goalkeeper", outfield_score
    ).astype(float)

    expected = []
    for weight_set in ("standard", "equal"):
        for position in POSITIONS:
            rated = players[players["position"] == position].dropna(
                subset=[weight_set, "rating"]
            )
            expected.append(
                {"weight_set": weight_set, "position": position, "players": len(rated)}
                | {"mean_score": None if rated.empty else rated[weight_set].mean()}
                | {
                    f"{other}_agreement": spearman(rated[weight_set], rated[other])
                    for other in ("rating", "standard")
                }
            )
    assert_same_rows(score_weight_validation(spark, tables), expected)


def test_validation_accepts_custom_weights_and_ratings(spark, tmp_path):
    player_stats = [("a", 0, 3), ("b", 1, 2), ("c", 2, 1), ("unrated", 3, 0)]
    rows = [
        {"player_id": player_id, "goals": goals, "tackles": tackles}
        for player_id, goals, tackles in player_stats
    ]
    rows = [{**row, "position": "Forward", "minutes_played": 90} for row in rows]
    tables = write_tables(tmp_path, appearances=add_row_ids(rows))
    weight_sets = {
        "goals": {"Forward": {"goals_p90": 1}},
        "tackles": {"Forward": {"tackles_p90": 0.5}},
    }
    ratings_df = spark.createDataFrame(
        pd.DataFrame({"player_id": list("abbcc"), "rating": [1, 0, 4, 3, np.inf]})
    )

    result_df = score_weight_validation(
        spark, tables, f"{tmp_path}/out", weight_sets, ratings_df
    )
    assert result_df.count() == 8
    assert sorted(result_df.where("players > 0").collect()) == [
        pytest.approx(("goals", "Forward", 3, 50, 1, None)),
        pytest.approx(("tackles", "Forward", 3, 37.5, -1, None)),
    ]
    expected_scores = {"a": 25, "b": 50, "c": 75, "unrated": 100}
    written_df = (
        get_latest_release(spark, f"{tmp_path}/out")
        .read("scores")
        .where("weight_set = 'goals'")
    )
    assert collect_as_map(written_df, "player_id", "value_score") == expected_scores
    assert (
        collect_as_map(
            player_value_scores(spark, tables, weight_sets["goals"]),
            "player_id",
            "value_score",
        )
        == expected_scores
    )
    with pytest.raises(ValueError, match="some of the terms"):
        player_value_scores(spark, tables, {"Forward": {"luck": 1}})
