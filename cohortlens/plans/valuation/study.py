"""Tables and models shared by all valuation outputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cohortlens.execution import checkpoint, run_concurrently
from cohortlens.operators.forest import ForestSettings
from cohortlens.plans.players import scores
from cohortlens.plans.teams import squads
from cohortlens.plans.valuation import deals, models


@dataclass(frozen=True)
class ValuationAnalysis:
    """Scored players, ranked squads, both fitted models and the selected model's projections, from checkpointed data."""

    players: DataFrame
    teams: DataFrame
    rivals: models.CandidateModels
    projected: DataFrame

    @classmethod
    def of(
        cls,
        players_df: DataFrame,
        settings: ForestSettings,
        model: str,
        weights: scores.Weights,
    ) -> ValuationAnalysis:
        """Run scoring, ranking and training concurrently on the checkpointed output of :func:`scores.scorable_players`."""
        steps = [
            lambda: checkpoint(scores.with_scores(players_df, weights)),
            lambda: squads.rank_by_value(squads.aggregate_squads(players_df)),
            lambda: models.CandidateModels.fit(
                models.prepare_model_inputs(players_df), settings
            ),
        ]
        scored_df, teams_df, candidates = run_concurrently(
            players_df.sparkSession, lambda step: step(), steps
        )
        return cls(
            scored_df,
            teams_df,
            candidates,
            deals.add_value_projections(
                candidates.predictions(candidates.choose(model))
            ),
        )

    def valuations(self) -> DataFrame:
        """Return every player's score and projection. Projections are null for players the models cannot value."""
        players_df = self.players.join(
            self.projected.select("player_id", "predicted_log"), "player_id", "left"
        )
        return deals.add_value_projections(players_df).select(
            *deals.DETAIL_COLUMNS, "value_score", *deals.PROJECTION_COLUMNS
        )
