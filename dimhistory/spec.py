"""Describes a dimension: which columns are keys, period, attributes, measures.

Every operator takes a :class:`DimensionSpec`, so the same plans serve any
entity-by-period table, not only players by season.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TierRule:
    """Labels a measure by ordered thresholds; the first strict ``>`` match wins.

    A NULL measure matches no threshold and gets ``default``.
    """

    measure: str
    thresholds: tuple[tuple[float, str], ...]
    default: str

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(label for _, label in self.thresholds) + (self.default,)


# Scoring classes by points per game: above 20 star, above 15 good,
# above 10 average, otherwise bad.
SCORING_TIERS = TierRule(
    measure="pts",
    thresholds=((20.0, "star"), (15.0, "good"), (10.0, "average")),
    default="bad",
)


@dataclass(frozen=True)
class DimensionSpec:
    """Column roles of a fact table and the names of the derived columns.

    keys        entity key columns, unique together with ``period`` in facts
    period      integer period column of the facts (step 1)
    attributes  descriptive columns carried forward; a NULL never erases a value
    measures    columns stored in each history element, after the period
    tier        optional rule that labels the latest fact
    """

    keys: tuple[str, ...]
    period: str
    attributes: tuple[str, ...]
    measures: tuple[str, ...]
    tier: TierRule | None = None
    history: str = "history"
    tier_col: str = "tier"
    inactive_col: str = "periods_inactive"
    active_col: str = "is_active"
    snapshot_period: str = "current_period"
    start_col: str = "start_period"
    end_col: str = "end_period"
    version_col: str = "as_of_period"

    @property
    def element_fields(self) -> tuple[str, ...]:
        return (self.period,) + self.measures

    @property
    def snapshot_columns(self) -> list[str]:
        cols = [*self.keys, self.snapshot_period, *self.attributes, self.history]
        if self.tier is not None:
            cols.append(self.tier_col)
        cols += [self.inactive_col, self.active_col]
        return cols

    @property
    def default_tracked(self) -> tuple[str, ...]:
        if self.tier is not None:
            return (self.tier_col, self.active_col)
        return (self.active_col,)

    def scd_columns(self, tracked) -> list[str]:
        return [*self.keys, *tracked, self.start_col, self.end_col, self.version_col]


# Players by season: the dimension the season feed builds.
PLAYER_SPEC = DimensionSpec(
    keys=("player_id",),
    period="season",
    attributes=("player_name", "height", "college", "country", "draft_year", "draft_number"),
    measures=("gp", "pts", "reb", "ast"),
    tier=SCORING_TIERS,
    history="season_stats",
    tier_col="scoring_class",
    inactive_col="years_since_last_played",
    active_col="isactive",
    snapshot_period="current_season",
    start_col="start_season",
    end_col="end_season",
    version_col="current_season",
)

#: The labels that SCORING_TIERS gives.
CLASSES = ["star", "good", "average", "bad"]

FIRST_SEASON = 1996
LAST_SEASON = 2022
