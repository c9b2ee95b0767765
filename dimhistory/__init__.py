"""Dimension history on Spark.

Cumulative snapshot tables (one row per entity and period, carrying the
entity's history as an array) and Type 2 slowly changing dimensions, built as
DataFrame plans that Catalyst optimises and Spark runs at scale.
"""

from dimhistory.spec import DimensionSpec, TierRule, PLAYER_SPEC, SCORING_TIERS

__all__ = ["DimensionSpec", "TierRule", "PLAYER_SPEC", "SCORING_TIERS"]
