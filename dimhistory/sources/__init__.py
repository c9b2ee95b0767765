"""Readers for the raw feeds, each with a declared schema."""

from dimhistory.sources.schemas import (
    GAME_LOGS_SCHEMA,
    LEAGUES_SCHEMA,
    PLAYER_PROFILES_SCHEMA,
    PLAYER_SEASONS_SCHEMA,
    TEAMS_SCHEMA,
    SCHEMAS,
)
from dimhistory.sources.readers import read_source, source_path

__all__ = [
    "GAME_LOGS_SCHEMA",
    "LEAGUES_SCHEMA",
    "PLAYER_PROFILES_SCHEMA",
    "PLAYER_SEASONS_SCHEMA",
    "TEAMS_SCHEMA",
    "SCHEMAS",
    "read_source",
    "source_path",
]
