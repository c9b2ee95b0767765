"""Small invented inputs for the golden and edge-case tests."""

from pyspark.sql import types as T

from dimhistory.spec import SCORING_TIERS, DimensionSpec

# Invented players and seasons, reaching every branch and threshold.
GOLDEN_FACTS = [
    ("ana", 1996, 21.0, "East"),
    ("ana", 1997, 22.0, "East"),
    ("ana", 1998, 15.5, "West"),
    ("ana", 1999, 16.0, "West"),
    ("ana", 2000, 16.5, "West"),
    ("bo", 1996, 20.0, "North"),
    ("bo", 1999, 15.0, None),
    ("cy", 1997, 0.0, None),
    ("cy", 1998, 10.0, "South"),
    ("cy", 1999, 10.5, None),
    ("cy", 2000, 25.0, None),
    ("di", 1996, None, None),
    ("ed", 2000, 12.0, "East"),
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("player_name", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("college", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("gp", T.IntegerType()),
        T.StructField("pts", T.FloatType()),
    ]
)

GOLDEN_SPEC = DimensionSpec(
    keys=("player_name",),
    period="season",
    attributes=("college", "country"),
    measures=("gp", "pts"),
    tier=SCORING_TIERS,
)


def golden_facts(spark):
    rows = [(n, s, c, "Here", 10, p) for n, s, p, c in GOLDEN_FACTS]
    return spark.createDataFrame(rows, FACT_SCHEMA)


STATE_SCHEMA = T.StructType(
    [
        T.StructField("k", T.StringType()),
        T.StructField("current_period", T.IntegerType()),
        T.StructField("state", T.StringType()),
    ]
)

STATE_SPEC = DimensionSpec(keys=("k",), period="period", attributes=(), measures=())


def states(spark, rows):
    return spark.createDataFrame(rows, STATE_SCHEMA)
