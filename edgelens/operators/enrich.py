"""The enriched request record that every per-minute report reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgelens.functions.user_agent import agent_rule, rule_labels
from edgelens.schemas import POSITION

ENRICHED_COLUMNS = POSITION + [
    "domain",
    "minute",
    "day",
    "client_ip",
    "bytes",
    "mime",
    "browser",
    "os",
    "owner_id",
    "province",
    "isp",
]


def add_client(df: DataFrame, agent_col: str = "user_agent") -> DataFrame:
    """Add ``browser`` and ``os`` labels classified from the user agent.

    Each step is emitted through a one-row generator.  As one expression,
    every use of the upper-cased agent would be computed anew, dozens of times a row.
    """
    kept = [c for c in df.columns if c not in ("browser", "os")]
    steps = df.select("*", F.inline(F.array(F.struct(F.upper(F.col(agent_col)).alias("_agent")))))
    steps = steps.select("*", F.inline(F.array(agent_rule(F.col("_agent")))))
    labels = rule_labels(F.col("_parts"), F.col("_words"), F.col("_rule"))
    return steps.select(*kept, F.inline(F.array(labels)))


def client_labels(requests: DataFrame) -> DataFrame:
    """One row per distinct user agent with its browser and OS labels."""
    return add_client(requests.select("user_agent").distinct())
