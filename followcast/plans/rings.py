"""Suspicious follow rings in the follower graph."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from followcast.config import DEFAULTS, as_date
from followcast.operators.rings import account_links, rings
from followcast.plans.common import Outputs
from followcast.plans.graph import stored_follow_graph
from followcast.sources.sinks import materialize


def follow_rings(spark: SparkSession, data_dir: str, day: dt.date | str = DEFAULTS.log_end) -> DataFrame:
    """How densely each account is knit into the follower graph of ``day``, and with whom.

    Accounts that follow each other to lift their numbers form groups in which all have many links to one
    another. ``core`` tells how many, and accounts of equal ``core`` and ``ring_id`` are one ring. Look at
    the highest cores first: popular creators have many links, but to accounts with few.
    """
    path = Outputs(spark, data_dir).path("scratch", "rings")
    links = materialize(account_links(stored_follow_graph(spark, data_dir, as_date(day))), f"{path}/links")
    return materialize(rings(links, path), Outputs(spark, data_dir).path("follow_rings"))
