"""How sure the education gap in the vote is: a bootstrap interval for each election year.

Each redraw takes a year's counties at random with replacement, cuts them into quintiles anew
and computes the gap. Counties are sorted once: a redraw only says how often each one counts,
and running sums of these numbers tell which fall into the first and last quintile.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countymart.plans.analysis import QUINTILE_ORDER, quintile_gap
from countymart.plans.mart import two_party_demographics_mart
from countymart.session import checkpointed

REDRAWS, REDRAWS_A_TASK = 10_000, 500
LEVELS = (0.025, 0.975)

# Numbers in the working arrays of one step; years with more counties take fewer redraws a step.
STEP_SIZE = 2_000_000


def redrawn_gaps(shares: np.ndarray, redraws: int, seed: int) -> np.ndarray:
    """The gaps of `redraws` random redraws of counties sorted by education; NaN where a quintile has no share."""
    size, draw = len(shares), np.random.default_rng(seed)
    known, values = (~np.isnan(shares)).astype(float), np.nan_to_num(shares)
    first, last = -(-size // 5), size // 5
    found = []
    while redraws:
        step = min(redraws, max(1, STEP_SIZE // size))
        times = draw.multinomial(size, np.full(size, 1 / size), size=step)
        through = np.cumsum(times, axis=1)
        lowest = np.clip(first - (through - times), 0, times)
        highest = np.clip(through - (size - last), 0, times)
        with np.errstate(invalid="ignore", divide="ignore"):
            found.append((highest @ values) / (highest @ known) - (lowest @ values) / (lowest @ known))
        redraws -= step
    return np.concatenate(found)


def _redraw(redraws: int, order: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def redraw(rows: pd.DataFrame) -> pd.DataFrame:
        year, part = int(rows["election_year"].iloc[0]), int(rows["part"].iloc[0])
        shares = rows.sort_values([*order, "dem_two_party_share"])["dem_two_party_share"].to_numpy(float)
        return pd.DataFrame({"election_year": year, "redrawn": redrawn_gaps(shares, redraws, seed=year * 1000 + part)})

    return redraw


def gap_intervals(mart: DataFrame, redraws: int = REDRAWS) -> DataFrame:
    """Per election year: ranked `counties`, the quintile `gap`, and the `low` and `high` end of its 95 % interval.

    Redraws of a year are dealt over several tasks, each with the year's counties (three short
    columns). The seed is fixed, so equal tables give equal intervals. Redraws without a gap
    don't count; without a gap in the data there is no interval.
    """
    rows = checkpointed(mart.where(F.col("pct_bachelors_plus").isNotNull()).select("election_year", "dem_two_party_share", *QUINTILE_ORDER))
    parts = -(-redraws // REDRAWS_A_TASK)
    dealt = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    redrawn = dealt.groupBy("election_year", "part").applyInPandas(_redraw(-(-redraws // parts), QUINTILE_ORDER), "election_year long, redrawn double")
    ends = redrawn.where(~F.isnan("redrawn")).groupBy("election_year").agg(F.percentile("redrawn", F.array(*map(F.lit, LEVELS))).alias("ends"))
    counts = rows.groupBy("election_year").agg(F.count("*").alias("counties"))
    found = counts.join(quintile_gap(rows), "election_year").join(ends, "election_year", "left")
    low, high = (F.when(F.col("gap").isNotNull(), F.get("ends", F.lit(i))) for i in (0, 1))
    return found.select("election_year", "counties", "gap", low.alias("low"), high.alias("high"))


def quintile_gap_interval(spark: SparkSession, folder: str) -> DataFrame:
    return gap_intervals(two_party_demographics_mart(spark, folder))
