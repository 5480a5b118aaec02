"""How many further attacks one attack sets off, and how soon.

The attacks of a day are taken as Poisson distributed.  Their expected number is a
level of its own for every year plus what earlier attacks still add: each adds
``contagion`` attacks in all, spread over the following days with a mean delay.
The model is fitted by expectation-maximisation, which shares each attack out
between the year's level and the earlier attacks, for many delays at once.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.operators.ranking import sort_by
from incidentlens.plans.patterns import event_date

DELAYS = 25
LONGEST_DELAY = 365.0
ROUNDS = 1000


def fit_contagion(day: np.ndarray, n: np.ndarray, year: np.ndarray, year_days: np.ndarray,
                  last_day: int, delays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contagion and log likelihood for each delay, given the days with attacks.

    ``year`` numbers the year of each day; ``year_days`` holds the length of each.
    """
    stay = (1 - 1 / delays)[:, None]
    echo = np.zeros((len(delays), len(day)))
    for i in range(1, len(day)):
        gap = day[i] - day[i - 1]
        echo[:, i] = (stay[:, 0] ** gap * echo[:, i - 1]
                      + (1 - stay[:, 0]) * stay[:, 0] ** (gap - 1) * n[i - 1])
    exposure = ((1 - stay ** (last_day - day)) * n).sum(1)
    years, starts = np.unique(year, return_index=True)
    base = np.repeat((np.add.reduceat(n, starts) / year_days[years] / 2)[None], len(delays), 0)
    rate, spread = np.full(len(delays), 0.5), np.diff(np.append(starts, len(day)))
    before = -np.inf
    for _ in range(ROUNDS):
        expected = np.repeat(base, spread, 1) + rate[:, None] * echo
        likelihood = ((n * np.log(expected)).sum(1) - base @ year_days[years]
                      - rate * exposure)
        if np.all(likelihood - before < 1e-7 * np.abs(likelihood)):
            break
        before, share = likelihood, n / expected
        base = base * np.add.reduceat(share, starts, 1) / year_days[years]
        rate = rate * (share * echo).sum(1) / np.maximum(exposure, 1e-300)
    return rate, likelihood - sum(math.lgamma(k + 1) for k in n.tolist())


def _fit_country(first_year: int, last_year: int):
    starts = [(pd.Timestamp(y, 1, 1) - pd.Timestamp(1970, 1, 1)).days
              for y in range(first_year, last_year + 2)]
    year_days = np.diff(starts)

    def fit(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        day, n = days["day"].to_numpy(), days["n"].to_numpy(float)
        year = np.searchsorted(starts, day, "right") - 1
        delays = np.geomspace(1, LONGEST_DELAY, DELAYS)
        for _ in range(2):
            rate, likelihood = fit_contagion(day, n, year, year_days, starts[-1] - 1, delays)
            best = int(likelihood.argmax())
            found = delays[best], rate[best], likelihood[best]
            # Look more closely around the best delay.
            delays = np.geomspace(delays[max(best - 1, 0)], delays[min(best + 1, len(delays) - 1)],
                                  DELAYS)
        return pd.DataFrame({"country": [days["country"].iloc[0]], "attacks": [int(n.sum())],
                             "contagion": [found[1]], "delay_days": [found[0]],
                             "log_likelihood": [found[2]]})
    return fit


def attack_contagion_rates(attacks: DataFrame, countries: DataFrame) -> DataFrame:
    """``country, country_txt, attacks, contagion, delay_days, log_likelihood``.

    Attacks without a calendar date or a known country are left out, and repeated
    records count once.  What one task gets is a number per day of one country, so
    it does not grow with the attacks.
    """
    names = countries.select("country", "country_txt")
    daily = (attacks.select("country", "iyear", "eventid", event_date().alias("date"))
             .where("date IS NOT NULL").join(names, "country", "left_semi")
             .groupBy("country", F.unix_date("date").alias("day"))
             .agg(F.count_distinct("eventid").alias("n"), F.min("iyear").alias("year")))
    first, last = daily.agg(F.min("year"), F.max("year")).first()
    fitted = daily.select("country", "day", "n").groupBy("country").applyInPandas(
        _fit_country(first or 1970, last or 1970),
        "country long, attacks long, contagion double, delay_days double, log_likelihood double")
    return sort_by(fitted.join(names, "country").select(
        "country", "country_txt", "attacks", "contagion", "delay_days", "log_likelihood"),
        ["country"])
