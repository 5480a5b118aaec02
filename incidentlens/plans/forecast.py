"""Forecasting next years' attack counts per country from the yearly series.

Each country's series runs from its first recorded year to the last year of
the whole export, with years without attacks filled in as 0 (an attack
record is the only evidence, so an absent year is a quiet year).

A record cannot have entered the database before its event, so records whose
year is later than that of their entry are left out: one mistyped year would
otherwise become the last year of every country.

The model is a damped trend anchored at the last observed year (Gardner and
McKenzie's damped-trend forecasting): the trend is the least-squares slope of
the last ``window`` years, and the forecast ``h`` years ahead is

    last value + trend * (phi + phi^2 + ... + phi^h)

with damping ``phi``, clamped at 0.  On rolling-origin backtests over the
yearly series it beats both repeating the last year and extending the fitted
line, because attack counts change direction within a few years.

The fit uses Spark's built-in aggregates (``regr_slope``, ``max_by``) grouped
by country: one pass over the zero-filled (country, year) grid of the fitted
window, whose size is at most countries x window, not attacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlens.operators.aggregate import count_by
from incidentlens.operators.ranking import sort_by


def yearly_series(df: DataFrame, window: int) -> DataFrame:
    """Zero-filled ``country, year, attacks`` over the export's last ``window``
    years, from each country's first recorded year on.

    Only the fitted years are generated, so the grid has at most ``window``
    rows per country whatever the span (or a stray far-off year) of the data.
    """
    counts = count_by(df, ["country", "year"], "attacks")
    last_year = counts.agg(F.max("year")).scalar()
    spans = counts.groupBy("country").agg(F.min("year").alias("first_year"))
    start = F.greatest(F.col("first_year"), last_year - (window - 1))
    grid = spans.select("country", F.explode(F.sequence(start, last_year)).alias("year"))
    filled = grid.join(counts, ["country", "year"], "left")
    return filled.select("country", "year",
                         F.coalesce("attacks", F.lit(0)).cast("bigint").alias("attacks"))


def attack_count_forecast(df: DataFrame, horizon: int = 3, window: int = 10,
                          damping: float = 0.8) -> DataFrame:
    """Predicted attacks per country for the ``horizon`` years after the export.

    Records dated after their ``entered_at`` (if there is that column) are left
    out.  Output: ``country, year, predicted_attacks, trend, fitted_years`` where
    trend is the least-squares change per year over the window and
    fitted_years the number of series points used.  A country with a single
    point in the window has no trend and keeps its last value.
    """
    if horizon < 1 or window < 1 or not 0 <= damping <= 1:
        raise ValueError("horizon and window must be positive, damping in [0, 1]")
    if "entered_at" in df.columns:
        df = df.where(F.col("entered_at").isNull() | (F.col("year") <= F.year("entered_at")))
    recent = yearly_series(df, window)
    last_year = recent.agg(F.max("year")).scalar()
    x, y = F.col("year").cast("double"), F.col("attacks").cast("double")
    fit = recent.groupBy("country").agg(
        F.coalesce(F.regr_slope(y, x), F.lit(0.0)).alias("trend"),
        F.max_by(y, x).alias("_last"),
        F.count(F.lit(1)).alias("fitted_years"))
    ahead = fit.select(
        "country", "trend", "fitted_years", "_last",
        F.explode(F.sequence(last_year + 1, last_year + horizon)).alias("year"))
    h = (F.col("year") - last_year).cast("double")
    if damping == 1:
        steps = h
    else:
        steps = F.lit(damping) * (F.lit(1.0) - F.pow(F.lit(damping), h)) / F.lit(1 - damping)
    predicted = F.greatest(F.lit(0.0), F.col("_last") + F.col("trend") * steps)
    out = ahead.select("country", "year", predicted.alias("predicted_attacks"), "trend",
                       F.col("fitted_years").cast("int"))
    return sort_by(out, ["country", "year"])
