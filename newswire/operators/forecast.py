"""Tomorrow's conflicts per country, and whether the tone of the news helps to foresee them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newswire.functions import day_of, is_conflict

COUNTRY = "actiongeo_countrycode"
# What is known of a country when a day begins.  Means run over the days before it.
RECENT = ["previous_conflicts", "week_mean", "month_mean", "level"]
TONE = ["week_tone", "tone_change"]
# A model must beat the plain "as yesterday" by this share of its squared error, or is not used.
MARGIN = 0.01
# Models are compared on this many days before the forecast.
COMPARED = 14


def daily_panel(ev: DataFrame, tested: int, history: int) -> DataFrame:
    """A row per country and day, days without events included, with what was known before the day.

    Countries are those with a conflict before the last ``tested`` days.  The days end with the one after the last event.
    """
    days = ev.select(day_of("sqldate").alias("day"), F.col(COUNTRY).alias("country"), "goldsteinscale", "avgtone").where("day is not null")
    last = days.agg(F.max("day").alias("last"))
    finite = F.abs("avgtone") < float("inf")
    cells = (days.where("country is not null").groupBy("country", "day")
             .agg(F.count_if(is_conflict()).alias("n"), F.sum(F.when(finite, F.col("avgtone"))).alias("tones"),
                  F.count_if(finite).alias("toned")))
    # One row with the last day joins every cell and country.
    start = F.date_sub("last", tested - 1)
    grid = (cells.where("n > 0").groupBy("country").agg(F.min("day").alias("first")).join(F.broadcast(last))
            .where(F.col("first") < start)
            .select("country", F.explode(F.sequence(F.date_sub("last", tested - 1 + history), F.date_add("last", 1))).alias("day"), "last"))
    full = grid.join(cells, ["country", "day"], "left").fillna(0, ["n", "toned"]).fillna(0.0, ["tones"])
    by_day = Window.partitionBy("country").orderBy("day")

    def before(n: int) -> Window:
        return by_day.rowsBetween(-n, -1)

    def tone(n: int) -> Column:
        return F.coalesce(F.try_divide(F.sum("tones").over(before(n)), F.sum("toned").over(before(n))), F.lit(0.0))

    return (full.withColumns({"previous_conflicts": F.lag("n").over(by_day), "week_mean": F.avg("n").over(before(7)),
                              "month_mean": F.avg("n").over(before(28)), "level": F.lit(1.0), "week": tone(7), "month": tone(28)})
            # A change of tone moves the conflicts of a country in proportion to their usual number.
            .withColumns({"week_tone": F.col("week") * F.col("month_mean"), "tone_change": (F.col("week") - F.col("month")) * F.col("month_mean")})
            .where(F.col("day") >= F.date_sub("last", tested - 1 + history - 28))
            .select("country", "day", F.when(F.col("day") <= F.col("last"), F.col("n")).alias("conflicts"), *RECENT, *TONE,
                    (F.col("day") >= start).alias("asked")))


def fit(products: np.ndarray, used: int) -> np.ndarray:
    """Least-squares weights of the first ``used`` columns, from the sums of products of all columns with the conflicts last."""
    weights = np.zeros(len(products) - 1)
    weights[:used] = np.linalg.pinv(products[:used, :used], rcond=1e-10, hermitian=True) @ products[:used, -1]
    return weights


def squared_error(products: np.ndarray, weights: np.ndarray) -> float:
    left = np.append(weights, -1.0)
    return float(left @ products @ left)


def choose(products: np.ndarray, latest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights with and without tone, fitted to all past days (``products``) and compared on the ``latest`` of them.

    More columns are only used where they lower the error by a real share: a series that repeats itself is
    foreseen by its last value, and tone counts only if it has helped so far.
    """
    plain = np.eye(len(products) - 1)[0]
    recent = fit(products, len(RECENT))
    if squared_error(latest, recent) < (1 - MARGIN) * squared_error(latest, plain):
        plain = recent
    toned = fit(products, len(RECENT) + len(TONE))
    return (toned if squared_error(latest, toned) < (1 - MARGIN) * squared_error(latest, plain) else plain), plain


def conflict_forecast(ev: DataFrame, tested: int = 7, history: int = 84) -> DataFrame:
    """``day, country, conflicts, previous_conflicts, forecast, forecast_without_tone`` for the last ``tested`` days and the next.

    One linear model serves all countries and is fitted anew for each day to the days before it, ``history`` at most, so no
    forecast sees its own day or a later one.  Spark adds up the products of the columns per day; only these sums, one row for
    each day of the history, reach the driver, which solves for a few weights.
    """
    panel = daily_panel(ev, tested, history)
    columns = [*RECENT, *TONE, "conflicts"]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = (panel.where("conflicts is not null").groupBy("day")
            .agg(*(F.sum(F.col(columns[i]).cast("double") * F.col(columns[j])).alias(f"p{i}_{j}") for i, j in pairs)))
    by_day = {row["day"]: row for row in sums.collect()}
    asked = [row["day"] for row in panel.where("asked").select("day").distinct().collect()]
    matrices = {}
    for day, row in by_day.items():
        upper = np.zeros((len(columns),) * 2)
        for i, j in pairs:
            upper[i, j] = row[f"p{i}_{j}"]
        matrices[day] = np.triu(upper) + np.triu(upper, 1).T
    weights = []
    for day in asked:
        past = sorted(d for d in matrices if d < day)
        chosen = choose(sum(matrices[d] for d in past), sum(matrices[d] for d in past[-COMPARED:]))
        weights.append((day, *(w.tolist() for w in chosen)))
    models = ev.sparkSession.createDataFrame(weights, "day date, toned array<double>, plain array<double>")

    def predicted(model: str) -> Column:
        return F.greatest(F.lit(0.0), sum((F.get(model, k) * F.col(name) for k, name in enumerate(columns[:-1])), F.lit(0.0)))

    return (panel.where("asked").join(F.broadcast(models), "day")
            .select("day", "country", "conflicts", "previous_conflicts", predicted("toned").alias("forecast"),
                    predicted("plain").alias("forecast_without_tone")))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: mean squared error of both forecasts and of taking the previous day's number, over the days that have passed."""
    def error(name: str) -> Column:
        return F.avg(F.pow(F.col(name) - F.col("conflicts"), F.lit(2.0))).alias(f"{name}_error")

    return forecasts.where("conflicts is not null").agg(
        error("forecast"), error("forecast_without_tone"), error("previous_conflicts"), F.count("*").alias("days"))
