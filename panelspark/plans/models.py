"""Simple per-location models over the cleaned series.

* ``case_forecast``: a linear trend fitted to each location's 7-day mean of
  new cases, where older days weigh less, carried 14 days ahead and floored
  at zero. The fit needs grouped sums only, which combine map-side.
* ``vax_uptake_curve``: a logistic curve of percent fully vaccinated,
  p(t) = K / (1 + exp(-r (t - t0))), fitted per location. K is searched on
  a grid; for each K the logit transform makes the fit linear. One location's
  series has at most one row per calendar day, so each fit runs as a small
  NumPy routine inside ``applyInPandas`` over that bounded group.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.plans.reports import CleanTables

FORECAST_DAYS = 14
HALF_LIFE_DAYS = 10


def case_forecast(cases: DataFrame, horizon: int = FORECAST_DAYS, half_life: int = HALF_LIFE_DAYS) -> DataFrame:
    """Next ``horizon`` days of new cases per location from the trend of its whole history.

    The trend is a weighted least-squares line; a report day's weight halves with every
    ``half_life`` days of age. Columns: state_code, last_report_date, forecast_date,
    horizon_day, forecast_new_cases, trend_per_day, points.
    """
    latest = F.max("report_date").over(Window.partitionBy("state_code"))
    history = (
        cases.where(F.col("new_cases_7d_avg").isNotNull())
        .withColumn("_last", latest)
        .withColumn("_t", F.datediff("report_date", "_last").cast("double"))
        .withColumn("_w", F.pow(F.lit(2.0), F.col("_t") / half_life))
    )
    w, t, y = F.col("_w"), F.col("_t"), F.col("new_cases_7d_avg")
    sums = history.groupBy("state_code").agg(
        F.max("_last").alias("last_report_date"),
        F.count(F.lit(1)).alias("points"),
        F.sum(w).alias("_sw"),
        F.sum(w * t).alias("_swt"),
        F.sum(w * y).alias("_swy"),
        F.sum(w * t * t).alias("_swtt"),
        F.sum(w * t * y).alias("_swty"),
    )
    # one point (or no spread in time) gives a flat forecast at the mean
    spread = F.col("_sw") * F.col("_swtt") - F.col("_swt") * F.col("_swt")
    fitted = (F.col("_sw") * F.col("_swty") - F.col("_swt") * F.col("_swy")) / spread
    fit = sums.withColumn("_slope", F.when((F.col("points") > 1) & (spread > 0), fitted).otherwise(0.0))
    slope = F.col("_slope")
    level = (F.col("_swy") - slope * F.col("_swt")) / F.col("_sw")
    days = fit.withColumn("horizon_day", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    value = level + slope * F.col("horizon_day").cast("double")
    return days.select(
        "state_code",
        "last_report_date",
        F.date_add("last_report_date", F.col("horizon_day")).alias("forecast_date"),
        "horizon_day",
        F.when(value < 0, F.lit(0.0)).otherwise(value).alias("forecast_new_cases"),
        slope.alias("trend_per_day"),
        "points",
    )


UPTAKE_SCHEMA = (
    "state_code string, points long, plateau_pct double, growth_per_day double, "
    "midpoint_date date, rmse double"
)
_EPOCH = pd.Timestamp("1970-01-01")
_EPOCH_DATE = dt.date(1970, 1, 1)
_MAX_MIDPOINT_DAYS = 100 * 366


def fit_logistic(t: np.ndarray, p: np.ndarray, grid: int = 60, steps: int = 50) -> tuple[float, float, float, float] | None:
    """Best (K, r, t0, rmse) of p ≈ K / (1 + exp(-r (t - t0))).

    A start comes from a grid over the plateau K: for a given K the logit
    ln(p / (K - p)) is linear in t, so r and t0 follow by least squares.
    Damped Gauss-Newton steps on the squared error in p then refine all three.
    Returns None when the series cannot support a fit.
    """
    keep = np.isfinite(p) & (p > 0)
    t, p = t[keep], p[keep]
    if len(p) < 3 or np.ptp(t) == 0:
        return None
    top = float(p.max())
    centre = float(t.mean())
    tc = t - centre

    def error(k: float, r: float, m: float) -> float:
        return float(np.mean((k / (1.0 + np.exp(-r * (tc - m))) - p) ** 2))

    best = None
    for k in np.linspace(top * 1.001, max(100.0, top * 1.001), grid):
        z = np.log(p / (k - p))
        slope, intercept = np.polyfit(tc, z, 1)
        if slope <= 0:
            continue
        cand = (float(k), float(slope), float(-intercept / slope))
        if best is None or error(*cand) < error(*best):
            best = cand
    if best is None:
        return None
    params = np.array(best)
    damping = 1e-3
    current = error(*params)
    for _ in range(steps):
        k, r, m = params
        e = np.exp(-r * (tc - m))
        f = k / (1.0 + e)
        d = 1.0 / (1.0 + e)
        jac = np.column_stack([d, k * d * d * e * (tc - m), -k * d * d * e * r])
        resid = p - f
        a = jac.T @ jac
        step = np.linalg.lstsq(a + damping * np.diag(np.diag(a) + 1e-12), jac.T @ resid, rcond=None)[0]
        trial = params + step
        trial_error = error(*trial) if trial[0] > 0 and trial[1] > 0 else np.inf
        if trial_error < current:
            params, current, damping = trial, trial_error, damping / 3
        else:
            damping *= 4
    k, r, m = (float(v) for v in params)
    return k, r, m + centre, float(np.sqrt(current))


def _fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
    code = pdf["state_code"].iloc[0]
    days = (pd.to_datetime(pdf["report_date"]) - _EPOCH).dt.days.to_numpy(dtype=float)
    pct = pdf["pct_fully_vaccinated"].to_numpy(dtype=float)
    fit = fit_logistic(days, pct)
    if fit is None:
        return pd.DataFrame(
            [{"state_code": code, "points": len(pdf), "plateau_pct": None, "growth_per_day": None,
              "midpoint_date": None, "rmse": None}]
        )
    k, r, t0, rmse = fit
    # a nearly flat series puts the midpoint centuries away: report none
    midpoint = _EPOCH_DATE + dt.timedelta(days=round(t0)) if abs(t0) < _MAX_MIDPOINT_DAYS else None
    return pd.DataFrame(
        [{"state_code": code, "points": len(pdf), "plateau_pct": k, "growth_per_day": r,
          "midpoint_date": midpoint, "rmse": rmse}]
    )


def vax_uptake_curve(vax_state: DataFrame) -> DataFrame:
    """Plateau, growth rate and midpoint date of each location's uptake curve."""
    points = vax_state.where(F.col("pct_fully_vaccinated").isNotNull()).select(
        "state_code", "report_date", "pct_fully_vaccinated"
    )
    return points.groupBy("state_code").applyInPandas(_fit_group, schema=UPTAKE_SCHEMA)


def case_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_forecast(CleanTables(spark, data_dir).cases)


def vax_uptake_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vax_uptake_curve(CleanTables(spark, data_dir).vax_state)
