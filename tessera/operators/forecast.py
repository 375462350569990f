"""Per-series forecasting models fitted in parallel with ``applyInPandas``.

Series are first regularised by Spark (summed per period, gaps filled), so each
group handed to Python is one series' calendar - bounded by its time span, not
by the number of raw rows.  Many series fit at once, one group per task slot.

Models (numpy only):

* Holt-Winters: level, trend and an additive or multiplicative season.  Factors that
  the caller leaves open come from a vectorised grid search refined by coordinate steps;
  an open seasonal form is chosen by AICc.
* Seasonal ARIMA (p, d, q)(P, D, Q)s: the seasonal polynomials multiply the ordinary
  ones; coefficients minimise the conditional sum of squares.  Forecasts carry 95%
  intervals from the psi-weights of the integrated model.
* Automatic ARIMA: differencing order by the smallest standard deviation, then a
  stepwise search over (p, q) <= 5 by AICc on quick regressions, and seasonal orders on request.

Models are always compared on the same observations, so the choice doesn't depend on the
unit of measurement.  Criteria use the conditional Gaussian likelihood: n ln(sse / n) + penalty.
"""

from __future__ import annotations

import itertools
import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tessera.functions.dates import add_periods

# Ship this module's code with the tasks, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEASON = {"second": 60, "minute": 60, "hour": 24, "day": 7, "week": 52, "month": 12, "quarter": 4}
Z95 = 1.959963984540054


def _criteria(sse: float, n: int, k: int) -> tuple[float, float, float, float]:
    """AIC, BIC, AICc and HQIC of a Gaussian fit with k parameters."""
    n = max(n, 1)
    ll = n * math.log(max(sse, 1e-300) / n)
    aic = ll + 2 * k
    bic = ll + k * math.log(n)
    aicc = aic + (2 * k * (k + 1) / (n - k - 1) if n - k - 1 > 0 else math.inf)
    hqic = ll + 2 * k * math.log(max(math.log(n), 1e-12))
    return aic, bic, aicc, hqic


# ---- Holt-Winters ---------------------------------------------------------------

def _smooth(y: np.ndarray, m: int, season: str | None, trend: bool, factors: np.ndarray, since: int = 0, horizon: int = 0):
    """Smooth ``y`` once per row (alpha, beta, gamma) of ``factors``; squared error from period ``since`` on, and forecasts.

    The first season (the first value, if there is none) only starts level, trend and season.
    """
    n, (a, b, g) = len(y), factors.T
    m = m if season else 1
    level0 = y[:m].mean()
    trend0 = (y[m:2 * m].mean() - level0) / m if trend and n > m else 0.0
    season0 = y[:m] / level0 if season == "mul" else y[:m] - level0
    # Every value moves the level expected next, the slope and its season by a share of its error, which takes few steps in numpy.
    line, seas, sse = np.array([np.full(len(a), level0 + trend0), np.full(len(a), trend0)]), np.tile(season0[:, None], len(a)), np.zeros(len(a))
    ahead, slope = line
    shares = np.array([a + a * b, a * b] if trend else [a, 0 * a])
    for t, value in enumerate(y[m:].tolist(), start=m):
        s = seas[t % m]
        if season == "mul":
            error = value - ahead * s
            of_level, of_season = error / s, error / ahead
        else:
            error = of_level = of_season = value - ahead - s if season else value - ahead
        if t >= since:
            sse += error * error
        if season:
            s += g * of_season
        ahead += slope
        line += shares * of_level
    h = np.arange(1, horizon + 1)
    line, s = ahead[:, None] + (h - 1) * slope[:, None], seas[(n + h - 1) % m].T
    return sse, line * s if season == "mul" else line + s


def _best_factors(y: np.ndarray, m: int, season: str | None, trend: bool, given: tuple, since: int) -> tuple[np.ndarray, float]:
    """Smoothing factors with the least squared error; those given stay."""
    is_open = [f is None and used for f, used in zip(given, (True, trend, season is not None), strict=True)]
    grid = np.linspace(0.05, 0.95, 10)
    tried = np.array(list(itertools.product(*(grid if o else [f or 0.0] for o, f in zip(is_open, given, strict=True)))))
    sse = _smooth(y, m, season, trend, tried, since)[0]
    best, step = tried[np.nanargmin(sse)], 0.05
    for _ in range(4):
        for j in np.flatnonzero(is_open):
            tried = np.tile(best, (9, 1))
            tried[:, j] = np.clip(best[j] + step * np.linspace(-1, 1, 9), 0.001, 0.999)
            sse = _smooth(y, m, season, trend, tried, since)[0]
            best = tried[np.nanargmin(sse)]
        step /= 4
    return best, float(np.nanmin(sse))


def _holt_winters_group(horizon: int, season: str, trend: bool, period: dict[str, int], short_period: int | None, factors: tuple):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket")
        y, grain = pdf["y"].to_numpy(dtype=float), pdf["grain"].iloc[0]
        m = period.get(grain, 1)
        if len(y) < 2 * m and short_period:
            m = short_period
        seasonal = m > 1 and len(y) >= 2 * m
        if season == "auto":
            forms = [None] + ["add"] * seasonal + ["mul"] * (seasonal and bool((y > 0).all()))
        elif season == "none":
            forms = [None]
        else:
            forms = [season] if seasonal else []
        fits = []
        since = m if seasonal and forms != [None] else 1
        for form in forms:
            best, sse = _best_factors(y, m, form, trend, factors, since)
            k = 2 + 2 * trend + (1 + m if form else 0)
            fits.append((form, best, sse, *_criteria(sse, len(y) - since, k)))
        if not fits:
            return pd.DataFrame(columns=HW_COLUMNS)
        form, best, sse, aic, bic, aicc, _ = min(fits, key=lambda f: f[5])
        return pd.DataFrame({
            "series_name": pdf["series_name"].iloc[0], "grain": grain, "last": pdf["bucket"].iloc[-1], "step": np.arange(1, horizon + 1, dtype=np.int32),
            "forecast": _smooth(y, m, form, trend, best[None, :], horizon=horizon)[1][0],
            "model": {"add": "additive", "mul": "multiplicative", None: "trend" if trend else "level"}[form],
            "alpha": best[0], "beta": best[1] if trend else np.nan, "gamma": best[2] if form else np.nan, "sse": sse, "aic": aic, "bic": bic, "aicc": aicc,
        })
    return fn


HW_SCHEMA = ("series_name string, grain string, last timestamp_ntz, step int, forecast double, model string, alpha double, beta double, gamma double, "
             "sse double, aic double, bic double, aicc double")
HW_COLUMNS = [c.split()[0] for c in HW_SCHEMA.split(", ")]


# ---- ARIMA -------------------------------------------------------------------------

def _difference(y: np.ndarray, d: int, D: int, s: int) -> np.ndarray:
    w = y.astype(float)
    for _ in range(D):
        w = w[s:] - w[:-s]
    for _ in range(d):
        w = w[1:] - w[:-1]
    return w


def _spaced(coefs: np.ndarray, step: int) -> np.ndarray:
    """The polynomial 1 + c1 B^step + c2 B^(2 step) + ..."""
    out = np.zeros(len(coefs) * step + 1)
    out[0], out[step::step] = 1.0, coefs
    return out


def _unfilter(x: np.ndarray, coefs: np.ndarray, step: int) -> np.ndarray:
    """e with e[t] + c1 e[t - step] + c2 e[t - 2 step] + ... = x[t]; values before the start are 0."""
    if not len(coefs):
        return x
    if step == 1 and len(coefs) == 1:
        c = float(coefs[0])
        return np.array(list(itertools.accumulate(x.tolist(), lambda before, value: value - c * before)))
    if step == 1 and len(coefs) <= 5:
        # Written out, as this loop is most of the work of fitting.
        c1, c2, c3, c4, c5 = [*coefs.tolist(), 0.0, 0.0, 0.0][:5]
        e1 = e2 = e3 = e4 = e5 = 0.0
        out = []
        for value in x.tolist():
            e1, e2, e3, e4, e5 = value - c1 * e1 - c2 * e2 - c3 * e3 - c4 * e4 - c5 * e5, e1, e2, e3, e4
            out.append(e1)
        return np.array(out)
    if step == 1:
        out, lags = x.tolist(), list(enumerate(coefs.tolist(), start=1))
        for t in range(1, len(out)):
            for j, c in lags[:t]:
                out[t] -= c * out[t - j]
        return np.array(out)
    rows = np.append(x, np.zeros(-len(x) % step)).reshape(-1, step)
    for t in range(1, len(rows)):
        for j in range(1, min(t, len(coefs)) + 1):
            rows[t] -= coefs[j - 1] * rows[t - j]
    return rows.ravel()[:len(x)]


class _Arma:
    """Multiplicative seasonal ARMA, fitted by damped Gauss-Newton steps on the conditional sum of squares."""

    def __init__(self, w: np.ndarray, p: int, q: int, P: int, Q: int, s: int, const: bool, since: int | None = None):
        self.s, self.ends, self.const = s, np.cumsum([p, P, q]), const
        self.first = p + s * P if since is None else since
        scale = float(np.std(w)) or 1.0
        x, v = w / scale, np.zeros(p + P + q + Q + const)
        if const:
            v[-1] = x.mean()
        with np.errstate(all="ignore"):
            e = self._residuals(x, v)
            damp = 0.01
            for _ in range(25 if len(v) else 0):
                slopes = np.column_stack([(self._residuals(x, v + 1e-6 * unit) - e) / 1e-6 for unit in np.eye(len(v))])[self.first:]
                square = slopes.T @ slopes
                move = np.linalg.lstsq(square + damp * np.diag(np.diag(square) + 1e-12), -slopes.T @ e[self.first:], rcond=None)[0]
                tried = self._residuals(x, v + move)
                gain = 1 - np.sum(tried[self.first:] ** 2) / max(np.sum(e[self.first:] ** 2), 1e-300)
                if gain > 0:
                    v, e, damp = v + move, tried, damp / 5
                else:
                    damp *= 5
                if 0 <= gain < 1e-7 or damp > 1e8:
                    break
        phi, seasonal_phi, theta, seasonal_theta = self._parts(v)
        self.coefficients = {"ar": phi, "seasonal_ar": seasonal_phi, "ma": theta, "seasonal_ma": seasonal_theta}
        self.ar = np.convolve(_spaced(-phi, 1), _spaced(-seasonal_phi, s))
        self.ma = np.convolve(_spaced(theta, 1), _spaced(seasonal_theta, s))
        self.c = float(v[-1] * scale * self.ar.sum()) if const else 0.0
        self.e = e * scale
        self.sse, self.n = float(np.sum(self.e[self.first:] ** 2)), len(w) - self.first
        self.criteria = _criteria(self.sse, self.n, len(v) + 1)

    def _parts(self, v: np.ndarray) -> list[np.ndarray]:
        return np.split(v[:-1] if self.const else v, self.ends)

    def _residuals(self, x: np.ndarray, v: np.ndarray) -> np.ndarray:
        phi, seasonal_phi, theta, seasonal_theta = self._parts(v)
        ar = np.convolve(_spaced(-phi, 1), _spaced(-seasonal_phi, self.s))
        e = np.convolve(x - v[-1] if self.const else x, ar)[:len(x)]
        e[:len(ar) - 1] = 0.0
        return _unfilter(_unfilter(e, seasonal_theta, self.s), theta, 1)


def _arima_forecast(y: np.ndarray, d: int, D: int, s: int, fit: _Arma, horizon: int):
    """Forecasts and 95% bounds from an ARMA fit on the differenced series."""
    ar, ma = fit.ar, fit.ma
    for lag in [1] * d + [s] * D:
        ar = np.convolve(ar, _spaced(np.array([-1.0]), lag))
    past = np.concatenate([np.zeros(len(ar)), y, np.zeros(horizon)])
    shocks = np.concatenate([np.zeros(len(ma) + len(y) - len(fit.e)), fit.e, np.zeros(horizon)])
    psi = np.zeros(horizon)
    for h in range(horizon):
        t, u = len(past) - horizon + h, len(shocks) - horizon + h
        past[t] = fit.c - ar[1:] @ past[t - len(ar) + 1:t][::-1] + ma[1:] @ shocks[u - len(ma) + 1:u][::-1]
        known = min(h, len(ar) - 1)
        psi[h] = (ma[h] if h < len(ma) else 0.0) - ar[1:known + 1] @ psi[h - known:h][::-1]
    f, se = past[-horizon:], np.sqrt(fit.sse / max(fit.n, 1) * np.cumsum(psi ** 2))
    return f, f - Z95 * se, f + Z95 * se


def _arima(y: np.ndarray, order: tuple[int, int, int], seasonal: tuple[int, int, int], s: int) -> tuple[_Arma, tuple, tuple]:
    """A fit and the orders used; a series too short for the orders asked for gets simpler ones."""
    p, d, q = order
    P, D, Q = seasonal
    if s < 2 or len(y) < s * (D + max(P, Q, 1)) + p + q + d + 4:
        P = D = Q = 0
    if len(y) < 2 * (p + q) + d + 4:
        p = q = 0
        d = min(d, len(y) - 1)
    return _Arma(_difference(y, d, D, s), p, q, P, Q, s, const=d + D == 0), (p, d, q), (P, D, Q)


def _forecast_frame(pdf: pd.DataFrame, y: np.ndarray, fitted: tuple[_Arma, tuple, tuple], s: int, horizon: int, **more) -> pd.DataFrame:
    fit, (p, d, q), (P, D, Q) = fitted
    f, lower, upper = _arima_forecast(y, d, D, s, fit, horizon)
    aic, bic, _, hqic = fit.criteria
    return pd.DataFrame({
        "series_name": pdf["series_name"].iloc[0], "grain": pdf["grain"].iloc[0], "last": pdf["bucket"].iloc[-1], "step": np.arange(1, horizon + 1, dtype=np.int32),
        "forecast": f, "lower": lower, "upper": upper, "order": f"({p},{d},{q})({P},{D},{Q}){s if P + D + Q else 0}", "aic": aic, "bic": bic, "hqic": hqic, **more,
    })


def _sarima_group(order: tuple[int, int, int], seasonal: tuple[int, int, int], period: dict[str, int], horizon: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket")
        y, s = pdf["y"].to_numpy(dtype=float), period.get(pdf["grain"].iloc[0], 1)
        return _forecast_frame(pdf, y, _arima(y, order, seasonal, s), s, horizon)
    return fn


def _steadiest(y: np.ndarray, lag: int, most: int) -> int:
    """How often to difference at ``lag`` until the standard deviation falls no further."""
    best, sd, w = 0, float(np.std(y)), y
    for d in range(1, most + 1):
        w = w[lag:] - w[:-lag]
        if len(w) < 4 or float(np.std(w)) >= 0.98 * sd:
            break
        best, sd = d, float(np.std(w))
    return best


def _quick_aicc(w: np.ndarray, p: int, q: int, shocks: np.ndarray, first: int, const: bool) -> float:
    """AICc of w regressed on its own lags and on lagged shocks, over the periods from ``first`` on."""
    n = len(w)
    columns = [w[first - i:n - i] for i in range(1, p + 1)] + [shocks[first - j:n - j] for j in range(1, q + 1)] + [np.ones(n - first)] * const
    left = w[first:]
    if columns:
        x = np.column_stack(columns)
        left = left - x @ np.linalg.lstsq(x, left, rcond=None)[0]
    return _criteria(float(left @ left), n - first, p + q + const + 1)[2]


def choose_order(y: np.ndarray, s: int = 1, most: int = 5) -> tuple[tuple[int, int, int], tuple[int, int, int], int]:
    """Orders (p, d, q) and (P, D, Q) by AICc, and the number of models tried; ``s`` above 1 searches seasonal ones too.

    A long autoregression estimates the shocks once; every candidate then explains the same periods.
    """
    D = _steadiest(y, s, 1) if s > 1 and len(y) >= 3 * s else 0
    d = _steadiest(_difference(y, 0, D, s), 1, 2)
    w, const = _difference(y, d, D, s), d + D == 0
    long = min(2 * most, len(w) // 4)
    most = min(most, long)
    first = long + most
    shocks = np.zeros(len(w))
    if long:
        x = np.column_stack([w[long - i:len(w) - i] for i in range(1, long + 1)] + [np.ones(len(w) - long)])
        shocks[long:] = w[long:] - x @ np.linalg.lstsq(x, w[long:], rcond=None)[0]
    seen: dict[tuple[int, int], float] = {}

    def score(pq: tuple[int, int]) -> float:
        if pq not in seen:
            seen[pq] = _quick_aicc(w, *pq, shocks, first, const)
        return seen[pq]

    best = min((pq for pq in [(0, 0), (1, 0), (0, 1), (2, 2)] if max(pq) <= most), key=score)
    while True:
        near = [(best[0] + i, best[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)]
        found = min((pq for pq in near if 0 <= min(pq) and max(pq) <= most), key=score)
        if score(found) >= score(best) - 1e-9:
            break
        best = found
    p, q = best
    seasonal, tried = (0, D, 0), len(seen)
    if s > 1 and len(w) >= 3 * s:
        fits = {(P, D, Q): _Arma(w, p, q, P, Q, s, const, since=p + s).criteria[2] for P in (0, 1) for Q in (0, 1)}
        seasonal, tried = min(fits, key=fits.get), tried + len(fits)
    return (p, d, q), seasonal, tried


def _auto_arima_group(horizon: int, seasonal: bool, period: dict[str, int]):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket")
        y, s = pdf["y"].to_numpy(dtype=float), period.get(pdf["grain"].iloc[0], 1) if seasonal else 1
        order, seasonal_order, tried = choose_order(y, s)
        return _forecast_frame(pdf, y, _arima(y, order, seasonal_order, s), s, horizon, models_tried=tried)
    return fn


# ---- trend and choice of method --------------------------------------------------------

def trend_regression(y: np.ndarray, lags: int, trend: bool) -> tuple[np.ndarray, float, int]:
    """Coefficients of y_t on 1, t and its ``lags`` last values (t from 1), the squared error and the number of values explained.

    Lags that repeat what 1 and t say have no coefficient of their own.
    """
    n = len(y)
    fixed = np.column_stack([np.ones(n - lags)] + [np.arange(lags + 1.0, n + 1)] * trend)
    past = [y[lags - i:n - i] for i in range(1, lags + 1)]
    scale = max(1.0, float(np.abs(y).max()))
    kept = [x for x in past if np.abs(x - fixed @ np.linalg.lstsq(fixed, x, rcond=None)[0]).max() > 1e-9 * scale]
    x, used = np.column_stack([fixed, *kept]), [any(x is k for k in kept) for x in past]
    found = np.linalg.lstsq(x, y[lags:], rcond=None)[0]
    coefficients = np.zeros(1 + trend + lags)
    coefficients[:1 + trend], coefficients[1 + trend:][used] = found[:1 + trend], found[1 + trend:]
    return coefficients, float(np.sum((y[lags:] - x @ found) ** 2)), n - lags


def _trend_group(order: tuple[int, int, int], seasonal: tuple[int, int, int], trend: bool, period: dict[str, int], horizon: int):
    """An autoregression with a trend term is one regression; other orders describe what a fitted line leaves over."""
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket")
        y, s = pdf["y"].to_numpy(dtype=float), period.get(pdf["grain"].iloc[0], 1)
        n, (p, d, q) = len(y), order
        if d or q or any(seasonal):
            t = np.arange(1.0, n + horizon + 1)
            line = np.polyval(np.polyfit(t[:n], y, 1), t) if trend else np.zeros(n + horizon)
            out = _forecast_frame(pdf, y - line[:n], _arima(y - line[:n], order, seasonal, s), s, horizon)
            for c in ("forecast", "lower", "upper"):
                out[c] += line[n:]
            return out.assign(coefficients=[[float(line[0] - (line[1] - line[0])), float(line[1] - line[0])]] * horizon)
        c, sse, used = trend_regression(y, p, trend)
        series, psi = list(y), [1.0]
        for h in range(1, horizon + 1):
            past = np.array(series[::-1][:p])
            series.append(float(c[0] + (c[1] * (n + h) if trend else 0.0) + c[1 + trend:] @ past))
            psi.append(float(c[1 + trend:][:h] @ np.array(psi[::-1][:p])))
        f, se = np.array(series[n:]), np.sqrt(sse / used * np.cumsum(np.square(psi[:horizon])))
        aic, bic, _, hqic = _criteria(sse, used, len(c) + 1)
        return pd.DataFrame({
            "series_name": pdf["series_name"].iloc[0], "grain": pdf["grain"].iloc[0], "last": pdf["bucket"].iloc[-1], "step": np.arange(1, horizon + 1, dtype=np.int32),
            "forecast": f, "lower": f - Z95 * se, "upper": f + Z95 * se, "order": f"({p},0,0)(0,0,0)0", "aic": aic, "bic": bic, "hqic": hqic, "coefficients": [c.tolist()] * horizon,
        })
    return fn


METHODS = ["last_value", "holt_winters", "sarima", "auto_arima"]


def _last_value_group(horizon: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        last = pdf.sort_values("bucket").iloc[-1]
        return pd.DataFrame({"series_name": last["series_name"], "grain": last["grain"], "last": last["bucket"], "step": np.arange(1, horizon + 1, dtype=np.int32), "forecast": float(last["y"])})
    return fn


def _by_method(horizon: int, seasonal: bool, period: dict[str, int]):
    """Forecasts by the method that a group's column ``method`` names."""
    fits = dict(zip(METHODS, [_last_value_group(horizon), _holt_winters_group(horizon, "auto", True, period, None, (None, None, None)),
                              _sarima_group((1, 1, 1), (0, 1, 1), period, horizon), _auto_arima_group(horizon, seasonal, period)], strict=True))

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        method = pdf["method"].iloc[0]
        return fits[method](pdf)[["series_name", "grain", "last", "step", "forecast"]].assign(method=method)
    return fn


def _held_out_error(held_out: int, seasonal: bool, period: dict[str, int]):
    forecast = _by_method(held_out, seasonal, period)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket")
        try:
            misses = forecast(pdf.iloc[:-held_out])["forecast"].to_numpy() - pdf["y"].to_numpy()[-held_out:]
            rmse = float(np.sqrt(np.mean(misses ** 2)))
        except (np.linalg.LinAlgError, ValueError):  # the method can't be fitted to this series
            rmse = math.nan
        first = pdf.iloc[0]
        return pd.DataFrame({"series_name": [first["series_name"]], "grain": [first["grain"]], "method": [first["method"]], "rmse": [rmse if math.isfinite(rmse) else None]})
    return fn


ARIMA_SCHEMA = ("series_name string, grain string, last timestamp_ntz, step int, forecast double, lower double, upper double, order string, "
                "aic double, bic double, hqic double")
AUTO_SCHEMA = ARIMA_SCHEMA + ", models_tried int"


def _spread(rows: DataFrame, *keys: str) -> GroupedData:
    """Groups dealt out to a few tasks a core: fitting takes long for few bytes, by which Spark would pack them into few tasks."""
    return rows.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism, *keys).groupBy(*keys)


def _per_series(regular: DataFrame, fn, schema: str) -> DataFrame:
    """Forecasts of every series with their dates."""
    out = _spread(regular.select("series_name", "grain", "bucket", "y"), "series_name", "grain").applyInPandas(fn, schema)
    return out.withColumn("bucket", add_periods(F.col("last"), F.col("grain"), F.col("step"))).drop("last")


def holt_winters(regular: DataFrame, horizon: int = 12, season: str = "auto", trend: bool = True, period: dict[str, int] | None = None,
                 short_period: int | None = None, factors: tuple[float | None, float | None, float | None] = (None, None, None)) -> DataFrame:
    """Holt-Winters forecasts per series.

    ``season``: add, mul, none, or auto (chosen by AICc).  ``period`` maps grains to periods per
    season; a series of under two seasons takes ``short_period`` instead.  With season add or mul,
    series too short for that as well are left out.  ``factors`` (level, trend, season) that are
    None are optimised.
    """
    if season not in ("add", "mul", "none", "auto"):
        raise ValueError(f"unknown season form: {season}")
    return _per_series(regular, _holt_winters_group(horizon, season, trend, period or SEASON, short_period, factors), HW_SCHEMA)


def sarima(regular: DataFrame, order=(1, 1, 1), seasonal=(0, 1, 1), horizon: int = 12, period: dict[str, int] | None = None) -> DataFrame:
    """Seasonal ARIMA forecasts of the given orders; short series get the simpler orders that ``order`` shows."""
    return _per_series(regular, _sarima_group(order, seasonal, period or SEASON, horizon), ARIMA_SCHEMA)


def auto_arima(regular: DataFrame, horizon: int = 12, seasonal: bool = False, period: dict[str, int] | None = None) -> DataFrame:
    """ARIMA forecasts with orders chosen per series; ``seasonal`` searches seasonal orders too."""
    return _per_series(regular, _auto_arima_group(horizon, seasonal, period or SEASON), AUTO_SCHEMA)


def trend_arima(regular: DataFrame, order=(1, 0, 0), seasonal=(0, 0, 0), trend: bool = True, horizon: int = 12, period: dict[str, int] | None = None) -> DataFrame:
    """ARIMA forecasts around a linear trend, with 95% intervals, criteria and coefficients (constant, slope, then lags)."""
    return _per_series(regular, _trend_group(order, seasonal, trend, period or SEASON, horizon), ARIMA_SCHEMA + ", coefficients array<double>")


def compare_methods(regular: DataFrame, held_out: int = 12, seasonal: bool = False, period: dict[str, int] | None = None) -> DataFrame:
    """(series_name, grain, method, rmse, chosen): how each method does on the last ``held_out`` periods, which it doesn't see.

    Each pair of series and method is fitted by itself.  A method that can't be fitted has no rmse; the
    smallest one is chosen, the method named first if several are equal.  Shorter series are left out.
    """
    long = regular.groupBy("series_name", "grain").agg(F.count("*").alias("n")).where(F.col("n") > held_out).select("series_name", "grain")
    tried = regular.select("series_name", "grain", "bucket", "y").join(long, ["series_name", "grain"]).withColumn("method", F.explode(F.array(*map(F.lit, METHODS))))
    errors = _spread(tried, "series_name", "grain", "method").applyInPandas(_held_out_error(held_out, seasonal, period or SEASON), "series_name string, grain string, method string, rmse double")
    place = F.array_position(F.array(*map(F.lit, METHODS)), F.col("method"))
    best = Window.partitionBy("series_name", "grain").orderBy(F.asc_nulls_last("rmse"), place)
    return errors.withColumn("chosen", F.row_number().over(best) == 1)


def forecast_chosen(regular: DataFrame, compared: DataFrame, horizon: int = 12, seasonal: bool = False, period: dict[str, int] | None = None) -> DataFrame:
    """Forecasts of each whole series by the method chosen for it."""
    rows = regular.select("series_name", "grain", "bucket", "y").join(compared.where("chosen").select("series_name", "grain", "method"), ["series_name", "grain"])
    out = _spread(rows, "series_name", "grain").applyInPandas(_by_method(horizon, seasonal, period or SEASON), "series_name string, grain string, last timestamp_ntz, step int, forecast double, method string")
    return out.withColumn("bucket", add_periods(F.col("last"), F.col("grain"), F.col("step"))).drop("last")
