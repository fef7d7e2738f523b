"""Per-station regression with seasonal ARIMA errors, fitted inside grouped tasks.

Each station's series is one group of a ``groupBy('station').applyInPandas``
job.  On the dense panel every station has one row per hour, so a group holds
at most one row per hour of the covered span, whatever the trip volume.

The fit is conditional least squares in two linear steps (Hannan and Rissanen,
1982): difference the target and regressors by ``(1 - B)^d (1 - B^s)^D``,
regress the differenced target on the differenced regressors with
minimum-norm least squares, then fit the ARMA error terms at the lags of the
expanded seasonal polynomials, using innovations estimated by a long
autoregression.  Forecasts run the ARMA recursion with future innovations set
to 0 and undo the differencing, so differenced models are scored on levels.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def poly_lags(order: int, seasonal_order: int, period: int) -> list[int]:
    """Lags present in ``(1 + B + ... + B^order)(1 + B^s + ... )`` beyond lag 0."""
    lags = set()
    for i in range(order + 1):
        for j in range(seasonal_order + 1):
            if i or j:
                lags.add(i + j * period)
    return sorted(lags)


def difference(x: np.ndarray, d: int, sd: int, period: int) -> np.ndarray:
    out = np.asarray(x, dtype=float)
    for _ in range(d):
        out = out[1:] - out[:-1]
    for _ in range(sd):
        out = out[period:] - out[:-period]
    return out


def _lagged(x: np.ndarray, lags, start: int) -> np.ndarray:
    n = len(x)
    return np.column_stack([x[start - lag:n - lag] for lag in lags]) if lags else np.empty((n - start, 0))


def stabilise(coef: np.ndarray, lags, limit: float = 0.99) -> np.ndarray:
    """Shrink AR coefficients so every root of ``1 - sum(a_l z^l)`` lies outside the unit circle.

    The companion matrix's eigenvalues are the inverse roots; when the largest
    reaches 1, each ``a_l`` is scaled by ``c^l`` with ``c = limit / radius``,
    which scales every eigenvalue by ``c``.
    """
    if len(coef) == 0:
        return coef
    order = max(lags)
    poly = np.zeros(order)
    for c, lag in zip(coef, lags):
        poly[lag - 1] = c
    companion = np.zeros((order, order))
    companion[0, :] = poly
    if order > 1:
        companion[1:, :-1] = np.eye(order - 1)
    radius = float(np.max(np.abs(np.linalg.eigvals(companion))))
    if radius < limit:
        return coef
    c = limit / radius
    return np.array([a * c ** lag for a, lag in zip(coef, lags)])


def fit(y: np.ndarray, X: np.ndarray, order, seasonal=(0, 0, 0, 0)) -> dict:
    """Coefficients of ``y = X b + u`` with SARIMA errors; raises when the series is too short."""
    p, d, q = order
    P, D, Q, s = seasonal
    w, Xd = difference(y, d, D, s), np.column_stack(
        [difference(X[:, k], d, D, s) for k in range(X.shape[1])]) if X.shape[1] else np.empty((0, 0))
    if Xd.shape[0] == 0:
        Xd = np.empty((len(w), 0))
    ar, ma = poly_lags(p, P, s) if (p or P) else [], poly_lags(q, Q, s) if (q or Q) else []
    beta = np.linalg.lstsq(Xd, w, rcond=None)[0] if Xd.shape[1] else np.empty(0)
    u = w - Xd @ beta if Xd.shape[1] else w.copy()
    need = max(ar + ma + [0])
    if len(u) < 3 * need + 10:
        raise ValueError("series too short for the order")
    eps = np.zeros_like(u)
    if ma:
        m = max(need + 1, 2 * need)
        if 3 * m > len(u):
            raise ValueError("series too short for the order")
        A = _lagged(u, list(range(1, m + 1)), m)
        phi = np.linalg.lstsq(A, u[m:], rcond=None)[0]
        eps[m:] = u[m:] - A @ phi
    start = need + (max(need, 0) if ma else 0)
    Z = np.column_stack([_lagged(u, ar, start), _lagged(eps, ma, start)])
    coef = np.linalg.lstsq(Z, u[start:], rcond=None)[0] if Z.shape[1] else np.empty(0)
    resid = np.zeros_like(u)
    resid[start:] = u[start:] - (Z @ coef if Z.shape[1] else 0.0)
    return {"order": tuple(order), "seasonal": tuple(seasonal), "beta": beta, "ar_lags": ar, "ma_lags": ma,
            "ar": stabilise(coef[:len(ar)], ar), "ma": coef[len(ar):], "u": u, "eps": resid}


def forecast(model: dict, y_train: np.ndarray, X_train: np.ndarray, X_future: np.ndarray) -> np.ndarray:
    """Multi-step forecast of the target levels over the rows of ``X_future``."""
    p, d, q = model["order"]
    P, D, Q, s = model["seasonal"]
    h = len(X_future)
    X_all = np.vstack([X_train, X_future]) if X_train.shape[1] else np.empty((len(y_train) + h, 0))
    Xd = (np.column_stack([difference(X_all[:, k], d, D, s) for k in range(X_all.shape[1])])
          if X_all.shape[1] else np.empty((len(X_all) - d - D * s, 0)))
    xb = Xd[-h:] @ model["beta"] if Xd.shape[1] else np.zeros(h)
    u = np.concatenate([model["u"], np.zeros(h)])
    eps = np.concatenate([model["eps"], np.zeros(h)])
    n0 = len(model["u"])
    for t in range(n0, n0 + h):
        val = sum(c * u[t - lag] for c, lag in zip(model["ar"], model["ar_lags"]) if t - lag >= 0)
        val += sum(c * eps[t - lag] for c, lag in zip(model["ma"], model["ma_lags"]) if t - lag >= 0)
        u[t] = val
    w_future = xb + u[n0:]
    return integrate(np.asarray(y_train, dtype=float), w_future, d, D, s)


def integrate(y_train: np.ndarray, w_future: np.ndarray, d: int, sd: int, period: int) -> np.ndarray:
    """Undo ``(1 - B)^d (1 - B^s)^D`` over the forecast steps, given the training levels."""
    # Levels of each intermediate series: level k is y differenced k times.
    stages = [y_train]
    for _ in range(d):
        stages.append(stages[-1][1:] - stages[-1][:-1])
    for _ in range(sd):
        stages.append(stages[-1][period:] - stages[-1][:-period])
    steps = ["d"] * d + ["s"] * sd
    cur = w_future
    for level, kind in zip(reversed(range(len(steps))), reversed(steps)):
        hist = list(stages[level])
        lag = 1 if kind == "d" else period
        out = []
        for v in cur:
            val = v + hist[-lag]
            hist.append(val)
            out.append(val)
        cur = np.array(out)
    return cur


def order_text(order) -> str:
    return "(" + ", ".join(str(int(v)) for v in order) + ")"


def station_forecast(pdf: pd.DataFrame, exog, order, seasonal, min_train: int,
                     train_splits=("train",), test_split: str = "test") -> pd.DataFrame:
    """Fit one station's train rows and forecast its test rows, with a status.

    Returns one row per test row: station, datetime_hour, y_true, y_pred,
    status, train_rows, seconds, and the coefficients on the first row.
    """
    import time

    pdf = pdf.sort_values("datetime_hour")
    train = pdf[pdf["split"].isin(train_splits)]
    test = pdf[pdf["split"] == test_split]
    out = pd.DataFrame({"station": test["station"].values, "datetime_hour": test["datetime_hour"].values,
                        "y_true": test["net_demand"].astype(float).values})
    out["y_pred"] = np.nan
    out["train_rows"] = len(train)
    out["seconds"] = 0.0
    out["coef"] = None
    if len(train) < min_train or len(test) == 0:
        out["status"] = "skipped"
        return out
    t0 = time.perf_counter()
    try:
        X_tr = train[list(exog)].to_numpy(dtype=float)
        X_te = test[list(exog)].to_numpy(dtype=float)
        y_tr = train["net_demand"].to_numpy(dtype=float)
        model = fit(y_tr, X_tr, order, seasonal)
        pred = forecast(model, y_tr, X_tr, X_te)
        if not np.all(np.isfinite(pred)):
            raise ValueError("non-finite forecast")
        out["y_pred"] = pred
        out["status"] = "ok"
        coef = np.concatenate([model["beta"], model["ar"], model["ma"]]).tolist()
        out["coef"] = [coef] + [None] * (len(out) - 1)
    except Exception:
        out["y_pred"] = np.nan
        out["status"] = "failed"
    out["seconds"] = time.perf_counter() - t0
    return out


FORECAST_SCHEMA = ("station string, datetime_hour timestamp_ntz, y_true double, y_pred double, "
                   "train_rows long, seconds double, coef array<double>, status string")


def search_station(pdf: pd.DataFrame, exog, grid, min_train: int) -> pd.DataFrame:
    """Score every order of ``grid`` on one station: fit on train rows, forecast val rows.

    One row per trial: trial, status, val_mae, val_rmse, seconds.
    """
    rows = []
    for trial, (order, seasonal) in enumerate(grid, start=1):
        res = station_forecast(pdf, exog, order, seasonal, min_train, ("train",), "val")
        ok = (res["status"] == "ok").all() and len(res) > 0
        e = (res["y_true"] - res["y_pred"]).to_numpy() if ok else np.array([np.nan])
        rows.append((trial, "ok" if ok else (res["status"].iloc[0] if len(res) else "skipped"),
                     float(np.mean(np.abs(e))) if ok else np.nan,
                     float(np.sqrt(np.mean(e * e))) if ok else np.nan,
                     float(res["seconds"].iloc[0]) if len(res) else 0.0))
    out = pd.DataFrame(rows, columns=["trial", "status", "val_mae", "val_rmse", "seconds"])
    out.insert(0, "station", pdf["station"].iloc[0])
    return out


SEARCH_SCHEMA = "station string, trial int, status string, val_mae double, val_rmse double, seconds double"
