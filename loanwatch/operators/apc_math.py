"""Identification of the age-period-cohort effects from one full-rank fit.

The Poisson model ``log mu = log Y + a[A] + p[P] + c[C]`` with ``C = P - A``
has three directions that change the parameters but not the fitted rates.
The fit uses a full-rank coding (every age, every period but the first,
every cohort but the first and last). From its coefficients ``b`` and their
covariance ``V`` the effects are fixed as follows:

* the period and cohort parameters are each regressed on their index with
  one weight per level equal to its number of cells; the slopes add up to
  the ``drift`` and the residuals ``p~`` and ``c~`` carry no trend;
* ``ACP`` gives the drift to the cohorts: ``log prr = p~ - p~[p0]``,
  ``log crr = c~ + drift (C - c0)``; ``APC`` gives it to the periods;
* the age curve takes the intercepts and slopes so that age, period and
  cohort curves multiply back to every fitted cell rate.

Every effect is a linear map ``L b``; its interval is
``exp(L b -/+ z sqrt(diag(L V L')))``. The arrays are sized by the number of
levels (a few hundred), never by the number of loans.
"""

from __future__ import annotations

import contextlib
import ctypes
import glob
import os
from dataclasses import dataclass

import numpy as np

Z95 = 1.959964


def _openblas():
    pattern = os.path.join(os.path.dirname(np.__file__), "..", "numpy.libs", "*openblas*")
    for path in glob.glob(pattern):
        try:
            lib = ctypes.CDLL(path)
        except OSError:
            continue
        for prefix in ("scipy_openblas", "openblas"):
            for suffix in ("64_", ""):
                setter = getattr(lib, f"{prefix}_set_num_threads{suffix}", None)
                getter = getattr(lib, f"{prefix}_get_num_threads{suffix}", None)
                if setter is not None and getter is not None:
                    return setter, getter
    return None


@contextlib.contextmanager
def single_blas_thread():
    """Run NumPy linear algebra on one BLAS thread.

    In the Spark driver, next to the JVM gateway's threads, multi-threaded
    OpenBLAS can deadlock in matrix inversion; the matrices here are a few
    hundred wide, so one thread costs nothing.
    """
    found = _openblas()
    if found is None:
        yield
        return
    setter, getter = found
    before = getter()
    setter(1)
    try:
        yield
    finally:
        setter(before)


@dataclass
class Design:
    """Levels kept for the fit and the column of each level in the coding."""

    ages: np.ndarray
    periods: np.ndarray
    cohorts: np.ndarray
    n_cells_p: np.ndarray
    n_cells_c: np.ndarray
    d_by_cohort: np.ndarray

    @property
    def n_cols(self) -> int:
        return len(self.ages) + len(self.periods) - 1 + len(self.cohorts) - 2

    def columns(self, a_pos: np.ndarray, p_pos: np.ndarray, c_pos: np.ndarray) -> np.ndarray:
        """Coded column of each cell's age, period and cohort; -1 where the level is not coded."""
        na, npr, nc = len(self.ages), len(self.periods), len(self.cohorts)
        pcol = np.where(p_pos > 0, na + p_pos - 1, -1)
        ccol = np.where((c_pos > 0) & (c_pos < nc - 1), na + npr - 1 + c_pos - 1, -1)
        return np.stack([a_pos, pcol, ccol], axis=1)

    def selectors(self):
        """Matrices mapping ``b`` to the full age, period and cohort parameter vectors."""
        na, npr, nc, k = len(self.ages), len(self.periods), len(self.cohorts), self.n_cols
        ma = np.zeros((na, k))
        ma[np.arange(na), np.arange(na)] = 1.0
        mp = np.zeros((npr, k))
        mp[np.arange(1, npr), na + np.arange(npr - 1)] = 1.0
        mc = np.zeros((nc, k))
        mc[np.arange(1, nc - 1), na + npr - 1 + np.arange(nc - 2)] = 1.0
        return ma, mp, mc


def first_half_cohort(design: Design) -> float:
    """First cohort index at which the running share of events exceeds one half."""
    running = np.cumsum(design.d_by_cohort)
    return float(design.cohorts[np.argmax(running > running[-1] / 2.0)])


def _weighted_line(x: np.ndarray, w: np.ndarray, m: np.ndarray):
    """Intercept and slope functionals and residual map of the weighted line of ``m b`` on ``x``."""
    xbar = np.sum(w * x) / np.sum(w)
    sxx = np.sum(w * (x - xbar) ** 2)
    slope = m.T @ (w * (x - xbar)) / sxx
    intercept = m.T @ w / np.sum(w) - xbar * slope
    resid = m - np.outer(np.ones_like(x), intercept) - np.outer(x, slope)
    return intercept, slope, resid


def effect_maps(design: Design, p0: float, parm: str = "ACP"):
    """Linear maps from ``b`` to log age rates, log period and log cohort ratios, plus the drift map."""
    ma, mp, mc = design.selectors()
    a = design.ages.astype(float)
    p = design.periods.astype(float)
    c = design.cohorts.astype(float)
    ip, sp, rp = _weighted_line(p, design.n_cells_p.astype(float), mp)
    ic, sc, rc = _weighted_line(c, design.n_cells_c.astype(float), mc)
    drift = sp + sc
    ref = np.nonzero(design.periods == p0)[0]
    if len(ref) == 0:
        raise ValueError(f"reference period {p0} has no events or no cells")
    rp0 = rp[ref[0]]
    c0 = first_half_cohort(design)
    if parm == "ACP":
        l_per = rp - rp0
        l_coh = rc + np.outer(c - c0, drift)
        l_age = ma + ip + ic + np.outer(a, sp) + c0 * drift + rp0
    elif parm == "APC":
        l_per = rp - rp0 + np.outer(p - p0, drift)
        l_coh = rc
        l_age = ma + ip + ic + np.outer(a, sp) + np.outer(p0 - a, drift) + rp0
    else:
        raise ValueError(f"unknown parametrisation {parm!r}")
    return l_age, l_per, l_coh, drift


def with_interval(lmap: np.ndarray, b: np.ndarray, cov: np.ndarray, scale: float = 1.0):
    """Estimate and 95% bounds of ``scale * exp(L b)``."""
    est = lmap @ b
    with np.errstate(over="ignore", invalid="ignore"):
        return _bounds(est, lmap, cov, scale)


def _bounds(est, lmap, cov, scale):
    se = np.sqrt(np.maximum(np.einsum("ij,jk,ik->i", lmap, cov, lmap), 0.0))
    return scale * np.exp(est), scale * np.exp(est - Z95 * se), scale * np.exp(est + Z95 * se)


def effects(design: Design, b: np.ndarray, cov: np.ndarray, p0: float, parm: str = "ACP",
            scale: float = 100.0) -> dict:
    """Age, period and cohort tables (level, estimate, lo, up) and the drift."""
    l_age, l_per, l_coh, drift = effect_maps(design, p0, parm)
    out = {"age": (design.ages, *with_interval(l_age, b, cov, scale)),
           "period": (design.periods, *with_interval(l_per, b, cov)),
           "cohort": (design.cohorts, *with_interval(l_coh, b, cov)),
           "drift": float(drift @ b)}
    ref = design.periods == p0
    for arr in out["period"][1:]:
        arr[ref] = 1.0
    return out


def normal_equations(cols: np.ndarray, w: np.ndarray, z: np.ndarray, k: int):
    """``X' diag(w) X`` and ``X' diag(w) z`` for an indicator design given by coded columns."""
    xtwx = np.zeros((k, k))
    xtwz = np.zeros(k)
    for i in range(cols.shape[1]):
        ci = cols[:, i]
        ok = ci >= 0
        np.add.at(xtwz, ci[ok], (w * z)[ok])
        for j in range(cols.shape[1]):
            cj = cols[:, j]
            both = ok & (cj >= 0)
            np.add.at(xtwx, (ci[both], cj[both]), w[both])
    return xtwx, xtwz


def design_rank(cols: np.ndarray, k: int) -> int:
    """Rank of the indicator design, below ``k`` where cells do not tie all levels together."""
    ones = np.ones(len(cols))
    return int(np.linalg.matrix_rank(normal_equations(cols, ones, ones, k)[0], hermitian=True)) if k else 0


def poisson_deviance(d: np.ndarray, mu: np.ndarray) -> float:
    """``2 * sum(D log(D / mu) - (D - mu))`` with ``D log(D / mu) = 0`` when ``D = 0``."""
    with np.errstate(divide="ignore", invalid="ignore"):
        term = np.where(d > 0, d * np.log(np.where(d > 0, d, 1.0) / mu), 0.0)
    return float(2.0 * np.sum(term - (d - mu)))


def _solve(a: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    if not (np.all(np.isfinite(a)) and np.all(np.isfinite(rhs))):
        return np.full_like(rhs, np.nan)
    try:
        return np.linalg.solve(a, rhs)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(a, rhs, rcond=None)[0]


def _damped(m: np.ndarray, ridge: float) -> np.ndarray:
    return m + ridge * np.diag(np.diag(m))


def poisson_fit(cols: np.ndarray, d: np.ndarray, y: np.ndarray, k: int,
                tol: float = 1e-13, max_iter: int = 200, ridge: float = 0.0):
    """Maximum-likelihood Poisson fit with offset ``log y`` by iteratively reweighted least squares.

    Starts from the overall rate and halves a step whenever it would raise
    the deviance, so sparse tables with near-empty levels do not diverge.
    Returns coefficients, their covariance ``(X' diag(mu) X)^-1`` and the
    fitted means. A small ``ridge`` damps the steps, not the coefficients: the
    maximum stays, and directions the data do not determine get huge variances.
    """
    offset = np.log(y)

    def linear(b):
        return offset + np.sum(np.where(cols >= 0, b[np.maximum(cols, 0)], 0.0), axis=1)

    b = np.zeros(k)
    b[np.unique(cols[:, 0])] = np.log(d.sum() / y.sum())
    eta = linear(b)
    mu = np.exp(eta)
    dev = poisson_deviance(d, mu)
    for _ in range(max_iter):
        z = eta - offset + (d - mu) / mu
        xtwx, xtwz = normal_equations(cols, mu, z, k)
        step = _solve(_damped(xtwx, ridge), xtwz - xtwx @ b) if ridge else _solve(xtwx, xtwz) - b
        if not np.all(np.isfinite(step)):
            break
        for _half in range(60):
            b_try = b + step
            with np.errstate(over="ignore", invalid="ignore"):
                mu_try = np.exp(linear(b_try))
            dev_try = poisson_deviance(d, mu_try) if np.all(np.isfinite(mu_try)) else np.inf
            if np.isfinite(dev_try) and dev_try <= dev + 1e-12 * (abs(dev) + 1.0):
                break
            step = step / 2.0
        else:
            break
        converged = abs(dev - dev_try) <= tol * (abs(dev_try) + 0.1)
        b, mu, dev = b_try, mu_try, dev_try
        eta = linear(b)
        if converged:
            break
    xtwx, _ = normal_equations(cols, mu, np.zeros_like(mu), k)
    return b, _inverse(_damped(xtwx, ridge)), mu


def _inverse(m: np.ndarray) -> np.ndarray:
    """Inverse, or pseudo-inverse when singular; NaN where the matrix is not finite."""
    if not np.all(np.isfinite(m)):
        return np.full_like(m, np.nan)
    try:
        return np.linalg.inv(m)
    except np.linalg.LinAlgError:
        return np.linalg.pinv(m)


def poisson_fit_dense(x: np.ndarray, d: np.ndarray, y: np.ndarray, tol: float = 1e-13,
                      max_iter: int = 200):
    """Poisson fit with offset ``log y`` for a dense design ``x``; returns coefficients and means."""
    offset = np.log(y)
    k = x.shape[1]
    b = np.linalg.lstsq(x, np.full(len(d), np.log(d.sum() / y.sum())), rcond=None)[0]
    mu = np.exp(offset + x @ b)
    dev = poisson_deviance(d, mu)
    for _ in range(max_iter):
        eta = offset + x @ b
        z = eta - offset + (d - mu) / mu
        xw = x * mu[:, None]
        step = _solve(x.T @ xw, xw.T @ z) - b
        if not np.all(np.isfinite(step)):
            break
        for _half in range(60):
            b_try = b + step
            with np.errstate(over="ignore", invalid="ignore"):
                mu_try = np.exp(offset + x @ b_try)
            dev_try = poisson_deviance(d, mu_try) if np.all(np.isfinite(mu_try)) else np.inf
            if np.isfinite(dev_try) and dev_try <= dev + 1e-12 * (abs(dev) + 1.0):
                break
            step = step / 2.0
        else:
            break
        converged = abs(dev - dev_try) <= tol * (abs(dev_try) + 0.1)
        b, mu, dev = b_try, mu_try, dev_try
        if converged:
            break
    return b, mu, np.linalg.matrix_rank(x) if k else 0
