"""Posterior-mode fit of one additive series model (runs inside a Spark task).

The model mean is ``X theta`` with ``theta = [m, k, delta_1..S, beta_weekly, beta_holiday,
beta_fin_mes]``. The fit minimises

    n ln(sigma) + RSS / (2 sigma^2) + (k^2 + m^2) / (2 * 5^2) + sum|delta| / 0.03
        + sum(beta^2) / (2 * 10^2) + sigma^2 / (2 * 0.5^2)

For a fixed ``sigma`` this is a convex least-squares problem with a ridge on every
coefficient but the changepoint slopes, which carry an L1 penalty. It is solved
exactly by an active-set (feature-sign) method on the Gram matrix; ``sigma`` then
has a closed-form update, and the two steps alternate until the objective stops
decreasing. The hinge columns are nearly collinear, which is why an exact
active-set solve is used rather than coordinate descent.

Only small per-series arrays pass through here (one row per observed day).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Penalty:
    ridge: np.ndarray      # diagonal of D in 0.5 theta' D theta
    l1: np.ndarray         # boolean mask of L1-penalised coefficients
    l1_weight: float       # lambda in lambda * sum|theta_l1|
    sigma_weight: float    # c in c * sigma^2
    sigma_floor: float


def build_penalty(n_changepoints: int, n_other: int, trend_sd: float = 5.0, beta_sd: float = 10.0,
                  laplace_scale: float = 0.03, sigma_sd: float = 0.5, sigma_floor: float = 1e-9) -> Penalty:
    """Penalty for ``[m, k, delta_1..S, betas...]`` with ``n_other`` betas."""
    ridge = np.concatenate(
        [np.full(2, 1.0 / trend_sd**2), np.zeros(n_changepoints), np.full(n_other, 1.0 / beta_sd**2)]
    )
    l1 = np.zeros(2 + n_changepoints + n_other, dtype=bool)
    l1[2 : 2 + n_changepoints] = True
    return Penalty(ridge, l1, 1.0 / laplace_scale, 1.0 / (2.0 * sigma_sd**2), sigma_floor)


def objective(theta: np.ndarray, sigma: float, X: np.ndarray, y: np.ndarray, pen: Penalty) -> float:
    r = y - X @ theta
    return float(
        len(y) * math.log(sigma)
        + (r @ r) / (2.0 * sigma**2)
        + 0.5 * theta @ (pen.ridge * theta)
        + pen.l1_weight * np.abs(theta[pen.l1]).sum()
        + pen.sigma_weight * sigma**2
    )


def _l1_quadratic(A: np.ndarray, b: np.ndarray, l1: np.ndarray, mu: float, x0: np.ndarray,
                  max_iter: int = 500) -> np.ndarray:
    """Minimise ``0.5 x'Ax - b'x + mu * sum(|x[l1]|)`` for positive definite ``A``.

    Feature-sign search: keep an active set with fixed signs, solve the linear
    system on it, and line-search over the points where a sign would flip.
    """
    free = ~l1

    def f(v: np.ndarray) -> float:
        return 0.5 * v @ A @ v - b @ v + mu * np.abs(v[l1]).sum()

    x = x0.copy()
    sign = np.sign(x)
    active = free | (x != 0)
    scale = max(1.0, float(np.abs(b).max()) if b.size else 1.0)
    tol = 1e-12 * scale
    for _ in range(max_iter):
        g = A @ x - b
        zero_pen = l1 & ~active
        if zero_pen.any():
            viol = np.where(zero_pen, np.abs(g) - mu, -np.inf)
            j = int(np.argmax(viol))
            if viol[j] > tol:
                active[j] = True
                sign[j] = -np.sign(g[j])
            elif _active_optimal(g, x, free, l1, mu, active, tol):
                return x
        elif _active_optimal(g, x, free, l1, mu, active, tol):
            return x
        for _ in range(max_iter):
            idx = np.flatnonzero(active)
            s = np.where(l1[idx], sign[idx], 0.0)
            try:
                target = np.linalg.solve(A[np.ix_(idx, idx)], b[idx] - mu * s)
            except np.linalg.LinAlgError:
                target = np.linalg.lstsq(A[np.ix_(idx, idx)], b[idx] - mu * s, rcond=None)[0]
            start = x[idx]
            best = x.copy()
            best[idx] = target
            best_f = f(best)
            moved = (start != 0) & l1[idx] & (np.sign(target) != np.sign(start))
            for pos in np.flatnonzero(moved):
                step = start[pos] / (start[pos] - target[pos])
                cand = x.copy()
                cand[idx] = start + step * (target - start)
                cand[idx[pos]] = 0.0
                fc = f(cand)
                if fc < best_f:
                    best, best_f = cand, fc
            x = best
            active = free | (x != 0)
            sign = np.sign(x)
            g = A @ x - b
            if _active_optimal(g, x, free, l1, mu, active, tol * 10):
                break
    return x


def _kkt_violation(A: np.ndarray, b: np.ndarray, l1: np.ndarray, mu: float, x: np.ndarray) -> float:
    """Largest violation of the optimality conditions of the L1 problem."""
    g = A @ x - b
    free = ~l1
    viol = np.abs(g[free]).max() if free.any() else 0.0
    nz = l1 & (x != 0)
    if nz.any():
        viol = max(viol, np.abs(g[nz] + mu * np.sign(x[nz])).max())
    zero = l1 & (x == 0)
    if zero.any():
        viol = max(viol, max(0.0, (np.abs(g[zero]) - mu).max()))
    return float(viol)


def _proximal_polish(A: np.ndarray, b: np.ndarray, l1: np.ndarray, mu: float, x: np.ndarray,
                     iters: int = 20000) -> np.ndarray:
    """Accelerated proximal gradient steps; used only when the active-set solve stalls."""
    step = 1.0 / max(np.linalg.eigvalsh(A).max(), 1e-300)
    y, t, prev = x.copy(), 1.0, x.copy()
    for _ in range(iters):
        z = y - step * (A @ y - b)
        z[l1] = np.sign(z[l1]) * np.maximum(np.abs(z[l1]) - step * mu, 0.0)
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        y = z + ((t - 1) / t_next) * (z - prev)
        prev, t = z, t_next
    return prev


def _active_optimal(g, x, free, l1, mu, active, tol) -> bool:
    nz = l1 & active & (x != 0)
    ok_free = np.all(np.abs(g[free]) <= tol * 1e3) if free.any() else True
    ok_nz = np.all(np.abs(g[nz] + mu * np.sign(x[nz])) <= tol * 1e3) if nz.any() else True
    return bool(ok_free and ok_nz)


def fit_map(X: np.ndarray, y: np.ndarray, pen: Penalty, max_rounds: int = 500, rel_tol: float = 1e-14):
    """Posterior mode ``(theta, sigma, objective)`` of one series; an ArithmeticError if it isn't reached."""
    n, p = X.shape
    XtX = X.T @ X
    Xty = X.T @ y
    D = np.diag(pen.ridge)
    # Start from the ridge solution with the L1 block treated as a small ridge.
    start_ridge = D + np.diag(np.where(pen.l1, 1e-6, 0.0))
    theta = np.linalg.solve(XtX + start_ridge + 1e-12 * np.eye(p), Xty)
    theta[pen.l1] = 0.0
    r = y - X @ theta
    sigma2 = max((r @ r) / max(n, 1), pen.sigma_floor**2)
    prev = math.inf
    for _ in range(max_rounds):
        A = XtX + sigma2 * D
        theta = _l1_quadratic(A, Xty, pen.l1, sigma2 * pen.l1_weight, theta)
        scale = max(1.0, float(np.abs(Xty).max()))
        if _kkt_violation(A, Xty, pen.l1, sigma2 * pen.l1_weight, theta) > 1e-7 * scale:
            theta = _proximal_polish(A, Xty, pen.l1, sigma2 * pen.l1_weight, theta)
            if _kkt_violation(A, Xty, pen.l1, sigma2 * pen.l1_weight, theta) > 1e-4 * scale:
                raise ArithmeticError("the fit of a series did not converge")
        r = y - X @ theta
        rss = float(r @ r)
        c = pen.sigma_weight
        # argmin over s = sigma^2 of n/2 ln s + rss/(2 s) + c s: 2c s^2 + n s - rss = 0.
        sigma2 = (-n + math.sqrt(n * n + 8.0 * c * rss)) / (4.0 * c)
        sigma2 = max(sigma2, pen.sigma_floor**2)
        obj = objective(theta, math.sqrt(sigma2), X, y, pen)
        if prev - obj <= rel_tol * max(1.0, abs(obj)):
            break
        prev = obj
    else:
        raise ArithmeticError(f"the noise of a series did not settle in {max_rounds} rounds")
    sigma = math.sqrt(sigma2)
    return theta, sigma, objective(theta, sigma, X, y, pen)
