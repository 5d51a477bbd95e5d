"""Independent NumPy versions of the fits, used as oracles by the tests."""

import hashlib
import os

import numpy as np
import pandas as pd


def table(base_dir, name):
    return pd.read_parquet(os.path.join(base_dir, f"{name}.parquet"))


def bucket(seed, key):
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 10000


def ols(x, y):
    """Least squares with intercept; returns (intercept, weights)."""
    a = np.column_stack([np.ones(len(y)), x])
    coef, *_ = np.linalg.lstsq(a, y, rcond=None)
    return coef[0], coef[1:]


def logistic_newton(x, y, iters=100):
    """Unpenalised maximum-likelihood logistic regression with intercept,
    by Newton's method on standardised features."""
    mu, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    z = np.column_stack([np.ones(len(y)), (x - mu) / sd])
    w = np.zeros(z.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-z @ w))
        g = z.T @ (y - p)
        h = (z * (p * (1 - p))[:, None]).T @ z
        # Least squares: the system turns singular where there is no finite optimum.
        step = np.linalg.lstsq(h, g, rcond=None)[0]
        w += step
        if np.abs(step).max() < 1e-12:
            break
    weights = w[1:] / sd
    return w[0] - np.sum(w[1:] * mu / sd), weights


def elastic_net(x, y, lam, alpha, fit_intercept, iters=100000, tol=1e-14):
    """Minimiser of (1/2n) sum((y - b - w.x)/sy)^2
    + (lam/sy)(alpha sum|w_j s_j|/sy + (1 - alpha) sum (w_j s_j/sy)^2 / 2)
    with population standard deviations, by coordinate descent in
    standardised units. Returns (intercept, weights)."""
    n, d = x.shape
    sy = y.std()
    sx = x.std(axis=0)
    keep = sx > 0
    lam_s = lam / sy
    if fit_intercept:
        xc, yc = x - x.mean(axis=0), y - y.mean()
    else:
        xc, yc = x, y
    z = np.zeros_like(xc)
    z[:, keep] = xc[:, keep] / sx[keep]
    u = yc / sy
    v = np.zeros(d)
    sq = (z ** 2).mean(axis=0)
    r = u - z @ v
    for _ in range(iters):
        biggest = 0.0
        for j in np.flatnonzero(keep):
            rho = (z[:, j] @ r) / n + sq[j] * v[j]
            new = np.sign(rho) * max(abs(rho) - lam_s * alpha, 0.0) / (sq[j] + lam_s * (1 - alpha))
            if new != v[j]:
                r -= z[:, j] * (new - v[j])
                biggest = max(biggest, abs(new - v[j]))
                v[j] = new
        if biggest < tol:
            break
    w = np.zeros(d)
    w[keep] = v[keep] * sy / sx[keep]
    b = (y.mean() - x.mean(axis=0) @ w) if fit_intercept else 0.0
    return b, w
