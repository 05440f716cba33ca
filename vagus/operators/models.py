"""Linear and linear mixed models fitted from Spark aggregates.

Every pass over the rows is a Spark aggregate; the driver only receives
matrices whose size is set by the number of model terms (and, for mixed
models, by the number of distinct group sizes), and solves the small
systems with NumPy.

Random-intercept models are fitted by restricted maximum likelihood.  With
``A = [X y]``, ``s_i`` the column sums of ``A`` over group ``i``, ``n_i`` its
size and ``lam`` the ratio of the random-intercept variance to the residual
variance, the scaled covariance ``V = I + lam Z Z'`` gives

    A' V^-1 A = A'A - sum_i lam / (1 + lam n_i) s_i s_i'
    log |V|   = sum_i log(1 + lam n_i)

so Spark needs ``A'A`` and, per distinct group size, the number of groups
and ``sum_i s_i s_i'``.  A second, crossed factor with few levels (trials) is
added through its indicator columns ``T`` by the Woodbury identity:
``A' V^-1 A = M_AA - M_AT (I/lam2 + M_TT)^-1 M_TA`` and
``log |V| += log |I + lam2 M_TT|``, with ``M = [A T]' W^-1 [A T]`` from the
first factor.  The REML criterion ``log|V| + log|X'V^-1X| + (N-p) log(rss)``
is minimized over the variance ratios (zero included).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vagus.functions.distributions import normal_two_sided, t_quantile, t_two_sided

Z95 = 1.959964


# ------------------------------------------------------------ aggregation


def cross_products(df: DataFrame, cols: Sequence[Column]) -> tuple[np.ndarray, int]:
    """``A'A`` for the columns ``cols`` and the row count, in one aggregate."""
    k = len(cols)
    named = df.select(*[c.cast("double").alias(f"_a{i}") for i, c in enumerate(cols)])
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.col(f"_a{i}") * F.col(f"_a{j}")).alias(f"_p{i}_{j}"))
    row = named.agg(*aggs).collect()[0]
    m = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"_p{i}_{j}"]
            m[i, j] = m[j, i] = 0.0 if v is None else float(v)
    return m, int(row["_n"])


def group_moments(df: DataFrame, group: str, cols: Sequence[Column]) -> list[tuple[int, int, np.ndarray]]:
    """Per distinct group size: (size, number of groups, sum of s_i s_i').

    Two aggregates: column sums per group, then products of those sums per
    group size.  The result has one row per distinct group size.
    """
    k = len(cols)
    named = df.select(F.col(group).alias("_g"), *[c.cast("double").alias(f"_a{i}") for i, c in enumerate(cols)])
    per = named.groupBy("_g").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f"_a{i}").alias(f"_s{i}") for i in range(k)])
    aggs = [F.count(F.lit(1)).alias("_m")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.col(f"_s{i}") * F.col(f"_s{j}")).alias(f"_q{i}_{j}"))
    out = []
    for row in per.groupBy("_n").agg(*aggs).collect():
        m = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                m[i, j] = m[j, i] = float(row[f"_q{i}_{j}"])
        out.append((int(row["_n"]), int(row["_m"]), m))
    return sorted(out, key=lambda t: t[0])


def kept_columns(xtx: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Columns kept left to right; a column in the span of earlier ones is dropped.

    A column is dropped when its squared residual after projection onto the
    kept columns is below ``tol`` times its own squared norm (or is zero).
    """
    keep: list[int] = []
    for j in range(xtx.shape[0]):
        d = xtx[j, j]
        if d <= 0:
            continue
        if keep:
            sub = xtx[np.ix_(keep, keep)]
            v = xtx[keep, j]
            resid = d - v @ np.linalg.solve(sub, v)
        else:
            resid = d
        if resid > tol * d:
            keep.append(j)
    return keep


# ------------------------------------------------------------------- OLS


@dataclass
class OlsFit:
    terms: list[str]
    beta: np.ndarray
    xtx_inv: np.ndarray
    n: int
    rss: float
    dropped: list[str] = field(default_factory=list)

    @property
    def p(self) -> int:
        return len(self.terms)

    @property
    def sigma2(self) -> float:
        return self.rss / (self.n - self.p) if self.n > self.p else float("nan")


def ols(rows: DataFrame, y: Column, terms: dict[str, Column]) -> OlsFit:
    """Least squares of ``y`` on ``terms`` from one aggregate of ``[X y]' [X y]``."""
    names = list(terms)
    a, n = cross_products(rows, [*terms.values(), y])
    p = len(names)
    xtx, xty, yy = a[:p, :p], a[:p, p], a[p, p]
    keep = kept_columns(xtx)
    dropped = [names[j] for j in range(p) if j not in keep]
    xtx, xty = xtx[np.ix_(keep, keep)], xty[keep]
    inv = np.linalg.pinv(xtx) if len(keep) >= n else np.linalg.inv(xtx)
    beta = inv @ xty
    rss = float(yy - 2 * beta @ xty + beta @ xtx @ beta)
    return OlsFit([names[j] for j in keep], beta, inv, n, max(rss, 0.0), dropped)


def linear_predictor(fit: OlsFit, terms: dict[str, Column]) -> Column:
    out = F.lit(0.0)
    for name, b in zip(fit.terms, fit.beta):
        out = out + terms[name].cast("double") * F.lit(float(b))
    return out


def leverage(fit: OlsFit, terms: dict[str, Column]) -> Column:
    """``x_i' (X'X)^-1 x_i`` as a column expression with the inverse as literals."""
    cols = [terms[t].cast("double") for t in fit.terms]
    out = F.lit(0.0)
    for i, ci in enumerate(cols):
        for j, cj in enumerate(cols):
            coef = float(fit.xtx_inv[i, j])
            if coef != 0.0:
                out = out + ci * cj * F.lit(coef)
    return out


def hc3_covariance(rows: DataFrame, y: Column, terms: dict[str, Column], fit: OlsFit) -> np.ndarray:
    """HC3 covariance: ``(X'X)^-1 X' diag(e^2 / (1 - h)^2) X (X'X)^-1``."""
    e = y.cast("double") - linear_predictor(fit, terms)
    h = leverage(fit, terms)
    w = F.try_divide(e * e, (F.lit(1.0) - h) * (F.lit(1.0) - h))
    staged = rows.select(w.alias("_w"), *[terms[t].cast("double").alias(f"_x{i}") for i, t in enumerate(fit.terms)])
    p = fit.p
    aggs = []
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(F.col("_w") * F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"_m{i}_{j}"))
    row = staged.agg(*aggs).collect()[0]
    meat = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            meat[i, j] = meat[j, i] = float(row[f"_m{i}_{j}"])
    return fit.xtx_inv @ meat @ fit.xtx_inv


def coefficient_rows(fit: OlsFit, cov: np.ndarray) -> list[dict]:
    """Estimates with Student t tests and intervals on n - p degrees of freedom.

    Terms that were dropped, because others determine them, follow with ``n`` only.
    """
    dof = fit.n - fit.p
    tq = t_quantile(0.975, dof) if dof > 0 else float("nan")
    out = []
    for i, name in enumerate(fit.terms):
        est = float(fit.beta[i])
        se = math.sqrt(cov[i, i]) if cov[i, i] >= 0 else float("nan")
        t = est / se if se > 0 else float("nan")
        p = t_two_sided(t, dof) if dof > 0 and not math.isnan(t) else float("nan")
        out.append(
            {
                "term": name,
                "estimate": est,
                "se": se,
                "t": t,
                "p": p,
                "ci_low": est - tq * se,
                "ci_high": est + tq * se,
                "n": fit.n,
            }
        )
    return out + [{"term": name, "n": fit.n} for name in fit.dropped]


def variance_inflation(rows: DataFrame, terms: dict[str, Column], intercept: str = "intercept") -> dict[str, float | None]:
    """VIF of each non-intercept term from the centred cross-products."""
    names = [t for t in terms if t != intercept]
    a, n = cross_products(rows, [terms[t] for t in names] + [F.lit(1.0)])
    k = len(names)
    sums = a[:k, k]
    centred = a[:k, :k] - np.outer(sums, sums) / n
    out: dict[str, float | None] = {}
    for j, name in enumerate(names):
        others = [i for i in range(k) if i != j]
        syy = centred[j, j]
        if syy <= 0:
            out[name] = None
            continue
        if others:
            sub = centred[np.ix_(others, others)]
            v = centred[others, j]
            try:
                explained = float(v @ np.linalg.solve(sub, v))
            except np.linalg.LinAlgError:
                explained = float(v @ np.linalg.pinv(sub) @ v)
        else:
            explained = 0.0
        r2 = explained / syy
        out[name] = None if r2 >= 1 - 1e-12 else 1.0 / (1.0 - r2)
    return out


# ------------------------------------------------------------ mixed models


@dataclass
class MixedFit:
    terms: list[str]
    beta: np.ndarray
    cov: np.ndarray
    sigma2: float
    var_groups: dict[str, float]
    n_obs: int
    n_groups: dict[str, int]
    var_fixed: float
    dropped: list[str] = field(default_factory=list)


class _Reml:
    """REML criterion of a one- or two-factor random-intercept model."""

    def __init__(self, ata: np.ndarray, sizes: list[tuple[int, int, np.ndarray]], p: int, n_trial_cols: int, n: int):
        self.ata, self.sizes, self.p, self.q2, self.n = ata, sizes, p, n_trial_cols, n

    def parts(self, lam1: float, lam2: float):
        m = self.ata.copy()
        logdet = 0.0
        for ni, count, ss in self.sizes:
            m -= lam1 / (1.0 + lam1 * ni) * ss
            logdet += count * math.log1p(lam1 * ni)
        k = m.shape[0] - self.q2
        if self.q2:
            maa, mat, mtt = m[:k, :k], m[:k, k:], m[k:, k:]
            inner = np.eye(self.q2) + lam2 * mtt
            sign, ld = np.linalg.slogdet(inner)
            logdet += ld
            m = maa - lam2 * mat @ np.linalg.solve(inner, mat.T)
        p = self.p
        mxx, mxy, myy = m[:p, :p], m[:p, p], m[p, p]
        beta = np.linalg.solve(mxx, mxy)
        rss = float(myy - mxy @ beta)
        return mxx, beta, max(rss, 1e-300), logdet

    def criterion(self, lam1: float, lam2: float) -> float:
        mxx, _, rss, logdet = self.parts(lam1, lam2)
        sign, ldx = np.linalg.slogdet(mxx)
        return logdet + ldx + (self.n - self.p) * math.log(rss)


def _golden(f, lo: float, hi: float, iters: int = 80) -> float:
    g = (math.sqrt(5) - 1) / 2
    a, b = lo, hi
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = f(c), f(d)
    for _ in range(iters):
        if fc < fd:
            b, d, fd = d, c, fc
            c = b - g * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + g * (b - a)
            fd = f(d)
    return (a + b) / 2


def _search_1d(f, grid=np.linspace(-12, 8, 41)) -> float:
    """Minimize ``f(lam)`` over lam >= 0 with a log-scale grid and golden refinement."""
    vals = [f(math.exp(t)) for t in grid]
    i = int(np.argmin(vals))
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    t = _golden(lambda s: f(math.exp(s)), lo, hi)
    best = math.exp(t)
    return 0.0 if f(0.0) <= f(best) else best


def _search_2d(f) -> tuple[float, float]:
    """Minimize ``f(lam1, lam2)`` over the closed positive quadrant."""
    cands = [(0.0, 0.0), (_search_1d(lambda a: f(a, 0.0)), 0.0), (0.0, _search_1d(lambda b: f(0.0, b)))]
    # Coordinate descent on the interior, from the best boundary point.
    l1, l2 = min(cands, key=lambda c: f(*c))
    l1, l2 = max(l1, 1e-3), max(l2, 1e-3)
    for _ in range(30):
        n1 = _search_1d(lambda a: f(a, l2))
        n2 = _search_1d(lambda b: f(n1, b))
        if abs(n1 - l1) < 1e-9 * (1 + l1) and abs(n2 - l2) < 1e-9 * (1 + l2):
            l1, l2 = n1, n2
            break
        l1, l2 = n1, n2
    cands.append((l1, l2))
    return min(cands, key=lambda c: f(*c))


def mixed_model(
    rows: DataFrame,
    y: Column,
    terms: dict[str, Column],
    group: str,
    crossed: str | None = None,
) -> MixedFit:
    """Random-intercept model by REML, with an optional crossed factor of few levels."""
    names = list(terms)
    xs = list(terms.values())
    levels: list = []
    cols = [*xs, y]
    if crossed is not None:
        levels = [r[0] for r in rows.select(crossed).distinct().orderBy(crossed).collect()]
        cols += [F.when(F.col(crossed) == lv, 1.0).otherwise(0.0) for lv in levels]
    # One pass for all cross-products; aliased columns are then sliced out.
    full, n = cross_products(rows, cols)
    sizes_full = group_moments(rows, group, cols)
    k = len(names)
    keep = kept_columns(full[:k, :k])
    dropped = [names[j] for j in range(k) if j not in keep]
    names = [names[j] for j in keep]
    index = keep + list(range(k, len(cols)))
    ata = full[np.ix_(index, index)]
    sizes = [(ni, cnt, ss[np.ix_(index, index)]) for ni, cnt, ss in sizes_full]
    p = len(names)
    reml = _Reml(ata, sizes, p, len(levels), n)
    if crossed is None:
        lam1, lam2 = _search_1d(lambda a: reml.criterion(a, 0.0)), 0.0
    else:
        lam1, lam2 = _search_2d(reml.criterion)
    mxx, beta, rss, _ = reml.parts(lam1, lam2)
    sigma2 = rss / (n - p)
    cov = sigma2 * np.linalg.inv(mxx)
    xtx_kept = ata[:p, :p]
    col_sums = xtx_kept[0] if names and names[0] == "intercept" else None
    fitted_ss = float(beta @ xtx_kept @ beta)
    total = float(beta @ col_sums) if col_sums is not None else 0.0
    var_fixed = (fitted_ss - total * total / n) / (n - 1) if n > 1 else float("nan")
    var_groups = {group: lam1 * sigma2}
    n_groups = {group: sum(c for _, c, _ in sizes)}
    if crossed is not None:
        var_groups[crossed] = lam2 * sigma2
        n_groups[crossed] = len(levels)
    return MixedFit(names, beta, cov, sigma2, var_groups, n, n_groups, var_fixed, dropped)


def mixed_rows(model: str, fit: MixedFit, variance_names: dict[str, str], with_aliased: bool = False) -> list[dict]:
    """Coefficient and variance-component rows with Wald normal tests."""
    out = []
    for i, name in enumerate(fit.terms):
        est = float(fit.beta[i])
        se = math.sqrt(fit.cov[i, i]) if fit.cov[i, i] >= 0 else float("nan")
        z = est / se if se > 0 else float("nan")
        row = {
            "model": model,
            "term": name,
            "estimate": est,
            "se": se,
            "statistic": z,
            "p": normal_two_sided(z) if not math.isnan(z) else None,
            "ci_low": est - Z95 * se,
            "ci_high": est + Z95 * se,
        }
        if with_aliased:
            row["aliased"] = False
        out.append(row)
    if with_aliased:
        for name in fit.dropped:
            out.append(
                {"model": model, "term": name, "estimate": None, "se": None, "statistic": None, "p": None,
                 "ci_low": None, "ci_high": None, "aliased": True}
            )
    for key, label in variance_names.items():
        value = fit.sigma2 if key == "_residual" else fit.var_groups[key]
        row = {"model": model, "term": label, "estimate": float(value), "se": None, "statistic": None, "p": None,
               "ci_low": None, "ci_high": None}
        if with_aliased:
            row["aliased"] = False
        out.append(row)
    return out


def fit_stats_row(model: str, fit: MixedFit, group: str, crossed: str | None) -> dict:
    var_random = float(sum(fit.var_groups.values()))
    total = fit.var_fixed + var_random + fit.sigma2
    return {
        "model": model,
        "n_obs": fit.n_obs,
        "n_id": fit.n_groups[group],
        "n_trial": fit.n_groups[crossed] if crossed else None,
        "var_fixed": fit.var_fixed,
        "var_random": var_random,
        "var_residual": fit.sigma2,
        "icc": var_random / (var_random + fit.sigma2) if var_random + fit.sigma2 > 0 else None,
        "r2_marginal": fit.var_fixed / total if total > 0 else None,
        "r2_conditional": (fit.var_fixed + var_random) / total if total > 0 else None,
    }
