"""Numerical kernels on arrays: natural cubic splines and windowed spectra.

They run inside pandas functions on many short arrays at once.  The module is
pickled by value, so executors need only NumPy and pandas, not this package.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

LF_BAND = (0.04, 0.15)
HF_BAND = (0.15, 0.40)
# Each round at least halves the error of a spline's second derivatives, and carries
# the influence of a knot one knot further.
SPLINE_ROUNDS = 60
ARRAYS_AT_ONCE = 512


def spline_bends(x: pd.Series, y: pd.Series) -> pd.Series:
    """Second derivatives, at its knots, of the natural cubic spline through each pair of arrays.

    ``x`` must not fall.  The equations of all splines are solved together by
    Jacobi iteration.  Where two knots lie at the same place, the step between
    them is ignored.
    """
    out: list[np.ndarray] = []
    for start in range(0, len(x), ARRAYS_AT_ONCE):
        xs, ys = (s.iloc[start : start + ARRAYS_AT_ONCE].tolist() for s in (x, y))
        ends = np.cumsum([len(a) for a in xs])
        at, value = np.concatenate(xs).astype(float), np.concatenate(ys).astype(float)
        width = np.diff(at)
        slope = np.divide(np.diff(value), width, out=np.zeros_like(width), where=width > 0)
        inner = np.ones(len(at), bool)
        inner[ends - 1] = inner[np.append(0, ends[:-1])] = False  # the second derivative is 0 at both ends
        knot = np.flatnonzero(inner)
        before, after = width[knot - 1], width[knot]
        scale = np.maximum(2 * (before + after), 1e-300)
        wanted, before, after = 6 * (slope[knot] - slope[knot - 1]) / scale, before / scale, after / scale
        bend = np.zeros(len(at))
        for _ in range(SPLINE_ROUNDS):
            bend[knot] = wanted - before * bend[knot - 1] - after * bend[knot + 1]
        out.extend(np.split(bend, ends[:-1]))
    return pd.Series(out, dtype=object)


def band_powers(windows: pd.Series, hz: float) -> pd.DataFrame:
    """Power of equally long windows of samples in the low and the high band, and in all up to the latter.

    Windows lose their mean and get a Hann taper; band powers integrate the
    one-sided power spectral density.
    """
    if not len(windows):
        return pd.DataFrame({"lf": [], "hf": [], "total": []}, dtype=float)
    samples = np.stack(windows.tolist())
    taper = np.hanning(samples.shape[1])
    density = np.abs(np.fft.rfft((samples - samples.mean(1, keepdims=True)) * taper)) ** 2 / (hz * np.sum(taper**2))
    density[:, 1:-1] *= 2
    power = density * hz / samples.shape[1]
    at = np.fft.rfftfreq(samples.shape[1], 1 / hz)
    return pd.DataFrame({
        "lf": power[:, (at >= LF_BAND[0]) & (at < LF_BAND[1])].sum(1),
        "hf": power[:, (at >= HF_BAND[0]) & (at <= HF_BAND[1])].sum(1),
        "total": power[:, at <= HF_BAND[1]].sum(1),
    })


cloudpickle.register_pickle_by_value(sys.modules[__name__])
