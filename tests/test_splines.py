"""Splines and spectra of segments that are cut into blocks, against whole segments in NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from vagus.plans import pulse

SEGMENTS = "id string, session string, marker int, idx long, ibi double, flagged boolean, _blk long"


def dense_spline(x, y, at):
    """The natural cubic spline through all knots, from one dense system of equations."""
    n, h = len(x), np.diff(x)
    system, wanted = np.eye(n), np.zeros(n)
    for i in range(1, n - 1):
        system[i, i - 1 : i + 2] = h[i - 1], 2 * (h[i - 1] + h[i]), h[i]
        wanted[i] = 6 * ((y[i + 1] - y[i]) / h[i] - (y[i] - y[i - 1]) / h[i - 1])
    bend = np.linalg.solve(system, wanted)
    i = np.clip(np.searchsorted(x, at, "right") - 1, 0, n - 2)
    left, right = (x[i + 1] - at) / h[i], (at - x[i]) / h[i]
    return left * y[i] + right * y[i + 1] + ((left**3 - left) * bend[i] + (right**3 - right) * bend[i + 1]) * h[i] ** 2 / 6


def whole_spectrum(ibis):
    """Band powers of one segment in a single piece."""
    t = np.cumsum(ibis) / 1000
    series = dense_spline(t, ibis, t[0] + np.arange(int((t[-1] - t[0]) * 4) + 1) / 4)
    taper = np.hanning(120)
    windows = np.stack([series[s : s + 120] for s in range(0, len(series) - 119, 60)])
    density = np.abs(np.fft.rfft((windows - windows.mean(1, keepdims=True)) * taper)) ** 2 / (4 * (taper**2).sum())
    power, at = density.mean(0) * 2 / 30, np.fft.rfftfreq(120, 0.25)
    power[0] /= 2
    low, high = (power[(at >= a) & (at < b)].sum() for a, b in ((0.04, 0.15), (0.15, 0.4001)))
    return low, high, 100 * high / power[at <= 0.4001].sum()


def beats(spark, segments, block_rows=100):
    """``segments``: for each marker, its intervals and the positions of flagged ones."""
    rows = [
        ("1S", "AAP", marker, 7 + i, None if v is None else float(v), i in flagged, (7 + i) // block_rows)
        for marker, (ibis, flagged) in segments.items()
        for i, v in enumerate(ibis)
    ]
    return spark.createDataFrame(rows, SEGMENTS)


@pytest.mark.parametrize("block_knots", [50, 1024])
def test_blocks_correct_like_whole_segments(spark, block_knots):
    rng = np.random.default_rng(2)
    long = 800 + 50 * np.sin(np.arange(700) / 9) + rng.normal(0, 30, 700)
    bad = {0, 1, 699, *range(300, 420), *rng.choice(700, 60).tolist()}
    ramp = [700 + 5.0 * i for i in range(12)]
    segments = {1: (long, bad), 2: (ramp, {5}), 3: ([None, 800, None], set()), 4: ([None, 900], {1}), 5: ([600, 1, 800], {1})}
    got = {(r.marker, r.idx - 7): (r.ibi, r.corrected) for r in pulse.ibi_artifact_correction(beats(spark, segments), block_knots).collect()}
    assert len(got) == sum(len(ibis) for ibis, _ in segments.values())
    good = np.array([i for i in range(700) if i not in bad])
    want = np.where(np.isin(np.arange(700), good), long, dense_spline(good, long[good], np.clip(np.arange(700), good[0], good[-1])))
    assert [got[1, i][0] for i in range(700)] == pytest.approx(want.tolist(), rel=1e-10)
    assert {i for i in range(700) if got[1, i][1]} == bad
    assert [got[2, i][0] for i in range(12)] == pytest.approx(ramp)
    assert [got[3, i] for i in range(3)] == [(800.0, True), (800.0, False), (800.0, True)]
    assert got[4, 0] == got[4, 1] == (None, True)
    assert got[5, 1] == (pytest.approx(700), True)


@pytest.mark.parametrize("block_knots", [50, 1024])
def test_windows_give_the_spectrum_of_whole_segments(spark, block_knots):
    """Noise, a wave of known power, a segment shorter than a window, a flat one, and one without intervals."""
    rng = np.random.default_rng(3)
    noise, wave, t = 800 + rng.normal(0, 40, 900), [], 0.0
    while t < 300:
        wave.append(800 + 40 * math.sin(2 * math.pi * 0.25 * t))
        t += wave[-1] / 1000
    some_missing = [v for pair in zip(noise, [None] * 900) for v in pair]
    segments = {1: (some_missing, ()), 2: (wave, ()), 3: ([800] * 20, ()), 4: ([750] * 200, ()), 5: ([None] * 3, ())}
    got = {r.marker: tuple(r)[3:] for r in pulse.hrv_frequency_domain(beats(spark, segments), block_knots).collect()}
    assert got[1] == pytest.approx(whole_spectrum(noise), rel=1e-9)
    assert abs(got[2][1] - 800) < 16 and got[2][0] < 1 and got[2][2] > 99
    assert got[3] == got[5] == (None, None, None)
    assert got[4] == (pytest.approx(0, abs=1e-12), pytest.approx(0, abs=1e-12), None)
