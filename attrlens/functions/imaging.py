"""Pixel helpers on (height, width, 3) uint8 rasters: foreground box, crop, resize, tensors."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from attrlens import spec


def grey(rgb: np.ndarray) -> np.ndarray:
    """BT.601 luma in integer form: (19595 R + 38470 G + 7471 B + 32768) >> 16."""
    r = rgb[..., 0].astype(np.int64)
    g = rgb[..., 1].astype(np.int64)
    b = rgb[..., 2].astype(np.int64)
    return (19595 * r + 38470 * g + 7471 * b + 32768) >> 16


def foreground_box(rgb: np.ndarray, threshold: int = spec.FOREGROUND_THRESHOLD):
    """Inclusive (x0, y0, x1, y1) of pixels with grey < threshold, or None."""
    mask = grey(rgb) < threshold
    cols = np.flatnonzero(mask.any(axis=0))
    if cols.size == 0:
        return None
    rows = np.flatnonzero(mask.any(axis=1))
    return int(cols[0]), int(rows[0]), int(cols[-1]), int(rows[-1])


def crop_to_foreground(rgb: np.ndarray, threshold: int = spec.FOREGROUND_THRESHOLD) -> np.ndarray:
    box = foreground_box(rgb, threshold)
    if box is None:
        return rgb
    x0, y0, x1, y1 = box
    return rgb[y0:y1 + 1, x0:x1 + 1]


def _cubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    """Keys cubic convolution kernel."""
    x = np.abs(x)
    out = np.zeros_like(x)
    near = x < 1.0
    far = (x >= 1.0) & (x < 2.0)
    out[near] = ((a + 2.0) * x[near] - (a + 3.0)) * x[near] ** 2 + 1.0
    out[far] = ((a * x[far] - 5.0 * a) * x[far] + 8.0 * a) * x[far] - 4.0 * a
    return out


@lru_cache(maxsize=512)
def resample_matrix(in_size: int, out_size: int) -> np.ndarray:
    """(out_size, in_size) antialiased bicubic weights.

    Pixel centres are aligned, the kernel support widens by the scale factor
    when shrinking, and the window is clamped to the image and renormalised.
    """
    scale = in_size / out_size
    filterscale = max(scale, 1.0)
    support = 2.0 * filterscale
    weights = np.zeros((out_size, in_size), dtype=np.float64)
    for i in range(out_size):
        center = (i + 0.5) * scale
        lo = max(int(center - support + 0.5), 0)
        hi = min(int(center + support + 0.5), in_size)
        xs = np.arange(lo, hi, dtype=np.float64)
        k = _cubic((xs - center + 0.5) / filterscale)
        total = k.sum()
        if total != 0.0:
            k = k / total
        weights[i, lo:hi] = k
    return weights


def _round_clip(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(x + 0.5), 0, 255).astype(np.uint8)


def resize(rgb: np.ndarray, size: int = spec.TARGET_SIZE) -> np.ndarray:
    """Resize to size x size, ignoring aspect ratio: horizontal pass, then vertical,
    each rounded to 8 bits."""
    h, w, c = rgb.shape
    out = rgb
    if w != size:
        wx = resample_matrix(w, size)
        # (h*c, w) @ (w, size): channels ride along as extra rows.
        planes = np.transpose(out, (0, 2, 1)).reshape(h * c, w).astype(np.float64)
        out = np.transpose(_round_clip(planes @ wx.T).reshape(h, c, size), (0, 2, 1))
    if h != size:
        wy = resample_matrix(h, size)
        cols = out.reshape(h, -1).astype(np.float64)
        out = _round_clip(wy @ cols).reshape(size, out.shape[1], c)
    return np.ascontiguousarray(out)


def to_tensor(rgb: np.ndarray, mean=None, std=None) -> np.ndarray:
    """Channel-first float32 values in 0..1: index c*H*W + y*W + x.

    With ``mean`` and ``std`` each channel c becomes (x - mean[c]) / std[c].
    """
    t = np.transpose(rgb, (2, 0, 1)).astype(np.float32) / np.float32(255.0)
    if mean is not None:
        m = np.asarray(mean, dtype=np.float64).reshape(-1, 1, 1)
        s = np.asarray(std, dtype=np.float64).reshape(-1, 1, 1)
        t = ((t.astype(np.float64) - m) / s).astype(np.float32)
    return t.reshape(-1)
