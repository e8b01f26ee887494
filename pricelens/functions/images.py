"""Per-image NumPy helpers used inside Arrow batches: pixels of images, resizing, statistics."""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Bit depth, colour type, compression, filter and interlacing of the PNG files that ``png`` reads, and their channels.
PLAIN_PNG = {b"\x08\x00\x00\x00\x00": 1, b"\x08\x02\x00\x00\x00": 3, b"\x08\x06\x00\x00\x00": 4}

BAND = 16  # output places that are resized together


def unfiltered(kinds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Undo PNG's filters: each byte of ``rows`` (height, width, channels) was lessened by a guess from its neighbours.

    Pixels of one diagonal don't depend on each other, so a whole diagonal is done at a time.
    """
    height, width, channels = rows.shape
    if not kinds.any():
        return rows
    if (kinds == 1).all():
        return np.cumsum(rows, axis=1, dtype=np.uint8)
    if (kinds[1:] == 2).all() and kinds[0] in (0, 2):
        return np.cumsum(rows, axis=0, dtype=np.uint8)
    # Row y is moved right by y, so that diagonals become columns; one row and column more stand for what is outside.
    skewed = np.zeros((width + height, height + 1, channels), np.int16)
    y = np.arange(height)[:, None]
    places = y + np.arange(width) + 1, y + 1
    skewed[places] = rows
    kind = kinds[:, None]
    is_left, is_up, is_mean, is_paeth = (kind == k for k in (1, 2, 3, 4))
    for d in range(1, width + height):
        first, last = max(0, d - width), min(height, d)
        own = slice(first, last)
        left, up, corner = skewed[d - 1, 1:][own], skewed[d - 1, :-1][own], skewed[d - 2, :-1][own]
        to_left, to_up = np.abs(up - corner), np.abs(left - corner)
        to_corner = np.abs(left + up - 2 * corner)
        paeth = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = is_left[own] * left + is_up[own] * up + is_mean[own] * ((left + up) >> 1) + is_paeth[own] * paeth
        skewed[d, 1:][own] = (skewed[d, 1:][own] + guess) & 255
    return skewed[places].astype(np.uint8)


def png_lines(data: bytes) -> np.ndarray | None:
    """The filtered lines of a PNG file of a kind in ``PLAIN_PNG``, (h, 1 + w * channels) bytes; None if it is damaged."""
    width, height = png_size(data)
    channels = PLAIN_PNG[data[24:29]]
    parts, at, kind = [], 8, b""
    while kind != b"IEND":
        size, kind = int.from_bytes(data[at : at + 4]), data[at + 4 : at + 8]
        if at + 12 + size > len(data):
            return None
        if kind == b"IDAT":
            parts.append(data[at + 8 : at + 8 + size])
        at += 12 + size
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(parts)), np.uint8)
    except zlib.error:
        return None
    length = 1 + width * channels
    if not width * height or len(raw) < height * length:
        return None
    lines = raw[: height * length].reshape(height, length)
    return None if lines[:, 0].max() > 4 else lines


def png_size(data: bytes) -> tuple[int, int]:
    """Width and height that a PNG file states."""
    return int.from_bytes(data[16:20]), int.from_bytes(data[20:24])


def png(data: bytes) -> np.ndarray | None:
    """Pixels of a PNG file of a kind in ``PLAIN_PNG`` as an (h, w, 3) array, red first; None if it is damaged."""
    lines = png_lines(data)
    if lines is None:
        return None
    channels = PLAIN_PNG[data[24:29]]
    pixels = unfiltered(lines[:, 0], lines[:, 1:].reshape(len(lines), -1, channels))
    return np.repeat(pixels, 3, axis=2) if channels == 1 else pixels[..., :3]


def png_outline(data: bytes) -> np.ndarray | None:
    """An array as large as the pixels that ``png`` gives, all 0; None if the file is damaged."""
    lines = png_lines(data)
    return None if lines is None else np.broadcast_to(np.uint8(0), (*png_size(data)[::-1], 3))


def rgb(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Pixels of a row of Spark's image source (blue first) as an (h, w, 3) array, red first.

    Grey is copied to all three channels and alpha is dropped.
    """
    pixels = np.frombuffer(data, np.uint8).reshape(height, width, channels)
    return np.repeat(pixels, 3, axis=2) if channels == 1 else pixels[..., 2::-1]


def _cubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(x)
    return np.where(
        x < 1,
        ((a + 2) * x - (a + 3)) * x * x + 1,
        np.where(x < 2, (((x - 5) * x + 8) * x - 4) * a, 0.0),
    )


@lru_cache(maxsize=1024)
def _weights(n_in: int, n_out: int) -> np.ndarray:
    """(n_out, n_in) bicubic weights, support widened by the scale when shrinking."""
    scale = n_in / n_out
    fscale = max(scale, 1.0)
    support = 2.0 * fscale
    w = np.zeros((n_out, n_in))
    for i in range(n_out):
        center = (i + 0.5) * scale
        lo = max(int(center - support + 0.5), 0)
        hi = min(int(center + support + 0.5), n_in)
        j = np.arange(lo, hi)
        k = _cubic((j - center + 0.5) / fscale)
        total = k.sum()
        if total != 0:
            k = k / total
        w[i, lo:hi] = k
    return w


@lru_cache(maxsize=1024)
def _bands(n_in: int, n_out: int) -> list[tuple[slice, slice, np.ndarray]]:
    """The weights in bands of output places, each with the input places that it needs."""
    weights, bands = _weights(n_in, n_out), []
    for first in range(0, n_out, BAND):
        out = slice(first, first + BAND)
        used = np.flatnonzero(weights[out].any(axis=0))
        own = slice(used[0], used[-1] + 1)
        bands.append((out, own, np.ascontiguousarray(weights[out, own])))
    return bands


def resize(img: np.ndarray, size: int = 64) -> np.ndarray:
    """Bicubic resize to size × size (horizontal pass, then vertical), rounded to 0..255."""
    h, w, _ = img.shape
    # One channel after the other, so that each pass is a few products of large matrices.
    planes = np.ascontiguousarray(img.transpose(2, 0, 1), np.float64)
    if w != size:
        lines = planes.reshape(3 * h, w)
        planes = np.concatenate([lines[:, own] @ weights.T for _, own, weights in _bands(w, size)], axis=1)
        planes = planes.reshape(3, h, size)
        np.clip(np.rint(planes, out=planes), 0, 255, out=planes)
    if h != size:
        lines, planes = planes, np.empty((3, size, size))
        for out, own, weights in _bands(h, size):
            np.matmul(weights, lines[:, own], out=planes[:, out])
        np.clip(np.rint(planes, out=planes), 0, 255, out=planes)
    return planes.transpose(1, 2, 0)


def deviation(x: np.ndarray, mean: float) -> float:
    """Population deviation of a contiguous array with this mean."""
    apart = x.ravel() - mean
    return float(np.sqrt(apart @ apart / apart.size))


def mean_size(x: np.ndarray) -> float:
    """Mean absolute value; ``x`` is overwritten."""
    return float(np.abs(x, out=x).mean())


def color_stats(v: np.ndarray) -> dict[str, float]:
    """Statistics of a resized (64, 64, 3) array of real values."""
    planes = np.ascontiguousarray(v.transpose(2, 0, 1))  # one channel after the other, which NumPy sums up faster
    red, green, blue = planes
    means = [float(plane.mean()) for plane in planes]
    deviations = [deviation(plane, mean) for plane, mean in zip(planes, means)]
    bright = sum(means) / 3
    contrast = (sum(d * d + (mean - bright) ** 2 for d, mean in zip(deviations, means)) / 3) ** 0.5
    denom = max(bright, 1.0)
    spread = np.maximum(np.maximum(red, green), blue) - np.minimum(np.minimum(red, green), blue)
    down, right = planes[:, 1:] - planes[:, :-1], planes[:, :, 1:] - planes[:, :, :-1]
    return {
        "bright": bright,
        "contrast": contrast,
        **{f"mean_{c}": mean for c, mean in zip("rgb", means)},
        **{f"std_{c}": own for c, own in zip("rgb", deviations)},
        **{f"ratio_{c}": mean / denom for c, mean in zip("rgb", means)},
        "sat": float(spread.mean()),
        "red_dominant": int(means[0] > means[1] and means[0] > means[2]),
        "edges": mean_size(down) + mean_size(right),
        "complexity": contrast / denom,
    }
