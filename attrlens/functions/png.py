"""Minimal PNG reading and writing for 8-bit RGB rasters, with zlib and NumPy.

Decoding accepts every standard bit depth (1, 2, 4, 8, 16), colour type
(grey, RGB, palette, grey+alpha, RGBA) and Adam7 interlacing, verifies chunk
checksums and rejects truncated or malformed files.  The result is always
8-bit RGB: grey is replicated, palettes expanded, alpha dropped without
compositing and 16-bit samples reduced to their high byte.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
VALID_DEPTHS = {0: (1, 2, 4, 8, 16), 2: (8, 16), 3: (1, 2, 4, 8), 4: (8, 16), 6: (8, 16)}
# Adam7 passes: (x start, y start, x step, y step).
ADAM7 = ((0, 0, 8, 8), (4, 0, 8, 8), (0, 4, 4, 8), (2, 0, 4, 4), (0, 2, 2, 4), (1, 0, 2, 2), (0, 1, 1, 2))


class PngError(ValueError):
    pass


def _chunks(data: bytes):
    if data[:8] != SIGNATURE:
        raise PngError("not a PNG signature")
    pos = 8
    n = len(data)
    while True:
        if pos + 8 > n:
            raise PngError("truncated chunk header")
        length, ctype = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 12 + length
        if end > n:
            raise PngError("truncated chunk")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[pos + 8 + length:end])
        if zlib.crc32(ctype + body) & 0xFFFFFFFF != crc:
            raise PngError("bad chunk checksum")
        yield ctype, body
        if ctype == b"IEND":
            return
        pos = end


def _unfilter(raw: np.ndarray, height: int, row_bytes: int, bpp: int) -> np.ndarray:
    """Reverses the per-scanline filters; returns (height, row_bytes) uint8."""
    stride = row_bytes + 1
    if raw.size < height * stride:
        raise PngError("image data too short")
    rows = raw[: height * stride].reshape(height, stride)
    ftypes = rows[:, 0]
    if ftypes.max(initial=0) > 4:
        raise PngError("bad filter type")
    if ftypes.max(initial=0) > 2:
        return _by_diagonals(ftypes, rows[:, 1:], bpp)
    out = np.empty((height, row_bytes), dtype=np.uint8)
    prev = np.zeros(row_bytes, dtype=np.uint8)
    for y in range(height):
        line = rows[y, 1:]
        if ftypes[y] == 1:
            line = _sub(line, bpp)
        elif ftypes[y] == 2:
            line = line + prev
        out[y] = prev = line
    return out


def _sub(line: np.ndarray, bpp: int) -> np.ndarray:
    n = line.size
    pad = (-n) % bpp
    lanes = np.concatenate([line, np.zeros(pad, np.uint8)]).reshape(-1, bpp).astype(np.int64)
    return (np.cumsum(lanes, axis=0) % 256).astype(np.uint8).reshape(-1)[:n]


def _by_diagonals(ftypes: np.ndarray, lines: np.ndarray, bpp: int) -> np.ndarray:
    """Reverses all filters of an image that uses Average (3) or Paeth (4).

    A pixel depends on those to the left, above and above left, so all pixels
    of one anti-diagonal are restored together.
    """
    height, row_bytes = lines.shape
    width = -(-row_bytes // bpp)
    # One more row above and one more pixel on the left are zero.
    grid = np.zeros((height + 1, (width + 1) * bpp), np.int16)
    grid[1:, bpp : bpp + row_bytes] = lines
    pixels, kind = grid.reshape(-1, bpp), ftypes.astype(np.int16)[:, None]
    for d in range(width + height - 1):
        top, bottom = max(0, d - width + 1), min(height, d + 1)
        first = (top + 1) * (width + 1) + d - top + 1
        last = first + (bottom - top - 1) * width + 1
        left, up, corner = (pixels[first - back : last - back : width] for back in (1, width + 1, width + 2))
        k = kind[top:bottom]
        to_left, to_up = np.abs(up - corner), np.abs(left - corner)
        to_corner = np.abs(left + up - 2 * corner)
        paeth = np.where((to_left <= to_up) & (to_left <= to_corner), left, np.where(to_up <= to_corner, up, corner))
        guess = np.where(k == 4, paeth, np.where(k == 3, (left + up) >> 1, np.where(k == 2, up, left * (k == 1))))
        pixels[first:last:width] = (pixels[first:last:width] + guess) & 255
    return grid[1:, bpp : bpp + row_bytes].astype(np.uint8)


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Scanline bytes to (h, w, channels) integer samples at their own depth."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, : width * channels].reshape(h, width, channels)
    if depth == 16:
        return rows[:, : width * channels * 2].reshape(h, width, channels, 2)[..., 0]
    bits = np.unpackbits(rows, axis=1)
    per = bits[:, : width * channels * depth].reshape(h, width * channels, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    return (per * weights).sum(axis=2).astype(np.uint8).reshape(h, width, channels)


def decode(data: bytes) -> tuple[int, int, bytes]:
    """(height, width, row-major RGB bytes) of a PNG; raises PngError when invalid."""
    header = None
    palette = None
    idat = []
    seen_end = False
    for ctype, body in _chunks(data):
        if header is None and ctype != b"IHDR":
            raise PngError("IHDR must come first")
        if ctype == b"IHDR":
            if len(body) != 13 or header is not None:
                raise PngError("bad IHDR")
            header = struct.unpack(">IIBBBBB", body)
        elif ctype == b"PLTE":
            if len(body) % 3 or not body:
                raise PngError("bad palette")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif ctype == b"IDAT":
            idat.append(body)
        elif ctype == b"IEND":
            seen_end = True
    if header is None or not seen_end or not idat:
        raise PngError("missing chunks")
    width, height, depth, ctype_, comp, filt, interlace = header
    if ctype_ not in CHANNELS or depth not in VALID_DEPTHS[ctype_] or comp or filt or interlace > 1:
        raise PngError("unsupported header")
    if not (width and height):
        raise PngError("bad size")
    if ctype_ == 3 and palette is None:
        raise PngError("palette image without PLTE")
    # Filtered bytes that an image of this size has; a file may inflate to far more.
    passes = [(width, height)] if interlace == 0 else [
        (max(0, width - x0 + dx - 1) // dx, max(0, height - y0 + dy - 1) // dy) for x0, y0, dx, dy in ADAM7]
    expected = sum(h * ((w * CHANNELS[ctype_] * depth + 7) // 8 + 1) for w, h in passes if w and h)
    try:
        d = zlib.decompressobj()
        raw = d.decompress(b"".join(idat), expected + 1)
        if not d.eof and len(raw) <= expected:
            raise PngError("truncated image data")
    except zlib.error as exc:
        raise PngError(str(exc)) from exc
    raw = np.frombuffer(raw, dtype=np.uint8)
    channels = CHANNELS[ctype_]
    bpp = max(1, channels * depth // 8)

    def pass_samples(buf: np.ndarray, w: int, h: int) -> tuple[np.ndarray, int]:
        row_bytes = (w * channels * depth + 7) // 8
        rows = _unfilter(buf, h, row_bytes, bpp)
        return _samples(rows, w, channels, depth), h * (row_bytes + 1)

    if interlace == 0:
        samples, _ = pass_samples(raw, width, height)
    else:
        samples = np.zeros((height, width, channels), dtype=np.uint8)
        pos = 0
        for x0, y0, dx, dy in ADAM7:
            w = (width - x0 + dx - 1) // dx if width > x0 else 0
            h = (height - y0 + dy - 1) // dy if height > y0 else 0
            if w == 0 or h == 0:
                continue
            part, used = pass_samples(raw[pos:], w, h)
            samples[y0::dy, x0::dx] = part
            pos += used

    if ctype_ == 3:
        idx = samples[..., 0]
        if idx.max(initial=0) >= palette.shape[0]:
            raise PngError("palette index out of range")
        rgb = palette[idx]
    else:
        if depth < 8:
            samples = (samples.astype(np.uint16) * (255 // ((1 << depth) - 1))).astype(np.uint8)
        rgb = np.repeat(samples[..., :1], 3, axis=2) if channels in (1, 2) else samples[..., :3]
    return height, width, np.ascontiguousarray(rgb, dtype=np.uint8).tobytes()


def raster_bytes(data: bytes | None) -> int:
    """Bytes that the decoded raster would take, by the header alone; 0 without one."""
    if not data or len(data) < 24 or data[:8] != SIGNATURE:
        return 0
    width, height = struct.unpack(">II", data[16:24])
    return width * height * 3


def try_decode(data: bytes | None) -> tuple[int, int, bytes] | None:
    if not data:
        return None
    try:
        return decode(bytes(data))
    except (PngError, ValueError, struct.error):
        return None


def _chunk(ctype: bytes, body: bytes) -> bytes:
    return struct.pack(">I", len(body)) + ctype + body + struct.pack(">I", zlib.crc32(ctype + body) & 0xFFFFFFFF)


def encode(height: int, width: int, rgb: bytes) -> bytes:
    """8-bit RGB PNG, unfiltered rows, zlib level 6."""
    rows = np.frombuffer(rgb, dtype=np.uint8).reshape(height, width * 3)
    framed = np.concatenate([np.zeros((height, 1), np.uint8), rows], axis=1).tobytes()
    ihdr = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    return SIGNATURE + _chunk(b"IHDR", ihdr) + _chunk(b"IDAT", zlib.compress(framed, 6)) + _chunk(b"IEND", b"")
