"""FITS image files: a minimal encoder and a streaming decoder, from the FITS
standard (2880-byte blocks, 80-character header cards, big-endian data).

Files are read and written through ``pyarrow.fs`` inside Spark tasks, so the
same code reaches local disks and object stores, and a file is read one tile
of rows at a time rather than whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow.fs as pafs

BLOCK = 2880
CARD = 80
BITPIX = {np.dtype(">f8"): -64, np.dtype(">f4"): -32, np.dtype(">i4"): 32, np.dtype(">i2"): 16, np.dtype(">i8"): 64, np.dtype("u1"): 8}
DTYPES = {-64: ">f8", -32: ">f4", 32: ">i4", 16: ">i2", 64: ">i8", 8: "u1"}
PLANES = ("image", "mask", "variance")


def _card(key: str, value, comment: str = "") -> bytes:
    if isinstance(value, bool):
        v = "T" if value else "F"
        text = f"{key:<8}= {v:>20}"
    elif isinstance(value, (int, np.integer)):
        text = f"{key:<8}= {int(value):>20d}"
    elif isinstance(value, (float, np.floating)):
        text = f"{key:<8}= {repr(float(value)).upper():>20}"
    elif value is None:
        text = f"{key:<8}"
    else:
        s = str(value).replace("'", "''")
        text = f"{key:<8}= '{s:<8}'"
    if comment:
        text += f" / {comment}"
    return text[:CARD].ljust(CARD).encode("ascii")


def header_bytes(cards: list[tuple]) -> bytes:
    body = b"".join(_card(*c) for c in cards) + b"END".ljust(CARD)
    pad = (-len(body)) % BLOCK
    return body + b" " * pad


def hdu_bytes(data: np.ndarray, primary: bool, extra: list[tuple] = (), extname: str | None = None) -> bytes:
    """One HDU holding a 2-D array (rows = NAXIS2, columns = NAXIS1)."""
    be = data.astype(data.dtype.newbyteorder(">"), copy=False)
    bitpix = BITPIX[be.dtype]
    cards = [("SIMPLE", True)] if primary else [("XTENSION", "IMAGE")]
    cards += [("BITPIX", bitpix), ("NAXIS", 2), ("NAXIS1", data.shape[1]), ("NAXIS2", data.shape[0])]
    if primary:
        cards.append(("EXTEND", True))
    else:
        cards += [("PCOUNT", 0), ("GCOUNT", 1)]
    if extname:
        cards.append(("EXTNAME", extname))
    cards += list(extra)
    raw = be.tobytes()
    return header_bytes(cards) + raw + b"\0" * ((-len(raw)) % BLOCK)


def encode_exposure(image: np.ndarray, mask: np.ndarray, variance: np.ndarray, header: list[tuple] = ()) -> bytes:
    """Primary HDU image plus MASK and VARIANCE extensions."""
    return (
        hdu_bytes(image, True, header)
        + hdu_bytes(mask.astype(">i4"), False, extname="MASK")
        + hdu_bytes(variance, False, extname="VARIANCE")
    )


def _parse_value(raw: str):
    raw = raw.split(" /")[0].strip() if not raw.strip().startswith("'") else raw.strip()
    if raw.startswith("'"):
        end = raw.find("'", 1)
        while end != -1 and end + 1 < len(raw) and raw[end + 1] == "'":
            end = raw.find("'", end + 2)
        return raw[1:end].replace("''", "'").rstrip()
    if raw in ("T", "F"):
        return raw == "T"
    try:
        return int(raw)
    except ValueError:
        try:
            return float(raw.replace("D", "E"))
        except ValueError:
            return raw


def read_header(f) -> dict | None:
    """Read header cards up to END (whole blocks); None at end of file."""
    cards = {}
    started = False
    while True:
        block = f.read(BLOCK)
        if not block and not started:
            return None
        if len(block) < BLOCK:
            raise ValueError("the file is cut short")
        started = True
        for i in range(0, BLOCK, CARD):
            card = block[i:i + CARD].decode("ascii", "replace")
            key = card[:8].strip()
            if key == "END":
                return cards
            if card[8:10] == "= ":
                cards[key] = _parse_value(card[10:])


def data_size(h: dict) -> int:
    """Bytes of the data that follow a header, without padding."""
    axes = [h.get(f"NAXIS{k}", 0) for k in range(1, h.get("NAXIS", 0) + 1)]
    return abs(h.get("BITPIX", 8)) // 8 * h.get("GCOUNT", 1) * (h.get("PCOUNT", 0) + math.prod(axes)) if axes else 0


def padded(n: int) -> int:
    return n + (-n) % BLOCK


def physical(h: dict, stored: np.ndarray) -> np.ndarray:
    """Pixel values that stored numbers stand for, by the header's BSCALE, BZERO and BLANK.

    Integers that are only shifted by a whole number, as unsigned ones are, stay integers.
    """
    scale, zero, blank = h.get("BSCALE", 1), h.get("BZERO", 0), h.get("BLANK")
    whole = stored.dtype.kind in "iu"
    if whole and blank is None and scale == 1 and zero == int(zero):
        return stored.astype(np.int64) + int(zero) if zero else stored
    if not whole and scale == 1 and zero == 0:
        return stored
    values = zero + scale * stored.astype(np.float64)
    if whole and blank is not None:
        values[stored == blank] = np.nan
    return values


def open_input(path: str):
    fs, p = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    return fs.open_input_stream(p, compression=None)


def open_output(path: str):
    fs, p = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    parent = p.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)
    return fs.open_output_stream(p, compression=None)


def open_random(path: str):
    fs, p = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    return fs.open_input_file(p)


def hdu_index(f) -> list[tuple[str, dict, int]]:
    """(name, header, data offset) of every HDU, seeking past the data; the first one is ``primary`` unless it has a name."""
    f.seek(0)
    if f.read(9) != b"SIMPLE  =":
        raise ValueError("not a FITS file")
    f.seek(0, 2)
    size = f.tell()
    f.seek(0)
    out = []
    while f.tell() < size and (h := read_header(f)) is not None:
        off = f.tell()
        if off + data_size(h) > size:
            raise ValueError("the file is cut short")
        out.append((str(h.get("EXTNAME", f"HDU{len(out)}" if out else "primary")).strip().lower(), h, off))
        f.seek(min(size, off + padded(data_size(h))))
    return out


def exposure_planes(f) -> tuple[dict, dict[str, tuple[dict, int]]]:
    """Header of an exposure and, by name, header and data offset of its image, mask and variance.

    Planes are found by EXTNAME in any order; an image without a name is the
    primary one.  Cards of the image's own header come before the primary
    header's.  Raises ValueError, saying why, unless all three are there and have
    one shape.
    """
    found = hdu_index(f)
    planes = {name: (h, off) for name, h, off in reversed(found)}
    if "image" not in planes and found[0][1].get("NAXIS", 0):
        planes["image"] = found[0][1:]
    for name in PLANES:
        if name not in planes or planes[name][0].get("NAXIS") != 2:
            raise ValueError(f"no {name} plane")
    if len({(planes[n][0]["NAXIS1"], planes[n][0]["NAXIS2"]) for n in PLANES}) > 1:
        raise ValueError("planes differ in shape")
    return found[0][1] | planes["image"][0], {n: planes[n] for n in PLANES}


def read_exposure_bands(f, band_rows: int = 32) -> Iterator[tuple[dict, int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Stream an open exposure file as (header, y0, h, image, mask, variance) bands of rows.

    HDU offsets are found first by seeking past the data; each band then
    reads ``band_rows`` rows of every plane, so memory stays at one band.
    """
    header, planes = exposure_planes(f)
    rows, cols = planes["image"][0]["NAXIS2"], planes["image"][0]["NAXIS1"]
    for y0 in range(0, rows, band_rows):
        hh = min(band_rows, rows - y0)
        out = []
        for h, off in planes.values():
            dt = np.dtype(DTYPES[h["BITPIX"]])
            f.seek(off + y0 * cols * dt.itemsize)
            out.append(physical(h, np.frombuffer(f.read(hh * cols * dt.itemsize), dtype=dt).reshape(hh, cols)))
        yield header, y0, hh, *out


def read_planes(path: str) -> tuple[dict, dict[str, np.ndarray]]:
    """Whole planes of a (small) exposure file by name; for tests and round-trip checks."""
    with open_random(path) as f:
        header, _, _, *planes = next(read_exposure_bands(f, 1 << 30))
    return header, dict(zip(PLANES, planes, strict=True))
