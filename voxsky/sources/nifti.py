"""NIfTI-1 volumes (``.nii`` / ``.nii.gz``): a minimal encoder and a streaming
decoder following the NIfTI-1 header layout (348-byte header, data at
``vox_offset``, x fastest).

Gzip files cannot be split, so a task opens one file and streams it volume
by volume; only one 3-D volume is in memory at a time.
"""

from __future__ import annotations

import gzip
import struct
from collections.abc import Iterator

import numpy as np

from voxsky.sources.fits import open_output, open_random

# NIfTI-1 datatype codes and their little-endian NumPy types.
DATATYPES = {2: "<u1", 4: "<i2", 8: "<i4", 16: "<f4", 64: "<f8", 256: "<i1", 512: "<u2", 768: "<u4", 1024: "<i8", 1280: "<u8"}
CODES = {np.dtype(v): k for k, v in DATATYPES.items()}
HEADER_SIZE = 348
VOX_OFFSET = 352


def encode_header(shape: tuple[int, ...], dtype: np.dtype, affine: np.ndarray, pixdim: tuple[float, float, float] | None = None) -> bytes:
    """A NIfTI-1 single-file header (sform carries the voxel-to-world affine)."""
    dt = np.dtype(dtype).newbyteorder("<")
    dim = [len(shape)] + list(shape) + [1] * (7 - len(shape))
    if pixdim is None:
        pixdim = tuple(float(np.linalg.norm(affine[:3, i])) for i in range(3))
    pix = [1.0, *pixdim] + [1.0] * 4
    h = bytearray(HEADER_SIZE)
    struct.pack_into("<i", h, 0, HEADER_SIZE)
    struct.pack_into("<8h", h, 40, *dim)
    struct.pack_into("<h", h, 70, CODES[dt])
    struct.pack_into("<h", h, 72, dt.itemsize * 8)
    struct.pack_into("<8f", h, 76, *pix)
    struct.pack_into("<f", h, 108, float(VOX_OFFSET))
    struct.pack_into("<f", h, 112, 1.0)
    struct.pack_into("<f", h, 116, 0.0)
    struct.pack_into("<B", h, 123, 10 | 8)  # xyzt_units: mm and seconds
    struct.pack_into("<h", h, 252, 0)
    struct.pack_into("<h", h, 254, 2)
    for i, off in enumerate((280, 296, 312)):
        struct.pack_into("<4f", h, off, *[float(v) for v in affine[i, :4]])
    h[344:348] = b"n+1\0"
    return bytes(h) + b"\0\0\0\0"


def write_volume(path: str, data: np.ndarray, affine: np.ndarray, compress: bool = True) -> None:
    """Write a 3-D or 4-D array (indexed [x, y, z(, t)]) as one NIfTI file."""
    dt = data.dtype.newbyteorder("<")
    payload = encode_header(data.shape, dt, affine) + np.asfortranarray(data.astype(dt, copy=False)).tobytes(order="F")
    with open_output(path) as out:
        out.write(gzip.compress(payload, compresslevel=6) if compress else payload)


def parse_header(h: bytes) -> dict:
    """Fields of a header in either byte order."""
    order = next((o for o in "<>" if len(h) == HEADER_SIZE and struct.unpack_from(f"{o}i", h, 0)[0] == HEADER_SIZE), None)
    if order is None:
        raise ValueError("not a NIfTI-1 file")
    dim = struct.unpack_from(f"{order}8h", h, 40)
    code = struct.unpack_from(f"{order}h", h, 70)[0]
    if code not in DATATYPES or not 1 <= dim[0] <= 7 or min(dim[1:1 + dim[0]]) < 1:
        raise ValueError(f"unknown data type {code} or shape {dim}")
    vox = int(struct.unpack_from(f"{order}f", h, 108)[0])
    slope, inter = struct.unpack_from(f"{order}2f", h, 112)
    srow = [struct.unpack_from(f"{order}4f", h, off) for off in (280, 296, 312)]
    affine = np.vstack([np.array(srow, dtype=np.float64), [0.0, 0.0, 0.0, 1.0]])
    pix = struct.unpack_from(f"{order}8f", h, 76)
    return {
        "shape": tuple(int(d) for d in dim[1:1 + dim[0]]),
        "dtype": np.dtype(DATATYPES[code]).newbyteorder(order),
        "vox_offset": vox,
        "slope": slope,
        "inter": inter,
        "affine": affine,
        "pixdim": pix[1:4],
    }


def open_content(raw):
    """A stream over an open file, unpacked if its first bytes are those of gzip."""
    head = raw.read(2)
    raw.seek(0)
    return gzip.GzipFile(fileobj=raw) if head == b"\x1f\x8b" else raw


def read_header(path: str) -> dict:
    with open_random(path) as raw:
        return parse_header(open_content(raw).read(HEADER_SIZE))


def iter_volumes(path: str) -> Iterator[tuple[dict, int, np.ndarray]]:
    """Volumes of a file, see :func:`volumes_of`."""
    with open_random(path) as raw:
        yield from volumes_of(raw)


def volumes_of(raw) -> Iterator[tuple[dict, int, np.ndarray]]:
    """Yield (header, volume index, 3-D array [x, y, z]) one volume at a time from an open file.

    Stored numbers are scaled as the header says.  Raises ValueError, OSError,
    EOFError or zlib.error where the file is damaged or ends early; for packed
    files that may show only after the last volume.
    """
    f = open_content(raw)
    hdr = parse_header(f.read(HEADER_SIZE))
    f.read(max(0, hdr["vox_offset"] - HEADER_SIZE))
    shape = hdr["shape"]
    nx, ny, nz = (list(shape) + [1, 1, 1])[:3]
    nt = shape[3] if len(shape) > 3 else 1
    n = nx * ny * nz
    dt = hdr["dtype"]
    scale = np.isfinite(hdr["slope"]) and hdr["slope"] != 0.0 and (hdr["slope"] != 1.0 or hdr["inter"] != 0.0)
    for t in range(nt):
        buf = f.read(n * dt.itemsize)
        if len(buf) < n * dt.itemsize:
            raise ValueError("the file is cut short")
        vol = np.frombuffer(buf, dtype=dt).reshape((nx, ny, nz), order="F")
        if scale:
            vol = vol * float(hdr["slope"]) + float(hdr["inter"])
        yield hdr, t, vol
    while f.read(1 << 20):
        pass  # to the end, where gzip keeps its checksum


def read_volume(path: str) -> tuple[dict, np.ndarray]:
    """The whole array of a (small) file; for tests and round-trip checks."""
    vols = [v for _, _, v in iter_volumes(path)]
    hdr = read_header(path)
    arr = np.stack(vols, axis=-1) if len(hdr["shape"]) > 3 else vols[0]
    return hdr, arr
