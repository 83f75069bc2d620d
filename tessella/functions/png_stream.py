"""PNG files written and read one band of rows at a time, for images of any size.

Pixels are 8-bit arrays of rows x columns x channels in stored order: gray, BGR or BGRA. Each row
is stored as its difference to the one above, which numpy takes and undoes for a whole band.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
#: PNG's colour types by number of channels, and the order of samples in a file.
COLOUR_TYPES = {1: 0, 3: 2, 4: 6}
FILE_ORDER = {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}
UP = 2
CHUNK_BYTES = 1 << 20


def _chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))


def write_png(out, width: int, height: int, channels: int, bands: Iterable[np.ndarray]) -> None:
    """Writes an image whose rows come in bands from top to bottom."""
    out.write(SIGNATURE + _chunk(b"IHDR", struct.pack(
        ">IIBBBBB", width, height, 8, COLOUR_TYPES[channels], 0, 0, 0)))
    packer, above, rows = zlib.compressobj(), np.zeros((1, width * channels), np.uint8), 0
    for band in bands:
        own = band[:, :, FILE_ORDER[channels]].reshape(len(band), width * channels)
        lines = np.full((len(band), 1 + width * channels), UP, np.uint8)
        own = np.vstack([above, own])
        lines[:, 1:] = own[1:] - own[:-1]
        above, rows = own[-1:], rows + len(band)
        if packed := packer.compress(lines.tobytes()):
            out.write(_chunk(b"IDAT", packed))
    if rows != height:
        raise ValueError(f"{rows} rows for an image of {height}")
    out.write(_chunk(b"IDAT", packer.flush()) + _chunk(b"IEND", b""))


def _image_data(source) -> Iterator[bytes]:
    """The contents of a file's image data chunks, in pieces of bounded size; checks all of them."""
    while True:
        size, kind = struct.unpack(">I4s", source.read(8))
        checksum = zlib.crc32(kind)
        while size:
            piece = source.read(min(size, CHUNK_BYTES))
            if not piece:
                raise ValueError("the file ends within a chunk")
            size, checksum = size - len(piece), zlib.crc32(piece, checksum)
            if kind == b"IDAT":
                yield piece
        if struct.unpack(">I", source.read(4))[0] != checksum:
            raise ValueError("a chunk's checksum is wrong")
        if kind == b"IEND":
            return


def read_png(source) -> tuple[int, int, int, Iterator[np.ndarray]]:
    """Width, height, channels and bands of a file that :func:`write_png` has written."""
    if source.read(8) != SIGNATURE:
        raise ValueError("not a PNG file")
    head = source.read(25)
    width, height, depth, colour = struct.unpack(">IIBB", head[8:18])
    channels = {v: k for k, v in COLOUR_TYPES.items()}[colour]

    def bands() -> Iterator[np.ndarray]:
        unpacker, rest, above, rows = zlib.decompressobj(), b"", 0, 0
        line = 1 + width * channels
        for piece in _image_data(source):
            while piece:
                data = rest + unpacker.decompress(piece, max(CHUNK_BYTES, line))
                piece, full = unpacker.unconsumed_tail, len(data) // line * line
                rest = data[full:]
                if full:
                    lines = np.frombuffer(data, np.uint8, full).reshape(-1, line)
                    if (lines[:, 0] != UP).any():
                        raise ValueError("rows are stored in another way")
                    own = np.add.accumulate(lines[:, 1:], axis=0, dtype=np.uint8) + np.uint8(above)
                    above, rows = own[-1], rows + len(own)
                    yield own.reshape(-1, width, channels)[:, :, FILE_ORDER[channels]]
        if rows != height or rest:
            raise ValueError(f"{rows} rows in an image of {height}")

    return width, height, channels, bands()
