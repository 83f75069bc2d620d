"""Small pure-Python decoders used only to check the JVM codecs against an independent
implementation: LZF chunk streams and 8-bit, non-interlaced PNG."""

from __future__ import annotations

import struct
import zlib


def lzf_decompress(data: bytes) -> bytes | None:
    """Decode a 'ZV' chunk stream; None when it is malformed or truncated."""
    out = bytearray()
    i = 0
    while i < len(data):
        if i + 5 > len(data) or data[i:i + 2] != b"ZV":
            return None
        kind, length = data[i + 2], struct.unpack(">H", data[i + 3:i + 5])[0]
        if kind == 0:
            chunk = data[i + 5:i + 5 + length]
            if len(chunk) != length:
                return None
            out += chunk
            i += 5 + length
        elif kind == 1:
            if i + 7 > len(data):
                return None
            raw_len = struct.unpack(">H", data[i + 5:i + 7])[0]
            block = data[i + 7:i + 7 + length]
            if len(block) != length:
                return None
            decoded = _lzf_block(block, raw_len)
            if decoded is None:
                return None
            out += decoded
            i += 7 + length
        else:
            return None
    return bytes(out)


def _lzf_block(block: bytes, raw_len: int) -> bytes | None:
    out = bytearray()
    ip = 0
    while ip < len(block):
        ctrl = block[ip]
        ip += 1
        if ctrl < 32:
            run = block[ip:ip + ctrl + 1]
            if len(run) != ctrl + 1:
                return None
            out += run
            ip += ctrl + 1
        else:
            length = ctrl >> 5
            if length == 7:
                if ip >= len(block):
                    return None
                length += block[ip]
                ip += 1
            if ip >= len(block):
                return None
            ref = len(out) - ((ctrl & 0x1F) << 8) - block[ip] - 1
            ip += 1
            if ref < 0:
                return None
            for _ in range(length + 2):
                out.append(out[ref])
                ref += 1
    return bytes(out) if len(out) == raw_len else None


def png_decode(data: bytes) -> tuple[int, int, int, bytes] | None:
    """(width, height, channels, stored-order pixels) of an 8-bit PNG, else None."""
    if data[:8] != b"\x89PNG\r\n\x1a\n":
        return None
    i, idat, head = 8, b"", None
    while i + 8 <= len(data):
        n, kind = struct.unpack(">I4s", data[i:i + 8])
        body = data[i + 8:i + 8 + n]
        if kind == b"IHDR":
            head = struct.unpack(">IIBBBBB", body)
        elif kind == b"IDAT":
            idat += body
        elif kind == b"IEND":
            break
        i += 12 + n
    if head is None:
        return None
    w, h, depth, colour, _, _, interlace = head
    samples = {0: 1, 2: 3, 4: 2, 6: 4}.get(colour)
    if depth != 8 or interlace or samples is None:
        return None
    try:
        raw = zlib.decompress(idat)
    except zlib.error:
        return None
    stride = w * samples
    if len(raw) < h * (stride + 1):
        return None
    rows, prev = [], bytearray(stride)
    for y in range(h):
        f = raw[y * (stride + 1)]
        line = bytearray(raw[y * (stride + 1) + 1:(y + 1) * (stride + 1)])
        for x in range(stride):
            a = line[x - samples] if x >= samples else 0
            b = prev[x]
            c = prev[x - samples] if x >= samples else 0
            if f == 1:
                line[x] = (line[x] + a) & 255
            elif f == 2:
                line[x] = (line[x] + b) & 255
            elif f == 3:
                line[x] = (line[x] + (a + b) // 2) & 255
            elif f == 4:
                p = a + b - c
                pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
                line[x] = (line[x] + pred) & 255
        rows.append(bytes(line))
        prev = line
    px = b"".join(rows)
    if samples == 1:
        return w, h, 1, px
    out = bytearray()
    for k in range(0, len(px), samples):
        if samples == 3:
            r, g, b = px[k:k + 3]
            out += bytes((b, g, r))
        elif samples == 4:
            r, g, b, al = px[k:k + 4]
            out += bytes((b, g, r, al))
        else:
            gray, al = px[k:k + 2]
            out += bytes((gray, gray, gray, al))
    return w, h, 4 if samples in (2, 4) else 3, bytes(out)
