"""Z-order keys, key parsing and payload descriptors as Spark column expressions.

A tile's key is ``(image_id, zkey)``. ``zkey`` interleaves the bits of the
cell's row and column with the row bit higher:
``z = sum(rowbit(i) * 2^(2i+1) + colbit(i) * 2^(2i))``. Both coordinates may
use 31 bits, so keys fit a signed 64-bit long. Everything here is a built-in
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -2147483648
INT32_MAX = 2147483647

# Masks of the classic "spread bits" sequence for 32-bit values in 64 bits.
_SPREAD = [(16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
           (2, 0x3333333333333333), (1, 0x5555555555555555)]

# The inverse sequence: gather every other bit back into the low 32 bits.
_COMPACT = [(1, 0x3333333333333333), (2, 0x0F0F0F0F0F0F0F0F), (4, 0x00FF00FF00FF00FF),
            (8, 0x0000FFFF0000FFFF), (16, 0x00000000FFFFFFFF)]

ASCII_SPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _spread(v: Column) -> Column:
    v = v.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    for shift, mask in _SPREAD:
        v = v.bitwiseOR(F.shiftleft(v, shift)).bitwiseAND(F.lit(mask))
    return v


def _compact(v: Column) -> Column:
    v = v.bitwiseAND(F.lit(0x5555555555555555))
    for shift, mask in _COMPACT:
        v = v.bitwiseOR(F.shiftright(v, shift)).bitwiseAND(F.lit(mask))
    return v


def z_order(row, col) -> Column:
    """Morton key of a grid cell, row bit higher; null for null input, an error for negatives."""
    r, c = _col(row), _col(col)
    z = F.shiftleft(_spread(r), 1).bitwiseOR(_spread(c))
    return (F.when(r.isNull() | c.isNull(), F.lit(None).cast("long"))
            .when((r < 0) | (c < 0) | (r > INT32_MAX) | (c > INT32_MAX),
                  F.raise_error(F.lit("z_order: coordinates must lie in 0..2147483647"))
                  .cast("long"))
            .otherwise(z))


def z_code(row: int, col: int) -> int:
    """Morton key of one grid cell as a plain number."""
    return sum(((row >> i) & 1) << (2 * i + 1) | ((col >> i) & 1) << (2 * i) for i in range(31))


def z_ranges(rows: tuple[int, int], cols: tuple[int, int], most: int = 16) -> list[tuple[int, int]]:
    """About ``most`` ranges of keys that cover a rectangle of cells, all bounds included.

    The grid is quartered again and again. Quarters inside the rectangle are one range each;
    those on its edge are quartered further while there are few of them, then cut to the keys
    between their first and last cell in the rectangle.
    """
    size = 1 << max(rows[1], cols[1], 1).bit_length()
    edge, ranges = [(0, 0)], []
    while edge:
        split = size > 1 and len(edge) + len(ranges) <= most
        further = []
        for r, c in edge:
            top, left = max(r, rows[0]), max(c, cols[0])
            bottom, right = min(r + size - 1, rows[1]), min(c + size - 1, cols[1])
            if top > bottom or left > right:
                continue
            whole = (bottom - top + 1) * (right - left + 1) == size * size
            if whole or not split:
                ranges.append((z_code(top, left), z_code(bottom, right)))
            else:
                half = size // 2
                further += [(r, c), (r, c + half), (r + half, c), (r + half, c + half)]
        edge, size = further, size // 2
    joined: list[tuple[int, int]] = []
    for low, high in sorted(ranges):
        if joined and low <= joined[-1][1] + 1:
            joined[-1] = (joined[-1][0], max(high, joined[-1][1]))
        else:
            joined.append((low, high))
    return joined


def z_row(zkey) -> Column:
    """Grid row of a non-negative key: its odd bits."""
    return _compact(F.shiftright(_col(zkey).cast("long"), 1))


def z_col(zkey) -> Column:
    """Grid column of a non-negative key: its even bits."""
    return _compact(_col(zkey).cast("long"))


def parse_request_key(key_text) -> Column:
    """Parse a key as sent in a get request; null when it is not valid.

    Valid text, after trimming ASCII white space at both ends, is an optional
    '+' followed by ASCII digits (leading zeros allowed) with value at most
    2147483647.
    """
    t = F.btrim(_col(key_text), F.lit(ASCII_SPACE))
    digits = F.regexp_extract(t, r"^\+?0*([0-9]{1,10})\z", 1)
    v = F.when(digits != "", digits.try_cast("long"))
    return F.when(v <= INT32_MAX, v)


def file_name(path) -> Column:
    """The text after the last '/' of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)\z", 1)


def name_key_text(name) -> Column:
    """The signed decimal before the first '_' of a file name, or '' when there is none."""
    return F.regexp_extract(_col(name), r"^([+-]?[0-9]+)_", 1)


def key_from_name(name) -> Column:
    """The tile key in a file name: the integer before the first '_' (64-bit), else null."""
    return F.when(name_key_text(name) != "", name_key_text(name).try_cast("long"))


def name_key_status(name) -> tuple[Column, Column]:
    """(status, zkey) of a tile file name: 'bad_name', 'out_of_range' or 'stored'."""
    text = name_key_text(name)
    sign_neg = text.startswith("-")
    digits = F.regexp_replace(F.regexp_replace(text, r"^[+-]", ""), r"^0+", "")
    value = F.when(F.length(digits) <= 18, F.concat(F.when(sign_neg, "-").otherwise(""),
                                                     F.when(digits == "", "0").otherwise(digits))
                   .try_cast("long"))
    in_range = value.isNotNull() & value.between(INT32_MIN, INT32_MAX)
    status = (F.when(text == "", "bad_name")
              .when(~in_range, "out_of_range")
              .otherwise("stored"))
    return status, F.when(status == "stored", value)


def valid_store_key(image_id="image_id", zkey="zkey") -> Column:
    """A put is storable when image_id is set and zkey lies in 0..2147483647."""
    z = _col(zkey)
    return _col(image_id).isNotNull() & z.isNotNull() & z.between(0, INT32_MAX)


def normalise_format(fmt) -> Column:
    """Trim and lower-case a requested tile format; 'jpeg' reads as 'jpg' and null as 'jpg'."""
    f = F.lower(F.regexp_replace(_col(fmt), r"^\s+|\s+$", ""))
    return F.when(_col(fmt).isNull(), "jpg").when(f == "jpeg", "jpg").otherwise(f)


def n_bytes(payload="payload") -> Column:
    """Byte length of a binary column (0 for empty)."""
    return F.length(_col(payload))


def md5_hex(payload="payload") -> Column:
    """Lower-case hex MD5 of a binary column."""
    return F.md5(_col(payload))


def content_id(payload="payload") -> Column:
    """SHA-256 of the bytes as 32 raw bytes: equality of content without shuffling the
    bytes themselves."""
    return F.unhex(F.sha2(_col(payload), 256))


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def safe_folder_name(image_id) -> Column:
    """image_id as a folder name: unchanged when it is only ASCII letters, digits, '-', '_' and
    '.', otherwise every other UTF-8 byte percent-encoded ('%' and two upper-case hex digits).
    The names '.' and '..' are encoded too, so no id can point outside its folder."""
    s = _col(image_id)
    plain = s.rlike(r"^[A-Za-z0-9._-]+\z") & ~s.isin(".", "..")
    dots = F.regexp_replace(s, r"\.", "%2E")
    return (F.when(plain, s)
            .when(s.isin(".", ".."), dots)
            .otherwise(_percent_encode(F.hex(F.encode(s, "UTF-8")))))


def file_stem(image_id: str) -> str:
    """What :func:`safe_folder_name` gives, for code that handles one name at a time."""
    if image_id in (".", ".."):
        return image_id.replace(".", "%2E")
    return re.sub(rb"[^A-Za-z0-9._-]", lambda m: b"%%%02X" % m[0][0], image_id.encode()).decode()


# Hex codes of the bytes kept literal: '-', '.', '0'-'9', 'A'-'Z', '_', 'a'-'z'.
_SAFE_BYTE = r"^(2D|2E|3[0-9]|4[1-9A-F]|5[0-9A]|5F|6[1-9A-F]|7[0-9A])\z"


def _percent_encode(h: Column) -> Column:
    n = (F.length(h) / 2).cast("int")

    def one(i):
        pair = F.substring(h, 2 * i - 1, 2)
        return F.when(pair.rlike(_SAFE_BYTE), F.decode(F.unhex(pair), "US-ASCII")).otherwise(
            F.concat(F.lit("%"), pair))

    return F.when(n == 0, F.lit("")).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), one), ""))
