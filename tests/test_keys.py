"""Z-order keys, their inverse, and key parsing."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessella.functions.keys import (key_from_name, name_key_status, parse_request_key,
                                     safe_folder_name, z_col, z_order, z_row)


def morton(row: int, col: int) -> int:
    z = 0
    for i in range(31):
        z |= ((row >> i) & 1) << (2 * i + 1) | ((col >> i) & 1) << (2 * i)
    return z


GRID_4X4 = [[0, 1, 4, 5], [2, 3, 6, 7], [8, 9, 12, 13], [10, 11, 14, 15]]
VECTORS = [(7, 7, 63), (0, 8, 64), (4, 10, 100), (8, 0, 128), (15, 15, 255), (0, 16, 256),
           (16, 0, 512), (0, 1, 1), (1, 0, 2), (2147483647, 2147483647, 4611686018427387903)]


def test_z_order_vectors(spark):
    cells = [(r, c, GRID_4X4[r][c]) for r in range(4) for c in range(4)] + VECTORS
    df = spark.createDataFrame(cells, "r long, c long, z long")
    got = df.select("z", z_order("r", "c").alias("k"), z_row("z").alias("rr"),
                    z_col("z").alias("cc"), "r", "c").collect()
    for row in got:
        assert row["k"] == row["z"]
        assert (row["rr"], row["cc"]) == (row["r"], row["c"])


def test_z_order_null_and_negative(spark):
    df = spark.createDataFrame([(None, 3)], "r int, c int")
    assert df.select(z_order("r", "c")).first()[0] is None
    bad = spark.createDataFrame([(-1, 3)], "r int, c int")
    with pytest.raises(Exception):
        bad.select(z_order("r", "c")).collect()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2**31 - 1), st.integers(0, 2**31 - 1)),
                min_size=1, max_size=40, unique=True))
def test_z_order_is_injective_and_inverts(spark, cells):
    df = spark.createDataFrame(cells, "r long, c long")
    got = df.select("r", "c", z_order("r", "c").alias("z")).select(
        "r", "c", "z", z_row("z").alias("rr"), z_col("z").alias("cc")).collect()
    assert len({g["z"] for g in got}) == len(cells)
    for g in got:
        assert g["z"] == morton(g["r"], g["c"])
        assert (g["rr"], g["cc"]) == (g["r"], g["c"])


# Key text as clients send it, including malformed values made up for this test.
REQUEST_KEYS = [
    ("10", 10), ("0010", 10), (" 208 ", 208), ("2\n", 2), ("\t+8\r\n", 8), ("+0", 0),
    ("2147483647", 2147483647), ("00002147483647", 2147483647), ("2147483648", None),
    ("99999999999999999999", None), ("", None), (None, None), ("ten", None), ("1e3", None),
    ("0x1f", None), ("-3", None), ("８４", None), ("+", None), ("1 2", None),
    ("12\u2028", None), ("12\u00a0", None), ("\v12", None),
]


def test_parse_request_key(spark):
    df = spark.createDataFrame(REQUEST_KEYS, "t string, want long")
    for row in df.select("want", parse_request_key("t").alias("got")).collect():
        assert row["got"] == row["want"]


NAMES = [
    ("010_a_b.png", 10, "stored"), ("+8_a.png", 8, "stored"), ("_6.png", None, "bad_name"),
    ("bad.png", None, "bad_name"), ("12 _img.png", None, "bad_name"),
    ("-3_img.png", -3, "stored"), ("4294967296_img.png", 4294967296, "out_of_range"),
    ("99999999999999999999_x.png", None, "out_of_range"), ("7_img.PNG", 7, "stored"),
]


def test_keys_from_names(spark):
    df = spark.createDataFrame(NAMES, "name string, key long, status string")
    status, zkey = name_key_status(F.col("name"))
    for row in df.select("key", "status", key_from_name("name").alias("k"),
                         status.alias("s"), zkey.alias("z")).collect():
        assert row["k"] == row["key"]
        assert row["s"] == row["status"]
        assert row["z"] == (row["key"] if row["status"] == "stored" else None)


def test_safe_folder_name(spark):
    ids = [("scn-1.a_b", "scn-1.a_b"), ("a b", "a%20b"), ("ü/x", "%C3%BC%2Fx"),
           ("..", "%2E%2E"), ("a%b", "a%25b")]
    df = spark.createDataFrame(ids, "i string, want string")
    for row in df.select("want", safe_folder_name("i").alias("got")).collect():
        assert row["got"] == row["want"]
