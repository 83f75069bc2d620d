"""Repeated stretches, shared lines and broken conversations, each against a plain version.

All texts and chat turns in this file are made up for the tests.
"""

from __future__ import annotations

import functools
import hashlib
import os
import random
import re
import sys

import numpy as np
import pyarrow as pa
import pytest

from tessella.llm import conversations, line_dedup, periodic_runs
from tests.helpers import duck, rows_of, sql_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every stretch of each period, by comparing all words at that distance."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            own = words[at:at + length]
            if length >= max(6, 4 * q) and not any(own[p:] == own[:-p] for p in range(1, q)):
                found.append((at, length, q))
            at = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    lost = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in lost)


def stuck_texts(seed: int, n: int) -> list[str | None]:
    """Made-up texts over few words, in which pieces are often repeated."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", " ", "a", "a a a a a a", "\ta a a a a a\n", "é É é É é É é É"]
    for _ in range(n):
        words: list[str] = []
        while len(words) < rng.choice([5, 30, 200]):
            piece = [rng.choice("ab") * rng.randint(1, 2) for _ in range(rng.choice([1, 2, 3, 7, 20]))]
            words += piece * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append(rng.choice(["", "\n "]) + rng.choice([" ", "  ", "\r\n"]).join(words))
    return texts


@pytest.mark.parametrize("seed", range(3))
def test_runs_equal_plain_search(seed):
    texts = stuck_texts(seed, 150)
    runs, collapsed = periodic_runs.runs_of_texts(pa.array(texts))
    total = 0
    for text, own, left in zip(texts, runs.to_pylist(), collapsed.to_pylist(), strict=True):
        words = WORD.findall(text or "")
        expected = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in own] == expected, text
        assert left == plain_collapse(words, expected)
        total += len(expected)
    assert total > 100


def test_long_texts_of_one_word_take_little_time():
    text = "so " * 300_000 + "on " + "and so on " * 100_000
    runs, collapsed = periodic_runs.runs_of_texts(pa.array([text]))
    assert [tuple(r.values()) for r in runs.to_pylist()[0]] == [(0, 300_000, 1), (299_999, 300_002, 3)]
    assert collapsed.to_pylist() == ["so on and"]


def test_run_report_takes_the_strongest_run(spark):
    rows = [(1, "x " + "a b " * 4 + "c " * 6, 0), (2, "one two", 0), (3, None, 0), (2, "one  two", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(periodic_runs.run_report(docs).collect())
    assert [r.n_runs for r in got] == [2, 0, 0, 0]
    assert (got[0].start, got[0].length, got[0].period, got[0].exponent_milli) == (9, 6, 1, 6000)
    assert got[0].runs_sha256 == hashlib.sha256(b"1,8,2\n9,6,1\n").hexdigest()
    assert got[0].collapsed_sha256 == hashlib.sha256(b"x a b c").hexdigest()
    assert got[1][1:] == got[2][1:] and got[1].start is None
    assert periodic_runs.run_report(docs.limit(0)).collect() == []


def test_shared_lines_go_from_all_documents_but_the_last(spark):
    menu, short = "Home - News - Contact - Imprint - Privacy", "Home"
    rows = [(k, f"{short}\n  {menu.upper() if k % 2 else menu}\t\nown {k}\n{menu}", "x") for k in range(5)]
    rows += [(9, None, "x"), (8, "", "x"), (7, "\n", "x"), (None, menu, "x"), (2, "own 2", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    got = line_dedup.drop_shared_lines(docs).collect()
    assert len(got) == len(rows)
    by_id = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got if r.text != "own 2"}
    assert by_id[0] == ("Home\nown 0", 4, 2) and by_id[3] == ("Home\nown 3", 4, 2)
    assert by_id[4] == (rows[4][1], 4, 0)
    assert by_id[9] == by_id[8] == ("", 1, 0) and by_id[7] == ("\n", 2, 0)
    assert by_id[None] == (menu, 1, 0)
    assert line_dedup.drop_shared_lines(docs.where("doc_id < 4"), least_documents=5).where(
        "n_dropped > 0").count() == 0
    assert line_dedup.drop_shared_lines(docs.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("commonest", [3, line_dedup.COMMONEST])
def test_shared_lines_equal_sql(spark, data_root, folder, commonest, monkeypatch):
    monkeypatch.setattr(line_dedup, "COMMONEST", commonest)
    tables = os.path.join(data_root, folder)
    if not os.path.isdir(tables):
        pytest.skip("this set of tables isn't there")
    names, expected = sql_rows(duck(tables), line_dedup.SHARED_LINES_SQL)
    got = line_dedup.documents_without_shared_lines(spark, tables)
    assert got.columns == names and rows_of(got) == expected


def plain_repair(codes: bytes) -> tuple[int, str]:
    """The cheapest edits by trying all of them, the ASCII-least string among equals."""
    following = {"": "su", "s": "u", "u": "a", "a": "u"}

    @functools.cache
    def best(at: int, last: str, inserts: int) -> tuple[float, str]:
        tries = [(0, "")] if at == len(codes) and last in ("", "a") else [(float("inf"), "")]
        if inserts < 3:
            role = following[last][-1]
            cost, rest = best(at, role, inserts + 1)
            tries.append((cost + 5, "I" + rest))
        if at < len(codes):
            role, fault = ".sua"[codes[at] % 4], codes[at] // 4
            cost, rest = best(at + 1, last, 0)
            tries.append((cost + 2, "D" + rest))
            if fault < 2:
                extra = 5 * fault
                if role in following[last]:
                    cost, rest = best(at + 1, role, 0)
                    tries.append((cost + extra, "K" + rest))
                cost, rest = best(at + 1, following[last][-1], 0)
                tries.append((cost + 1 + extra, "R" + rest))
        return min(tries)

    return best(0, "", 0)


def test_edits_equal_trying_all():
    rng = random.Random(7)
    sys.setrecursionlimit(10_000)
    for size in [0, 1, 2, 3, 4, 5, 8, 9, 16, 40] * 30:
        codes = bytes(rng.choice([1, 2, 3, 2, 3, 2, 3, 0, 5, 6, 7, 10, 15]) for _ in range(size))
        moves = list(conversations.tight_edits(codes))
        assert (sum(m.cost for m in moves), "".join(m.edit for m in moves)) == plain_repair(codes)


def test_repair_of_made_up_conversations(spark):
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),                      # sound
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "assistant", "Yes?"),    # a copy
        (3, 0, "system", "Be kind."), (3, 2, "user", "Why?"), (3, 5, "user", "So."),   # two users
        (4, None, None, None), (4, 3, "assistant", "cut o"),                        # nothing left
        (5, 0, "user", "Go."), (5, 1, "assistant", "Ok."), (5, 2, "user", "Go."), (5, 3, "assistant", "Ok."),
    ]
    table = spark.createDataFrame([(*t, 1.0) for t in turns],
                                  "conv_id long, turn long, role string, text string, cost double")
    ids = spark.createDataFrame([(k,) for k in [1, 2, 3, 4, 5, 6, 6]], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair_report(table, ids).collect()}
    text = {1: "user:Hi.\nassistant:Hello.", 2: "user:Hi.\nassistant:Yes?",
            3: "system:Be kind.\nuser:Why?\nassistant:So.", 4: "", 5: "user:Go.\nassistant:Ok.", 6: ""}
    assert {k: r.repaired_sha256 for k, r in got.items()} == {
        k: hashlib.sha256(t.encode()).hexdigest() for k, t in text.items()}
    assert {k: r.audit for k, r in got.items()} == {1: "KK", 2: "KDK", 3: "KKR", 4: "DD", 5: "KKDD", 6: ""}
    assert [tuple(got[k])[1:7] for k in sorted(got)] == [
        (0, 0, 0, 0, 0, 0), (0, 0, 1, 0, 1, 2), (3, 0, 0, 0, 1, 1), (0, 1, 0, 1, 1, 4),
        (0, 0, 2, 0, 0, 4), (0, 0, 0, 0, 0, 0)]
    assert conversations.repair(table.limit(0)).collect() == []


def test_one_very_long_conversation(spark):
    """Half of all turns in one conversation, one text repeated throughout."""
    turns = spark.range(40_000).selectExpr(
        "if(id % 2 = 0, 0, id) conv_id", "id div 2 turn", "if(id % 4 < 2, 'user', 'assistant') role",
        "if(id % 3 = 0, 'Again.', concat('Turn ', id, '.')) text")
    report = conversations.repair_report(turns, turns)
    long = report.where("conv_id = 0").first()
    assert len(long.audit) >= 20_000 and long.duplicate == -(-20_000 // 3) - 2
    assert report.count() == 20_001
