"""Each corpus operator against a plain version of it, on small rows made up here."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tessella.llm import (byte_pairs, language_scores, licences, nearest_vectors,
                          packing, quality_model, quality_rules, token_counts, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "a", "A  b\tc", "x" * 5000, "Σας ΟΔΟΣ é", "don't  I'LL\n 'S x ",
       "one <|endoftext|> two<|startoftext|>", "\x1c\x1d a\x85b", "same same same same same same",
       "１２３ ²½ 🙂🙂", "aaaa aaaaa " * 40]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, repeated rows and columns whose names clash with the operators' own."""
    rows = [(k, t, 0.5, "x") for k, t in enumerate([*ODD, ODD[5]])] + [(4, "a", 0.5, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, label string")


def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_byte_pairs_equal_the_library_and_decode_back(docs):
    own = library("byte_bpe_50k.json")
    rows = byte_pairs.encode_decode(docs, byte_pairs.read_tokenizer("byte_bpe_50k.json")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        text = ODD[row.doc_id] if row.doc_id < len(ODD) else ODD[5]
        ids = own.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == own.decode(ids, skip_special_tokens=False) == (text or "")


def test_token_counts_equal_the_library(docs):
    own = library("word_bpe_49k.json")
    rows = token_counts.count_tokens(docs, byte_pairs.read_tokenizer("word_bpe_49k.json")).collect()
    for row in rows:
        text = (ODD[row.doc_id] if row.doc_id < len(ODD) else ODD[5]) or ""
        assert row.n_tokens == len(own.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode())


def test_long_words_equal_the_library():
    """Made-up words of up to 100,000 letters, which must not take longer than short ones."""
    own, rng = library("word_bpe_49k.json"), random.Random(5)
    counter = token_counts.TokenCounter(byte_pairs.read_tokenizer("word_bpe_49k.json"))
    words = ["".join(rng.choices(letters, k=n)) for letters in ("ab", "aaab", "etaoinshrdlu", "éaß語")
             for n in (500, 501, 2000, 9999)]
    words += ["a" * 5001, "ha" * 4000, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=100_000))]
    started = time.process_time()
    counts = counter.count(words)
    assert time.process_time() - started < 20
    assert counts == [len(own.encode(w, add_special_tokens=False).ids) for w in words]


def test_packing_holds_every_token_once(docs):
    own = library("byte_bpe_50k.json")
    docs = docs.dropDuplicates(["doc_id"])
    pieces = packing.pack(docs, byte_pairs.read_tokenizer("byte_bpe_50k.json"), 64).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert len(texts) == docs.count()
    for row in docs.collect():
        laid = [i for _, ids in sorted(texts[row.doc_id]) for i in ids]
        assert laid == own.encode(row.text or "", add_special_tokens=False).ids + [1]
    full = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
        full += at == 64
    assert full >= len(sequences) - 1


def test_hilbert_curve_moves_one_step_at_a_time():
    cells = np.array([(a, b, c) for a in range(8) for b in range(8) for c in range(8)])
    path = cells[np.argsort(packing.hilbert_places(cells, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def plain_rules(text: str) -> tuple[int, ...]:
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    runs = defaultdict(list)
    for k in range(len(words) - 2):
        runs[tuple(words[k:k + 3])].append(k)
    repeated = {k + j for at in runs.values() if len(at) > 1 for k in at for j in range(3)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_rules_equal_plain_counts(spark, docs):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["a", "b#", "c", "d|", "\n", "é"]) for _ in range(n))
             for n in range(0, 90, 3)]
    made = spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = quality_rules.rule_ledger(docs.select("doc_id", "text").union(made)).collect()
    known = dict(enumerate([*ODD, ODD[5]])) | {100 + k: t for k, t in enumerate(texts)}
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines,
                r.n_repeat_words) == plain_rules(known[r.doc_id] or "")
    ledger = quality_rules.rule_ledger(made)
    alone = {r.rule: (r.n_failed, r.n_failed_alone)
             for r in quality_rules.ablations(ledger, "v1").collect()}
    masks = [r.failed for r in ledger.collect()]
    for k, rule in enumerate(quality_rules.RULES):
        assert alone.get(rule, (0, 0)) == (sum(m >> k & 1 for m in masks), masks.count(1 << k))


@pytest.mark.parametrize("certainty,least", [(nearest_vectors.CERTAINTY, 0.9), (math.inf, 1)])
def test_nearest_vectors_find_what_brute_force_finds(spark, certainty, least):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((400, 24)).astype(np.float32)
    x[50:90] = x[0]  # a large group of equal vectors
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(7, x[7].tolist())]
    odd = [(900, None), (910, [0.0] * 24), (920, [float("nan")] * 24), (930, [None] * 24), (940, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in nearest_vectors.nearest(
            table, F.col("vec_id") % 10 == 0, certainty=certainty).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = 0
    assert sorted(found) == list(range(0, 400, 10))
    for q, own in found.items():
        near = np.round(unit @ unit[q], 9)
        near[q] = -2
        best = np.lexsort((np.arange(400), -near))[:5]
        hits += len(set(best) & {v for v, _ in own})
        assert all(abs(near[v] - s) < 1e-6 for v, s in own)
    assert hits >= least * 5 * len(found)
    assert nearest_vectors.nearest(table.limit(0), F.col("vec_id") % 10 == 0).collect() == []


def test_recall_on_the_given_vectors(spark, data_root):
    """Measured against all pairs."""
    table = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet")
    rows = table.where("embedding is not null").select("vec_id", "embedding").collect()
    ids, x = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    found = defaultdict(set)
    for r in nearest_vectors.nearest(table, F.col("vec_id") % 50 == 0).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for q in np.flatnonzero(ids % 50 == 0):
        near = x @ x[q]
        near[q] = -2
        hits += len(found[ids[q]] & set(ids[np.argsort(-near)[:5]].tolist()))
    assert hits >= 0.9 * 5 * len(found) and len(found) == (ids % 50 == 0).sum()


def test_language_scores_equal_plain_counts(spark, docs):
    rows = [(1, "a b a b"), (2, "a b c"), (3, None), (4, "")]
    found = {r.doc_id: r for r in language_scores.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = {k: ["", *(t or "").split()] for k, t in rows}
    pairs = Counter(p for w in texts.values() for p in zip(w, w[1:]))
    words, first = Counter(), Counter()
    for (a, b), n in pairs.items():
        words[b] += n
        first[a] += n
    score = lambda p: math.log(pairs[p] / first[p[0]] if pairs[p] > 1 else .4 * words[p[1]] / 7)
    for k, w in texts.items():
        each = [score(p) for p in zip(w, w[1:])]
        assert found[k].n_words == len(each)
        assert found[k].log_score == (pytest.approx(sum(each) / len(each)) if each else None)
    assert language_scores.score_texts(docs).count() == len(ODD) + 1


def test_licence_notices_are_named_and_other_text_is_left(spark, tables):
    corpus = spark.read.parquet(f"{tables}/documents.parquet")
    model = licences.fit_licences(corpus)
    texts = {1: "Some prose.\nReleased under the MIT License.", 2: None, 3: "",
             4: "Licensed under CC BY-NC 4.0.", 5: "the garden under the old house was released"}
    found = licences.scan_licences(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), model).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(1, 1, "mit"), (4, 0, "cc-by-nc")}


def test_wrapped_licence_notices_are_named(spark, tables):
    model = licences.fit_licences(spark.read.parquet(f"{tables}/documents.parquet"))
    mit = """Some prose stands here.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction"""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:"""
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 */"""
    narrow = "The end.\n" + "\n".join("Released under the MIT License.".split())
    ordinary = "we walked to the park and it rained all afternoon while the old dog slept " * 40
    rows = [(1, mit), (2, bsd), (3, gpl), (4, narrow), (4, narrow), (5, ordinary),
            (6, f"{ordinary} Released under the MIT License. {ordinary}")]
    found = licences.scan_licences(
        spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [
        (1, 2, "mit"), (2, 0, "bsd"), (3, 1, "gpl"), (4, 1, "mit"), (4, 1, "mit"),
        (6, 0, "mit")]


def test_notices_of_other_licences_are_unknown(spark, tables):
    model = licences.fit_licences(spark.read.parquet(f"{tables}/documents.parquet"))
    texts = ["This is free and unencumbered software released into the public domain.",
             "Licensed under the Sleepycat License.", "All rights reserved.",
             "She was released from hospital and given permission to drive.",
             "We walked to the park and it rained all afternoon."]
    found = licences.scan_licences(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.family for r in found} == {0: "unknown", 1: "unknown", 2: "proprietary"}


def test_a_licence_scan_scores_each_passage_once(spark):
    docs = spark.createDataFrame([(1, "We walked to the park.")], "doc_id long, text string")
    scan = licences.scan_licences(docs, licences.fit_licences(docs))
    plan = scan._jdf.queryExecution().optimizedPlan().toString().splitlines()
    # One each for features, sums, probabilities and their array.
    assert max(line.count("UDF(") for line in plan if "Filter" in line) == 4


def test_words_of_licences_have_no_marks_around_them(spark):
    texts = spark.createDataFrame([("-a- b.- .c d-e 2.0. -- (F.)",)], "text string")
    assert texts.select(licences.words_of(F.col("text"))).first()[0] == ["a", "b", "c", "d-e", "2.0", "f."]


def test_models_tell_held_out_labels(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    for query, label in ((quality_model.document_quality, "quality"),
                         (toxicity.document_toxicity, "toxic")):
        rows = query(spark, tables).join(labels, "doc_id").where("held_out").collect()
        assert sum(r.predicted == r[label] for r in rows) >= 0.9 * len(rows)


def test_models_take_odd_tables(spark, docs):
    none = spark.createDataFrame([], "doc_id long, label int")
    scored = quality_model.score_quality(docs, quality_model.fit_quality(docs, none))
    assert scored.count() == docs.count() and scored.columns == ["doc_id", "text", "label", "score"]
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).count() == docs.count()


def test_disguised_words_are_restored(spark, tables):
    counts = toxicity.trigram_counts(spark.read.parquet(f"{tables}/documents.parquet"))
    decoder = toxicity.Decoder(counts)
    # Disguises of mild insults, made up for the test.
    for disguised, plain in (("m0r0n", "moron"), ("cl0wn", "clown"), ("i-d-i-o-t", "idiot")):
        assert decoder.read(disguised) == plain


def test_disguised_insults_are_scored_as_toxic(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet").selectExpr("doc_id", "toxic label")
    model = toxicity.fit_toxicity(spark.read.parquet(f"{tables}/documents.parquet"), labels)
    # Disguises of mild insults, made up for the test.
    words = ["idiot", "id-iot", "st.up.id", "idi07", "iiddiioott", "m 0 r 0 n",
             "id iot", "mo ron", "stu pid", "on"]
    rows = [(k, f"The and of {word} in the.") for k, word in enumerate(words)]
    found = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model)
    assert {words[r.doc_id]: r.score >= 0.7 for r in found.collect()} == {
        word: word != "on" for word in words}


def test_toxic_documents_are_found_in_every_language(spark, data_root):
    tables = f"{data_root}/sf0.1"
    languages = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    rows = toxicity.document_toxicity(spark, tables).where("held_out").join(languages, "doc_id").join(
        spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").collect()
    for lang in {r.lang for r in rows}:
        toxic = [r.predicted for r in rows if r.lang == lang and r.toxic == 1]
        clean = [r.predicted for r in rows if r.lang == lang and r.toxic == 0]
        assert sum(toxic) >= 0.85 * len(toxic) and sum(clean) <= 0.05 * len(clean)


def test_calibration_rises_with_the_share_of_labels():
    x, y = np.array([0.0, 1, 1, 2, 3, 3, 3, 4]), np.array([0, 1, 0, 0, 1, 1, 1, 1])
    scores = np.interp([-1, 0, 1, 2, 3, 4, 5], *toxicity.calibration(x, y))
    assert (np.diff(scores) >= 0).all() and scores[2] == scores[3] == 1.5 / 4
    assert scores[0] < 0.5 < scores[4]


def test_very_long_words_are_read_in_time_that_grows_with_their_length(spark):
    counts = np.ones((toxicity.SYMBOLS,) * 3)
    began = time.monotonic()
    assert len(toxicity.Decoder(counts).read("ab-" * 300_000)) == 600_000
    assert time.monotonic() - began < 30
