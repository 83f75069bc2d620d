"""Finds licence notices: a trained classifier of paragraphs, confirmed by templates.

A multinomial logistic regression over hashed word n-grams (1 to 3 words) tells the licence
family of a paragraph, an unknown licence, or none. It's trained on notices in common wording,
also of licences outside the families, against ordinary sentences and paragraphs of the corpus
itself. How likely a paragraph is a notice at all is calibrated on examples held back from
a first training, and alone decides whether it's reported. A family is named only if it's likely enough
and the paragraph holds nearly all words of one of its notices; otherwise the licence is unknown.
All of it is DataFrame functions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Notices in common wording, by licence family.
NOTICES = {
    "apache-2.0": ["licensed under the apache license version 2.0",
                   "released under the apache 2.0 license",
                   "apache license version 2.0 january 2004"],
    "mit": ["released under the mit license", "licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files"],
    "bsd": ["licensed under the bsd 3 clause license", "released under the bsd license",
            "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"],
    "gpl": ["licensed under the gnu general public license version 3",
            "released under the gnu gpl version 2",
            "this program is free software you can redistribute it and or modify it under the "
            "terms of the gnu general public license"],
    "lgpl": ["licensed under the gnu lesser general public license version 3",
             "released under the gnu lgpl version 2.1"],
    "mpl-2.0": ["licensed under the mozilla public license version 2.0",
                "this source code form is subject to the terms of the mozilla public license"],
    "cc-by": ["licensed under cc by 4.0", "released under cc by 4.0",
              "licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa": ["licensed under cc by-sa 4.0", "released under cc by-sa 4.0",
                 "licensed under a creative commons attribution-sharealike 4.0 license"],
    "cc-by-nc": ["licensed under cc by-nc 4.0", "released under cc by-nc 4.0",
                 "licensed under a creative commons attribution-noncommercial 4.0 license"],
    "proprietary": ["all rights reserved", "no part of this work may be reproduced without the "
                    "written permission of the publisher"],
}
#: Notices of licences outside the families, which stand for all unknown ones.
OTHER_NOTICES = [
    "this is free and unencumbered software released into the public domain",
    "permission to use copy modify and or distribute this software for any purpose with or "
    "without fee is hereby granted",
    "this software is provided as-is without any express or implied warranty in no event will "
    "the authors be held liable for any damages arising from the use of this software",
    "permission is granted to anyone to use this software for any purpose including commercial "
    "applications and to alter it and redistribute it freely",
    "everyone is permitted to copy and distribute verbatim or modified copies of this license "
    "document",
    "licensed under the eclipse public license version 2.0",
    "this program and the accompanying materials are made available under the terms of the "
    "eclipse public license",
    "distributed under the boost software license version 1.0",
    "released under the isc license", "licensed under the zlib license",
    "licensed under the european union public licence version 1.2",
    "the contents of this file are subject to the common development and distribution license",
    "this package is free software and may be distributed under the artistic license 2.0",
    "dedicated to the public domain under cc0 1.0 universal",
    "the author has waived all copyright and related rights to this work",
    "this font software is licensed under the sil open font license version 1.1",
    "made available under the open database license",
    "you may use copy and share this work under the terms of the licence below",
] + [f"{verb} under the {name} license" for verb in ("licensed", "released", "distributed")
     for name in ("artistic", "postgresql", "ruby", "unicode", "eclipse public", "php", "w3c software",
                  "academic free", "open software", "python software foundation")]
#: Ordinary sentences with words that notices have too.
ORDINARY = [
    "the film was released in the spring and all the seats were sold",
    "she was given permission to leave the hospital", "he lost his driving license last year",
    "the software was hard to use and nobody liked it", "copy the file to the other folder",
    "the public library is open on sundays", "all people have equal rights under the law",
    "the authors of this study asked forty people about their work",
    "version 2.0 of the program is faster", "the general spoke to the public in the square",
    "the conditions on the road were bad", "this work was done in the garden of the old house",
    "the notice on the door said that the shop is closed", "free tickets are at the door",
    "the source of the river is in the mountains", "he used the form to ask for a new card",
    "the domain of a function is the set of its inputs", "the prisoners were released at noon",
    "the university distributed food to any person who came", "it is free of charge for children",
    "the apache helicopter landed near the base", "students at mit built a small robot",
    "the common room is reserved for guests", "the terms of the deal were not made public",
]
FAMILIES = ["none", *NOTICES, "unknown"]
#: What may stand around a notice in a paragraph.
FRAMES = ["{}", "this work is {}", "this file is {}", "the code is {} see the file for details",
          "copyright 2020 the authors {}", "{} by its authors"]
#: Documents of the corpus whose paragraphs stand for text without a notice.
OTHER_DOCUMENTS = 200
#: Words that the next lines add to a line that runs on; more than the longest notice has.
REACH = 32
#: Of the examples, one in so many is held back from the first training, to calibrate on.
HELD_BACK = 4
#: Least probability of some licence, least probability of a family, least share of its words.
LICENCE, FAMILY, CONFIRMED = 0.5, 0.6, 0.85
#: Adds the n-grams of 1 to 3 words; as SQL it takes less time than Spark ML's NGram.
NGRAMS_SQL = """select *, concat(words,
  transform(slice(words, 2, size(words)), (w, i) -> concat(words[i], ' ', w)),
  transform(slice(words, 3, size(words)), (w, i) -> concat(words[i], ' ', words[i + 1], ' ', w))) ngrams
from __THIS__"""


def words_of(text: Column) -> Column:
    """Lower-case words without marks around them."""
    # Looking ahead for a mark first spares most places the slow look behind.
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=\s|$)|(?=[.-])(?<=^|\s)[.-]+"),
                    lambda w: w != "")


def paragraphs(docs: DataFrame) -> DataFrame:
    """The passages of each text that can be a notice: its lines, and lines that run on.

    Returns doc_id, row (one for each row of docs), paragraph (the first line, from 0), last
    (the last line) and words. A line runs on into the next unless it ends a sentence or one of
    them has no words, as the lines between paragraphs or with comment signs only. From each line
    that runs on, a second passage takes in the next lines until they add REACH words. Passages of
    more than 2 REACH words are cut into such pieces, which overlap by half: any notice is in one.
    """
    lines = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.split("text", "\n").alias("lines"))

    def line(text: Column, k: Column) -> Column:
        after = F.get(F.col("lines"), k + 1)
        runs_on = after.rlike(r"[\p{L}\p{N}]") & (
            ~text.rlike(r"[.!?][\"')\]]*\s*$") | after.rlike(r"^[^\p{L}\p{N}]*\p{Ll}"))
        return F.struct(words_of(text).alias("words"), F.coalesce(runs_on, F.lit(False)).alias("on"))

    def passages(own: Column, k: Column) -> Column:
        def add(so_far: Column, more: Column) -> Column:
            words = F.concat(so_far["words"], F.slice(more["words"], 1, REACH))
            return F.when(so_far["on"], F.struct(
                (so_far["last"] + 1).alias("last"), words.alias("words"),
                (more["on"] & (F.size(words) < REACH)).alias("on"))).otherwise(so_far)

        start = F.struct(k.alias("last"), F.array().cast("array<string>").alias("words"),
                         F.lit(True).alias("on"))
        # Every line that runs on has a word, so REACH lines are enough.
        further = F.aggregate(F.slice(F.col("lines"), k + 2, REACH), start, add)
        end = F.slice(own["words"], F.greatest(F.size(own["words"]) - REACH, F.lit(0)) + 1, REACH)
        alone = F.struct(k.alias("paragraph"), k.alias("last"), own["words"].alias("words"))
        joined = F.transform(F.array(further), lambda f: F.struct(
            k.alias("paragraph"), f["last"].alias("last"), F.concat(end, f["words"]).alias("words")))
        return F.when(own["on"] & (F.size(own["words"]) > 0), F.concat(F.array(alone), joined)) \
            .otherwise(F.array(alone))

    return lines.withColumn("lines", F.transform("lines", line)) \
        .select("doc_id", "row", F.explode(F.flatten(F.transform("lines", passages))).alias("passage")) \
        .select("doc_id", "row", "passage.*").where(F.size("words") > 0) \
        .withColumn("words", F.explode(F.when(F.size("words") <= 2 * REACH, F.array("words")).otherwise(
            F.transform(F.sequence(F.lit(1), F.size("words") - REACH, F.lit(REACH)),
                        lambda at: F.slice("words", at, 2 * REACH)))))


def log_odds(none: Column) -> Column:
    """The log-odds of some licence, from the probability of none."""
    none = F.greatest(F.least(none, F.lit(1 - 1e-9)), F.lit(1e-9))
    return F.log((1 - none) / none)


def share_of_notice(words: Column, notices: list[str]) -> Column:
    """The largest share of one notice's words that a paragraph has."""
    notices = [F.array(*map(F.lit, dict.fromkeys(n.split()))) for n in notices]
    shares = [F.size(F.array_intersect(n, words)) / F.size(n) for n in notices]
    return F.greatest(*shares, F.lit(0.0))


def confirmed(words: Column, family: Column) -> Column:
    """How much of a notice of its family a paragraph holds."""
    result = F.lit(0.0)
    for name in NOTICES:
        result = F.when(family == name, share_of_notice(words, NOTICES[name])).otherwise(result)
    return result


def fit_licences(docs: DataFrame) -> PipelineModel:
    """Trains the classifier on notices and on paragraphs of a few documents, chosen by hash.

    Its last step adds slope and start, which calibrate the log-odds of some licence.
    """
    spark = docs.sparkSession
    # Notices of unknown licences are held back in every frame, as unseen ones have new wording.
    rows = [(frame.format(notice).split(), float(FAMILIES.index(family)), (k + at) % HELD_BACK == 0)
            for family, notices in NOTICES.items() for k, notice in enumerate(notices)
            for at, frame in enumerate(FRAMES)]
    rows += [(frame.format(notice).split(), float(FAMILIES.index("unknown")), k % HELD_BACK == 0)
             for k, notice in enumerate(OTHER_NOTICES) for frame in FRAMES]
    rows += [(text.split(), 0.0, k % HELD_BACK == 0) for k, text in enumerate(ORDINARY)]
    known = spark.createDataFrame(rows, "words array<string>, label double, held_back boolean")
    chosen = docs.where("text is not null").select("doc_id").orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(OTHER_DOCUMENTS)
    some = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    every = [n for notices in NOTICES.values() for n in notices] + OTHER_NOTICES
    others = paragraphs(some).where(share_of_notice(F.col("words"), every) < 0.6).select(
        "words", F.lit(0.0), F.pmod(F.xxhash64("words"), F.lit(HELD_BACK)) == 0)
    counted = [HashingTF(inputCol=c, outputCol=f"{c}_counts", numFeatures=1 << 14, binary=True)
               for c in ("ngrams",)]
    steps = [SQLTransformer(statement=NGRAMS_SQL), *counted,
             LogisticRegression(featuresCol="ngrams_counts", regParam=1e-3, maxIter=40,
                                family="multinomial")]
    examples = known.union(others).coalesce(1).cache()
    try:
        model = Pipeline(stages=steps).fit(examples.where("not held_back"))
        held_back = model.transform(examples.where("held_back")).select(
            (F.col("label") > 0).cast("double").alias("label"),
            array_to_vector(F.array(log_odds(vector_to_array("probability")[0]))).alias("odds"))
        fitted = LogisticRegression(featuresCol="odds", regParam=1e-3).fit(held_back)
        model = Pipeline(stages=steps).fit(examples)
    finally:
        examples.unpersist()
    slope, start = float(fitted.coefficients[0]), float(fitted.intercept)
    return PipelineModel([*model.stages, SQLTransformer(
        statement=f"select *, {slope!r}D slope, {start!r}D start from __THIS__")])


def notices_of(found: DataFrame) -> DataFrame:
    """One row for each notice, of passages that share lines.

    Of such passages the best one stands for each family; "unknown" stays only without a family.
    """
    in_text = Window.partitionBy("row").orderBy("paragraph", "last")
    reached = F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("paragraph") > reached, F.lit(True)).cast("int")
    known = F.col("family") != "unknown"
    best = F.struct(F.when(known, F.col("confirmed")).alias("confirmed"),
                    F.when(known, F.col("paragraph") - F.col("last")).alias("short"),
                    F.round("probability", 1).alias("likely"), (-F.col("paragraph")).alias("early"),
                    (-F.col("last")).alias("end"))
    return found.withColumn("apart", apart).withColumn("notice", F.sum("apart").over(in_text)) \
        .withColumn("named", F.max(known).over(Window.partitionBy("row", "notice"))) \
        .where(known | ~F.col("named")).groupBy("row", "notice", "family").agg(F.max_by(
            F.struct("doc_id", "paragraph", "family", "probability", "confirmed"), best).alias("best")) \
        .select("best.*")


def scan_licences(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """A row for each licence notice in docs, also where it's wrapped over several lines.

    Returns doc_id, paragraph (the line it begins in, from 0), family, probability (of that family;
    of any licence if it's unknown) and confirmed (the share of the words of the likeliest family's
    best notice). A notice that no family is sure enough of, or whose words don't confirm it, has
    the family "unknown". Null and empty texts have no paragraphs;
    repeated rows are scanned once each; other columns of docs are left out.
    """
    scored = model.transform(paragraphs(docs)).select(
        "doc_id", "row", "paragraph", "last", "words", vector_to_array("probability").alias("p"),
        "slope", "start")
    licence_from = lambda none: 1 / (1 + F.exp(-F.col("start") - F.col("slope") * log_odds(none)))
    # As an argument the probability is worked out once for a passage, not at each place it stands.
    likely = F.exists(F.array(F.col("p")[0]), lambda none: licence_from(none) >= LICENCE)
    named = F.slice("p", 2, len(NOTICES))
    found = scored.where(likely).withColumn("licence", licence_from(F.col("p")[0])).select(
        "doc_id", "row", "paragraph", "last", "words", "licence",
        (F.col("licence") * F.array_max(named) / (1 - F.col("p")[0])).alias("likeliest"),
        F.get(F.array(*map(F.lit, NOTICES)), F.array_position(
            named, F.array_max(named)).cast("int") - 1).alias("family"))
    found = found.withColumn("confirmed", confirmed(F.col("words"), F.col("family")))
    sure = (F.col("likeliest") >= FAMILY) & (F.col("confirmed") >= CONFIRMED)
    return notices_of(found.select(
        "doc_id", "row", "paragraph", "last", "confirmed",
        F.when(sure, F.col("family")).otherwise("unknown").alias("family"),
        F.when(sure, F.col("likeliest")).otherwise(F.col("licence")).alias("probability")))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return scan_licences(docs, fit_licences(docs))
