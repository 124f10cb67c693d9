"""Held-out accuracy, budgets and templates on small invented corpora."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from engagekit.llm.decontamination import contamination
from engagekit.llm.languages import fit_languages, predict_languages
from engagekit.llm.licences import AS_IS, BSD, BSD_AS_IS, MIT, MIT_NOTICE, scan_licences
from engagekit.llm.line_templates import drop_template_lines
from engagekit.llm.mixing import mix
from engagekit.llm.ratings import fit_ratings, predict_ratings
from engagekit.llm.simhash import near_duplicates
from engagekit.llm.substrings import remove_repeated_passages
from engagekit.llm.text_rules import judge_texts

SYLLABLES = {"en": "the ing tion and th er", "fr": "eau que eux ment é on", "de": "sch ung ein keit ü pf"}


def invented_prose(lang, draw, words=30):
    return " ".join("".join(draw.choices(SYLLABLES[lang].split(), k=2)) for _ in range(words))


def test_languages_of_unseen_texts(spark):
    draw = random.Random(1)
    rows = [(i, invented_prose(lang, draw), lang) for i in range(60) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    wrong = F.when(F.col("doc_id") == 1, "en").otherwise(F.col("lang"))      # a few labels are wrong
    model = fit_languages(docs.filter("doc_id < 40").withColumn("lang", wrong))
    unseen = predict_languages(docs.filter("doc_id >= 40"), model)
    assert unseen.filter("lang_pred = lang and not rejected").count() == 60
    other = spark.createDataFrame([("漢字かな交じり文",), ("123 !",), (None,)], "text string")
    assert [(r["lang_pred"] == "und", r["rejected"]) for r in predict_languages(other, model).collect()][1:] \
        == [(True, True)] * 2
    assert predict_languages(other.limit(1), model).first()["rejected"]


def test_a_rare_language_outlives_stray_labels(spark):
    draw = random.Random(9)
    rows = [(invented_prose("en", draw), "en") for _ in range(1_000)]
    rows += [(invented_prose("de", draw), lang) for lang in ["de"] * 20 + ["en"] * 4]     # a few labels are wrong
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample=20)
    assert set(model.languages) == {"de", "en"}


def test_copies_do_not_shrink_the_sample_of_a_language(spark):
    draw = random.Random(10)
    rows = [(invented_prose("de", draw), "de") for _ in range(10)] + [("une eau que", "de")] * 20_000
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"), sample=11)
    assert len(model.languages) > 1


def test_texts_far_from_all_learned_languages_are_rejected(spark):
    draw = random.Random(13)
    rows = [(i, invented_prose(lang, draw), lang) for i in range(200) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.filter("doc_id < 150"))
    # Invented prose of other syllables, some of which the learned languages have as well.
    other = [(" ".join("".join(draw.choices("ska wy the ou ką zki ro pja".split(), k=2)) for _ in range(30)),) for _ in range(50)]
    assert predict_languages(spark.createDataFrame(other, "text string"), model).filter("rejected").count() >= 45
    assert predict_languages(docs.filter("doc_id >= 150"), model).filter("rejected").count() == 0


def test_copies_do_not_shrink_the_sample_of_ratings(spark):
    draw = random.Random(14)
    rows = [(f"{word} {invented_prose('en', draw, 5)}", grade) for word, grade in (("awful", 0), ("fine", 1)) for _ in range(100)]
    rated = spark.createDataFrame(rows + [("often copied", 1)] * 20_000, "text string, grade int")
    unseen = spark.createDataFrame([(0, "awful"), (1, "fine")], "doc_id long, text string")
    got = {r["doc_id"]: r["expected_grade"] for r in predict_ratings(unseen, fit_ratings(rated, sample=300), 1).collect()}
    assert got[0] < 0.3 and got[1] > 0.7


def test_a_mix_can_be_mixed_again(spark):
    docs = spark.createDataFrame([(i, "w " * 10, 1, 2, 3) for i in range(9)],
                                 "doc_id long, text string, whole int, stop int, rest int")
    mixed = mix(docs, {"all": F.lit("all")}, {})
    assert mix(mixed, {"all": F.lit("all")}, {}).columns == mixed.columns == [*docs.columns, "copies"]


def test_ratings_rank_unseen_texts(spark):
    draw = random.Random(2)
    grades = {0: "awful junk", 1: "plain dull", 2: "fine clear"}
    rows = [(i, " ".join(draw.choices((invented_prose("en", draw, 8) + f" {grades[i % 3]}" * 3).split(), k=20)), i % 3)
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    scored = predict_ratings(docs.filter("doc_id >= 300"), fit_ratings(docs.filter("doc_id < 300")), 2) \
        .join(docs, "doc_id")
    means = [r[1] for r in scored.groupBy("grade").agg(F.avg("expected_grade")).orderBy("grade").collect()]
    assert means[0] + 0.4 < means[1] < means[2] - 0.4
    assert scored.filter("(tail_probability >= 0.5) = (grade = 2)").count() >= 90


def test_lines_of_a_recurring_template_stay_in_the_first_document(spark):
    draw = random.Random(3)
    rows = [(i, f"{invented_prose('en', draw)}\nPosted on {i} May by the admin team\n{invented_prose('fr', draw)}")
            for i in range(15)]
    copy = invented_prose("de", draw) + "\n" + invented_prose("de", draw)
    docs = spark.createDataFrame(rows + [(i, copy) for i in range(20, 40)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in drop_template_lines(docs).collect()}
    assert [got[i]["n_dropped"] for i in range(15)] == [0] + [1] * 14
    assert got[3]["text"] == "\n".join(rows[3][1].split("\n")[::2])
    assert all(got[i]["text"] == copy for i in range(20, 40))


@pytest.mark.parametrize("n", [60, 200, 5_000])
def test_a_field_of_a_few_values_stays_a_field_in_any_corpus(spark, n):
    draw = random.Random(12)
    names = "Ann Bob Cleo Dan Eve".split()
    rows = [(i, f"{invented_prose('en', draw)}\nThis page was written by {names[i % 5]} for all our readers\n"
                f"{invented_prose('de', draw, 6)}") for i in range(n)]
    got = drop_template_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(map(tuple, got.groupBy("n_dropped").count().collect())) == {0: 1, 1: n - 1}


def test_short_lines_recur_only_as_they_are(spark):
    draw = random.Random(7)
    rows = [(i, f"{invented_prose('en', draw)}\n\nAll rights reserved.\nPage {i}\n{invented_prose('fr', draw)}")
            for i in range(12)]
    got = {r["doc_id"]: r for r in drop_template_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i]["n_dropped"] for i in range(12)] == [0] + [1] * 11
    assert got[3]["text"] == rows[3][1].replace("All rights reserved.\n", "")


def test_notices_longer_than_the_posts_are_dropped(spark):
    draw = random.Random(8)
    notices = [invented_prose("de", draw, 60), invented_prose("de", draw, 50), invented_prose("de", draw, 40)]
    for n in (1, 2, 3):
        rows = [(i, "\n".join([invented_prose("en", draw, 8), *notices[:n]])) for i in range(12)]
        got = {r["doc_id"]: r for r in drop_template_lines(
            spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert [got[i]["n_dropped"] for i in range(12)] == [0] + [n] * 11
        assert got[5]["text"] == rows[5][1].split("\n")[0]


def test_licences_come_from_the_file_or_the_nearest_directory(spark):
    files = {"a/LICENSE": "Released under the MIT License.", "a/x.txt": "text", "a/b/c/y.txt": "more",
             "a/b/LICENSE": "Licensed under the Apache License, Version 2.0.", "ab/z.txt": "text",
             "a/own.txt": "some words\nThis work is licensed under the GNU General Public License, version 3.",
             "a/talk.txt": "a license is a text that says what one may do with a work", "top.txt": None}
    got = scan_licences(spark.createDataFrame([(i, p, t) for i, (p, t) in enumerate(files.items())],
                                              "doc_id long, path string, text string"))
    assert {r["path"]: r["licence"] for r in got.collect()} == {
        "a/LICENSE": "MIT", "a/x.txt": "MIT", "a/b/c/y.txt": "Apache-2.0", "a/b/LICENSE": "Apache-2.0",
        "ab/z.txt": None, "a/own.txt": "GPL-3.0", "a/talk.txt": "MIT", "top.txt": None}


def licences_of(spark, files):
    got = scan_licences(spark.createDataFrame([(i, p, t) for i, (p, t) in enumerate(files.items())],
                                              "doc_id long, path string, text string"))
    return {r["path"]: r["licence"] for r in got.collect()}


def test_licence_texts_and_wrapped_headers_are_known(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
           "that the following conditions are met:\n\n1. Redistributions of source code must retain the notice.\n")
    third = ("3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or "
             "promote products derived from\nthis software without specific prior written permission.\n")
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU "
           "General Public License as published by\n# the Free Software Foundation, either version 3 of the License, "
           "or\n# (at your option) any later version.\nprint()")
    files = {"p/LICENSE": "Released under the MIT License.", "p/a/LICENSE": bsd + third, "p/a/x.txt": "text",
             "p/b/LICENSE": bsd, "p/c/LICENSE": "Ask the author before any use.", "p/c/d/x.txt": "text", "p/c/g.py": gpl,
             "p/e/COPYING": "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nthe GNU General Public "
                            "License, version 3 of", "p/f/x.txt": "the GNU General Public License version 2 is old",
             "p/h/LICENSE": "Copyright 2020 A\n\nPermission is hereby granted, free of charge, to any person obtaining "
                            "a copy\nof this software and associated documentation files"}
    assert licences_of(spark, files) == {
        "p/LICENSE": "MIT", "p/a/LICENSE": "BSD-3-Clause", "p/a/x.txt": "BSD-3-Clause", "p/b/LICENSE": "BSD-2-Clause",
        "p/c/LICENSE": None, "p/c/d/x.txt": None, "p/c/g.py": "GPL-3.0", "p/e/COPYING": "LGPL-3.0", "p/f/x.txt": "MIT",
        "p/h/LICENSE": "MIT"}


def test_changed_words_keep_a_licence_and_quotes_give_none(spark):
    mit = f"{MIT}\n\n{MIT_NOTICE}\n\n{AS_IS}"
    essay = " ".join(f"thought{i} about{i} sharing{i} code{i}" for i in range(40))
    files = {"a/LICENSE": "Copyright (c) 2020 Some One\n\n" + mit.replace("this software", "the software"),
             "b/LICENSE": f"{BSD}\n{BSD_AS_IS}".replace("with or without modification", "with or without changes"),
             "c/essay.txt": f"{essay}\n{mit}\n{essay}", "d/notes.txt": f"{essay}\n\n{MIT}\n\n{essay}",
             "e/x.c": "".join(f" * {line}\n" for line in mit.split(". ")) + f"int main() {{}}\n{essay}",
             "f/x.txt": "Licensed under the Apache License, Version 1.1.", "g/x.txt": "Licensed under CC BY-SA 4.0."}
    assert licences_of(spark, files) == {
        "a/LICENSE": "MIT", "b/LICENSE": "BSD-2-Clause", "c/essay.txt": None, "d/notes.txt": None, "e/x.c": "MIT",
        "f/x.txt": None, "g/x.txt": "CC-BY-SA-4.0"}


def test_the_root_licence_reaches_all_directories(spark):
    files = {"LICENSE": "Released under the MIT License.", "src/a/x.txt": "text", "y.txt": "text", None: "text"}
    assert licences_of(spark, files) == {"LICENSE": "MIT", "src/a/x.txt": "MIT", "y.txt": "MIT", None: None}


def test_shortages_go_to_siblings_before_other_branches(spark):
    rows = [(i, "w " * 10, *group) for i, group in enumerate(
        [("a", "x")] * 1 + [("a", "y")] * 40 + [("b", "z")] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, top string, leaf string")
    mixed = mix(docs, {"top": F.col("top"), "leaf": F.col("leaf")}, {}, total_tokens=400, epochs=2)
    tokens = {r["leaf"]: r["t"] for r in mixed.groupBy("leaf").agg((F.sum("copies") * 10).alias("t")).collect()}
    assert tokens == {"x": 20, "y": 180, "z": 200}     # x can give 20 of its 100; y takes the rest of a's half
    again = mix(docs, {"top": F.col("top"), "leaf": F.col("leaf")}, {}, total_tokens=400, epochs=2)
    assert sorted(mixed.collect()) == sorted(again.collect())


def test_the_last_epoch_ends_nearest_to_the_budget(spark):
    docs = spark.createDataFrame([(i, "w " * 100) for i in range(3)], "doc_id long, text string")
    assert [mix(docs, {"all": F.lit("all")}, {}, total_tokens=n).count() for n in (40, 60, 140, 180)] == [0, 1, 1, 2]


def test_rows_without_id_stay_or_go_together(spark):
    docs = spark.createDataFrame([(None, "w " * 10)] * 30 + [(i, "w " * 10) for i in range(30)],
                                 "doc_id long, text string")
    mixed = mix(docs, {"all": F.lit("all")}, {}, total_tokens=310)
    assert mixed.filter("doc_id is null").count() in (0, 30)
    assert 0 < mixed.count() <= 31


def test_unusual_words_lower_the_likelihood(spark):
    draw = random.Random(4)
    rows = [(i, invented_prose("en", draw, 80)) for i in range(40)]
    rows += [(i, " ".join(f"{w}***" for w in invented_prose("en", draw, 80).split())) for i in range(40, 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = judge_texts(docs, docs.filter("doc_id < 30").select("doc_id"))
    assert {r["doc_id"] for r in got.filter("kept").collect()} == set(range(40))


def test_odd_and_empty_tables_have_defined_results(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, "one"), (None, "the cat sat"), (2, None)], "item_id long, text string")
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    runs = [lambda d: contamination(d, benchmark), remove_repeated_passages, near_duplicates, drop_template_lines,
            lambda d: predict_languages(d, fit_languages(d)),
            lambda d: predict_ratings(d, fit_ratings(d.withColumn("grade", F.length("text") % 2)), 1),
            lambda d: scan_licences(d.withColumn("path", F.col("source"))),
            lambda d: judge_texts(d, d.select("doc_id"))]
    for run in runs:
        assert run(odd_docs).count() == odd_docs.count()
        assert run(no_docs).count() == 0
    assert mix(odd_docs, levels, {}).columns == [*odd_docs.columns, "copies"]
    assert mix(no_docs, levels, {}).count() == 0
