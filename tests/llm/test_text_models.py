"""Learned operators on held-out rows of small made-up corpora."""

import random

from pyspark.sql import functions as F

from headway.llm import language, line_labels, quality, toxicity
from headway.llm.common import fold, labelled_sample

ODD = [(None, None), (-1, None), (-2, ""), (-3, " \n\t\n"), (-4, "?!"), (-5, "x " * 60_000), (-5, "x " * 60_000)]


def corpus(spark, make, n=400, seed=1):
    """Documents and labels; every other document has label 1."""
    rng = random.Random(seed)
    rows = [(i, make(rng, i % 2)) for i in range(n)]
    docs = spark.createDataFrame(rows + ODD, "doc_id bigint, text string").withColumn("label", F.lit("clash"))
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(n)] + [(None, 1, 1), (-1, None, None), (3, 1, 1)],
                                   "doc_id bigint, toxic int, quality int")
    return docs, labels


def words(rng, n):
    return " ".join(rng.choice(("river", "stone", "walks", "quiet", "maps", "under")) for _ in range(n))


def test_toxicity_learns_sentences_from_document_labels(spark):
    def make(rng, toxic):
        sentences = [words(rng, 8) for _ in range(6)]
        if toxic:
            sentences[rng.randrange(6)] += " grumbleworth"  # made-up insult
        return ". ".join(sentences) + "."

    docs, labels = corpus(spark, make)
    model = toxicity.train(docs, labels, fold("doc_id", 5) != 0)
    rows = toxicity.score(docs, model, prefix="t_").collect()
    assert len(rows) == 400 + len(ODD)
    for row in rows:
        if (row["doc_id"] or -1) >= 0:
            assert (row["t_score"] >= 0.5) == bool(row["doc_id"] % 2)
            found = [row["text"][a:b] for a, b in zip(row["t_offending_starts"], row["t_offending_ends"])]
            assert len(found) == row["doc_id"] % 2 and all("grumbleworth" in s for s in found)
        else:
            assert row["t_score"] < 0.5
    nothing = toxicity.train(docs, labels.limit(0), F.lit(True))
    assert all(r["score"] < 1e-9 for r in toxicity.score(docs.limit(5), nothing).collect())


def test_long_texts_leave_room_in_the_sample(spark):
    rows = [(i, "x" * (9_000 if i % 3 == 0 else 20)) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i in (1, 3))) for i in range(300)], "doc_id bigint, toxic int")
    sample = labelled_sample(docs, labels, "toxic", F.lit(True), max_rows=1000, max_chars=8_000)
    assert len(sample) == 200 and sample["label"].sum() == 1 and set(sample["text"].str.len()) == {20}
    few = labelled_sample(docs, labels, "toxic", F.lit(True), max_rows=20, max_chars=8_000, least_rows=1)
    assert len(few) == 21 and few["label"].sum() == 1
    # The one text left with label 1 is too long, so a part stands for it.
    part = labelled_sample(docs, labels, "toxic", F.col("doc_id") != 1, max_rows=1000, max_chars=8_000)
    assert len(part) == 200 and list(part["text"][part["label"] == 1].str.len()) == [160]


def test_columns_with_clashing_names_are_kept(spark):
    docs = spark.createDataFrame([(1, "one two", 7.5, "own"), (2, None, None, None)],
                                 "doc_id bigint, text string, n_words double, Digits string")
    lines = line_labels.label_lines(docs, line_labels.fit_field([]))
    assert [(r["n_words_2"], r["n_words"], r["Digits"]) for r in lines.orderBy("doc_id").collect()] == [(7.5, 2, "own"), (None, 0, None)]
    measured = quality.with_statistics(docs.withColumn("score", F.lit("mine"))).orderBy("doc_id")
    assert [(r["Digits_2"], r["digits"]) for r in measured.collect()] == [("own", 0.0), (None, 0.0)]
    scored = quality.score(measured, quality.train(measured, docs.select("doc_id", F.lit(1).alias("quality")), "quality", F.lit(True)))
    assert {r["score_2"] for r in scored.collect()} == {"mine"} and dict(scored.dtypes)["score"] == "double"


def test_quality_separates_shouting(spark):
    docs, labels = corpus(spark, lambda rng, good: words(rng, 60 + rng.randrange(90)) + "." if good
                          else words(rng, 40 + rng.randrange(90)).upper() + "!!")
    measured = quality.with_statistics(docs).drop("text")
    model = quality.train(measured, labels, "quality", fold("doc_id", 4) != 2)
    rows = quality.score(measured, model).collect()
    assert len(rows) == 400 + len(ODD) and all(0 <= r["score"] <= 1 for r in rows)
    assert all((r["score"] >= 0.7) == bool(r["doc_id"] % 2) for r in rows if (r["doc_id"] or -1) >= 0)
    blank = quality.train(measured, labels.limit(0), "quality", F.lit(True))
    assert {r["score"] for r in quality.score(measured, blank).collect()} == {0.5}


def test_language_uses_words_then_runs(spark):
    english, german = ("the", "thing", "with", "nothing"), ("der", "schnell", "nicht", "zwischen")
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices((english, german)[i % 2], k=20)), ("en", "de")[i % 2]) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(docs, fold("doc_id", 4) != 2)
    tests = [("The thing", "en"), ("schnellicht zwisch", "de"), ("thingwith", "en"), (None, "und"), ("", "und"),
             ("12 ²!", "und"), ("der " * 50_000, "de")]
    got = language.identify(spark.createDataFrame(tests, "text string, lang string"), model).collect()
    assert [r["lang_pred"] for r in got] == [t[1] for t in tests]
    assert all(0 <= r["score"] <= 1 for r in got)
    empty = language.train(docs.limit(0), F.lit(True))
    assert {r["lang_pred"] for r in language.identify(docs, empty).collect()} == {"und"}


def test_rare_language_is_learned_among_many_documents(spark):
    rows = [(i, "the thing with nothing", "en") for i in range(3000)]
    rows += [(3000 + i, "der schnell nicht zwischen", "de") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(docs, F.lit(True), 20, max_words=6)
    assert model.languages == ["de", "en"] and len(model.words) == 6
    assert model.classifier()("nicht der")[0] == "de" and model.classifier()("nothing")[0] == "en"


def test_counts_of_repeats():
    text = "a b c d\na b c x\n\nx y\nx y\n \n "
    counts, features, sizes = line_labels.describe(text)
    assert counts == {"n_words": 12, "word_chars": 12, "n_symbols": 0, "n_dup_lines": 1, "n_repeat_words": 6}
    assert sizes.tolist() == [4, 4, 0, 2, 2, 0, 0] and len(features) == 7
    assert line_labels.describe("é# é#|")[0]["word_chars"] == 5
    rng = random.Random(4)
    for _ in range(200):
        w = [rng.choice((b"a", b"b", b"c")) for _ in range(rng.randrange(14))]
        runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        want = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
        assert set(line_labels.repeated_window_words(w).nonzero()[0].tolist()) == want


def test_viterbi_is_the_best_of_all_labellings():
    import itertools
    import numpy as np
    rng = np.random.default_rng(0)
    for _ in range(60):
        field = line_labels.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
        x = rng.normal(size=(int(rng.integers(1, 8)), 3))
        value = lambda y: (x @ field.weights) @ y + sum(field.moves[a, b] for a, b in zip(y, y[1:]))
        best = max(itertools.product((0, 1), repeat=len(x)), key=lambda y: value(np.array(y)))
        assert field.decode(x).tolist() == list(best)


def test_lines_with_odd_rows(spark):
    docs, labels = corpus(spark, lambda rng, good: "\n".join(
        words(rng, 12) + "." if good else words(rng, 3).upper() + " | ###" for _ in range(8)))
    field = line_labels.train(docs, labels, F.lit(True))
    rows = line_labels.label_lines(docs, field).collect()
    assert len(rows) == 400 + len(ODD)
    assert all(r["enough_content"] == bool(r["doc_id"] % 2) for r in rows if (r["doc_id"] or -1) >= 0)
    assert line_labels.label_lines(docs.limit(0), field).count() == 0
