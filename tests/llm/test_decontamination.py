"""Benchmark passages against a plain window-by-window search."""

import random

from headway.llm.decontamination import ItemAutomaton, cut_passages, decontaminate, find_passages, words_of


def plain_hits(words, items, window):
    hit, found = set(), set()
    for name, item in items:
        k = min(window, len(item))
        for i in range(len(item) - k + 1 if k else 0):
            for j in range(len(words) - k + 1):
                if words[j:j + k] == item[i:i + k]:
                    hit.update(range(j, j + k))
                    found.add(name)
    return hit, found


def test_automaton_matches_plain_search():
    rng = random.Random(3)
    for trial in range(400):
        letters = [bytes([97 + i]) for i in range(rng.choice((2, 3, 5)))]
        window = rng.choice((2, 3, 4, 6))
        items = [(str(i), rng.choices(letters, k=rng.randrange(0, 12))) for i in range(rng.randrange(1, 6))]
        words = rng.choices(letters + [b"z"], k=rng.randrange(0, 60))
        spans, found = ItemAutomaton(items, window).hits(words)
        assert ({i for a, b in spans for i in range(a, b)}, found) == plain_hits(words, items, window)
        assert all(x[1] < y[0] for x, y in zip(spans, spans[1:]))


def test_words():
    assert words_of("Ab-c  É9_x") == [b"ab", b"c", "É9".encode(), b"x"]
    assert words_of(None) == []
    assert cut_passages("One, two three; four.", [1], [3]) == "One, ; four."


def test_documents_with_odd_rows_and_several_blocks(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    items = spark.createDataFrame(
        [(1, passage), (2, "Tiny item"), (2, "Tiny item"), (3, None), (None, ""), (5, "q1 " + passage[:60])],
        "item_id bigint, text string")
    clean = " ".join(f"c{i}" for i in range(50))
    rows = [(1, clean, 0, "a"), (2, clean + " " + passage + " " + clean, 0, "b"), (3, None, 0, None), (4, "", 0, "d"),
            (5, passage, 0, "e"), (6, clean + ", tiny ITEM " + clean, 0, "f"), (6, clean, 0, "f"), (None, clean, 0, "g")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars int, items string")
    plain = [("1", words_of(passage)), ("2", words_of("Tiny item")), ("5", words_of("q1 " + passage[:60]))]
    for block_chars in (4_000_000, 60):
        found = find_passages(docs, items, prefix="x_", block_chars=block_chars).collect()
        for row in found:
            hit, names = plain_hits(words_of(row["text"]), plain, 10)
            assert (row["x_n_words"], row["x_n_hit"], row["x_items"]) == (len(words_of(row["text"])), len(hit), sorted(names))
            assert {i for a, b in zip(row["x_starts"], row["x_ends"]) for i in range(a, b)} == hit
    kept = {(r["doc_id"], r["text"]) for r in decontaminate(docs, items).collect()}
    assert kept == {(1, clean), (2, clean + "  " + clean), (3, None), (4, ""), (6, clean + ",  " + clean),
                    (6, clean), (None, clean)}
    assert decontaminate(docs.limit(0), items).count() == 0
    assert decontaminate(docs, items.limit(0)).count() == len(rows)


def test_one_block_of_items_at_a_time(spark):
    items = spark.createDataFrame([(i, f"item number {i} has these words") for i in range(12)], "item_id int, text string")
    docs = spark.createDataFrame([(1, "so item number 3 has these words, item number 7 has these words")],
                                 "doc_id int, text string")
    found = find_passages(docs, items, block_chars=100)
    assert found._jdf.queryExecution().analyzed().toString().count("MapInArrow") == 1
    assert found.first()["items"] == ["3", "7"]


def test_tables_without_a_length_column(spark):
    item = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{item} " + "more " * 20), (2, None)], "doc_id bigint, text string")
    kept = decontaminate(docs, spark.createDataFrame([("i", item)], "item_id string, text string"))
    assert {r["doc_id"]: r["text"] and r["text"].split() for r in kept.collect()} == {1: ["more"] * 20, 2: None}
