"""Exact round trips of stored ids; licence notices against a plain version."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from headway.llm import licenses, token_store
from headway.llm.common import stored


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_pairs_become_rules_and_back():
    rng = random.Random(0)
    for size, kinds in ((0, 1), (1, 1), (500, 1), (3000, 3), (5000, 40)):
        docs = [np.array([rng.randrange(kinds) for _ in range(rng.randrange(size + 1))], dtype="<u4").tobytes()
                for _ in range(5)]
        packed = token_store.pack(docs, 50)
        stands_for = token_store.expansions(50, packed["rules"])
        places = packed["places"]
        assert [token_store.unpack(packed["body"], a, b, stands_for) for a, b in zip(places, places[1:])] == docs
        lengths = np.frombuffer(packed["rule_lengths"], dtype="<u4").tolist()
        assert lengths == [len(s) // 4 for s in stands_for[50:]]
        if size == 3000:
            assert len(packed["body"]) < sum(map(len, docs)) / 4


def test_documents_round_trip(spark, tokenizer_file):
    rng = random.Random(1)
    odd = [None, "", "  two  spaces ", " a\n\n b", "don't\r\n stop ", "é ß 日本 x", "<|endoftext|> end", "word " * 30_000]
    rows = [(i * 3 % 101, t) for i, t in enumerate(odd)]
    rows += [(200 + i, " ".join(rng.choice(("alpha", "beta,", "gam-ma", "42")) for _ in range(50))) for i in range(60)]
    rows += [(200, rows[-60][1]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as start", "'x' as body")
    blocks = stored(token_store.encode_documents(docs, tokenizer_file, block_ids=2000), "test-blocks")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    assert 0 < len(tokenizer.encode("<|endoftext|> end", add_special_tokens=False).ids) < 4  # one id of its own
    want, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    got = sorted((tuple(r) for r in token_store.read_documents(blocks).collect()), key=lambda r: r[1])
    assert got == want
    assert token_store.read_ids(blocks, 210) == tokenizer.encode(dict(rows)[210]).ids + [0]
    whole = tokenizer.encode(dict(rows)[210]).ids + [0]
    for begin, end in ((0, 1), (3, 17), (40, None), (-5, None), (7, 7), (0, 10**6)):
        assert token_store.read_ids(blocks, 210, begin, end) == whole[begin:end]
    with pytest.raises(KeyError):
        token_store.read_ids(blocks, 9999)
    empty = stored(token_store.encode_documents(docs.limit(0), tokenizer_file), "test-blocks")
    assert token_store.read_documents(empty).count() == 0


def test_large_vocabulary_is_refused(tmp_path):
    model = WordLevel({"[UNK]": 0, **{f"w{i}": i for i in range(1, 70_000)}}, unk_token="[UNK]")
    Tokenizer(model).save(str(tmp_path / "large.json"))
    with pytest.raises(ValueError, match="70000"):
        token_store.encoder(str(tmp_path / "large.json"))


def plain_matches(text, least=0.8):
    """Licences of which a run of words is similar to a template and holds the same telling
    words, by trying all runs; the best run from each start counts."""
    words = re.findall("[a-z0-9]+", (text or "").lower())
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    found = set()
    for name, texts in licenses.TEMPLATES.items():
        for template in texts:
            known = set(licenses.template_bigrams(template))
            for start in (i for i, p in enumerate(pairs) if p in known):
                own, best = set(), (0, 0)
                for end, pair in enumerate(pairs[start:start + 2 * len(template.split())], start):
                    own.add(pair)
                    if pair in known:
                        best = max(best, (2 * len(own & known) / (len(own) + len(known)), end))
                run = " ".join(words[start:best[1] + 2])
                if best[0] >= least and licenses.telling_words(run) == licenses.telling_words(template):
                    found.add(name)
    return sorted(found)


def test_neighbouring_licences_are_told_apart(spark):
    """Names written by hand; None where no template fits."""
    header = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General "
              "Public License as published by the Free Software Foundation{} either version {} of the License, or (at your "
              "option) any later version.")
    notices = {
        header.format(":", "Affero ", ",", "3"): "AGPL-3.0", header.format(":", "Lesser ", ",", "3"): "LGPL-3.0",
        header.format(";", "Lesser ", ";", "2.1").replace("program", "library"): "LGPL-2.1",
        header.format(";", "", ";", "2"): "GPL-2.0", header.format(":", "", ",", "3"): "GPL-3.0",
        header.format(";", "Library ", ";", "2"): None, header.format(";", "", ";", "1"): None,
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-ND 4.0": "CC-BY-NC-ND-4.0",
        "Licensed under CC BY-NC 4.0 by us": "CC-BY-NC-4.0", "Licensed under CC BY 4.0": "CC-BY-4.0",
        "Licensed under CC BY-SA 3.0": None, "Licensed under the Apache License, Version 1.1": None,
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.":
            "CC-BY-NC-SA-4.0",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["licenses"] for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(notices))] == [[name] if name else [] for name in notices.values()]


def test_notices_match_plain_comparison(spark):
    texts = [None, "", "One line.\nReleased under the MIT License.\nMore", "ALL RIGHTS RESERVED", "all rights",
             "Licensed under the Apache License, Version 2.0 now", licenses.TEMPLATES["MIT"][1].replace(", ", ",\n"),
             "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.",
             "Released under the MIT License of somebody else entirely", "word " * 40_000, "é " * 100]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, license string")
    rows = licenses.scan_licenses(docs).collect()
    assert [r["licenses"] for r in rows] == [plain_matches(t) for t in texts]
    assert rows[2]["license"] == "MIT" and rows[2]["dice"] == 1 and rows[2]["notices"] == ["Released under the MIT License."]
    assert rows[0]["license"] is None and rows[0]["licenses"] == []
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_notices_among_other_words(spark):
    """Made-up texts whose notices share a line or a comment block with other words."""
    gpl2, gpl3 = licenses.TEMPLATES["GPL-2.0"][1], licenses.TEMPLATES["GPL-3.0"][1]
    block = "\n".join(["/*", " * Tool, a program.", " *", *(f" * {line}\n *" for line in re.split("(?<=,) ", gpl3)), " */"])
    texts = {
        "Copyright 2020 Foo Inc. All rights reserved.": ("all-rights-reserved", "All rights reserved."),
        "Copyright (c) 2020 Foo. Released under the MIT License.": ("MIT", "Released under the MIT License."),
        "int x;\n" + block + "\nint y;": ("GPL-3.0", None),
        "Tool. " + gpl2 + " See the file.": ("GPL-2.0", gpl2),
        "Intro " * 500 + licenses.TEMPLATES["MIT"][1].replace("merge, publish,", "merge, print, publish,") + " outro" * 500:
            ("MIT", None),
        "All rights are reserved for members of the public who use the software": (None, None),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    for i, (text, (name, notice)) in enumerate(texts.items()):
        assert rows[i]["license"] == name, text
        assert rows[i]["licenses"] == plain_matches(text)
        assert notice is None or notice in rows[i]["notices"]
    twice = "All rights reserved by A. ALL RIGHTS RESERVED by B."
    row = licenses.scan_licenses(spark.createDataFrame([(1, twice)], "doc_id bigint, text string")).first()
    assert row["notices"] == ["All rights reserved", "ALL RIGHTS RESERVED"]
