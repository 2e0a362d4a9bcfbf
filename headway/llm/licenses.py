"""Licence notices in documents, by similarity to known notices.

Runs of words, wherever they stand in a text, are compared with each template
by the Dice coefficient of their word bigrams. A similar run shares most of a
template's bigrams, so it holds one of the rarer ones; texts without any of
those are ruled out by a plain search.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What tells similar notices apart. A run of words and a template must hold the same of these.
TELLING = r"\b(affero|lesser|library general|nc|nd|sa|noncommercial|noderivatives|noderivs|sharealike|[0-9]+)\b"

# Usual wordings of licence notices, by SPDX identifier where there is one.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-NC-ND-4.0": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "LGPL-2.1": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or "
        "(at your option) any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at "
        "your option) any later version.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "all-rights-reserved": ("All rights reserved.",),
}


def template_bigrams(text: str) -> list[str]:
    words = re.findall("[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def telling_words(text: str) -> list[str]:
    return sorted(set(re.findall(TELLING, " ".join(re.findall("[a-z0-9]+", text.lower())))))


def _template(name: str, text: str, least: float) -> Column:
    """A template with what a run as similar as ``least`` must have: with c common
    bigrams of n, 2 c / (c + n) bounds the coefficient, so at least ``need`` are common
    and any n - ``need`` + 1 of them include one. Long bigrams are taken as rare."""
    bigrams = template_bigrams(text)
    need = max(1, math.ceil(len(bigrams) * least / (2 - least) - 1e-9))
    rare = sorted(bigrams, key=lambda b: (-len(b), b))[:len(bigrams) - need + 1]
    longest = int((len(re.findall("[a-z0-9]+", text.lower())) - 1) * (2 - least) / least + 1e-9)
    return F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, bigrams)).alias("bigrams"),
                    F.array(*map(F.lit, rare)).alias("rare"),
                    F.array(*map(F.lit, telling_words(text))).cast("array<string>").alias("telling"), F.lit(need).alias("need"),
                    F.lit(longest).alias("longest"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _similar_runs(pairs: Column, template: Column, least: float) -> Column:
    """Array of (s, e, dice): first and last pair of the runs of ``pairs`` that are similar
    to a template. The best run from each start counts, if it tells of the same licence; those
    that overlap are united."""

    def compare(run, s, e):
        common = F.size(F.array_intersect(run, template["bigrams"]))
        dice = 2 * common / (F.size(F.array_distinct(run)) + F.size(template["bigrams"]))
        return F.struct(dice.alias("dice"), s.alias("s"), e.alias("e"))

    def best_from(hits, s, i):
        # The best run begins and ends with a pair of the template.
        ends = F.filter(F.slice(hits, i + template["need"], template["longest"]), lambda e: e - s < template["longest"])
        return F.array_max(F.transform(ends, lambda e: _let(F.slice(pairs, s + 1, e - s + 1),
                                                            lambda run: compare(run, s, e))))

    def same_licence(run):
        words = F.array_join(F.slice(pairs, run["s"] + 1, run["e"] - run["s"] + 1), " ")
        told = F.array_sort(F.array_distinct(F.regexp_extract_all(words, F.lit(TELLING), F.lit(1))))
        return told == template["telling"]

    def unite(done, run):
        last = F.element_at(done, -1)
        both = F.struct(F.greatest(last["dice"], run["dice"]).alias("dice"), last["s"].alias("s"),
                        F.greatest(last["e"], run["e"]).alias("e"))
        return (F.when(F.size(done) == 0, F.array(run))
                .when(last["e"] >= run["s"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both)))
                .otherwise(F.concat(done, F.array(run))))

    places = F.filter(F.transform(pairs, lambda p, i: F.when(F.array_contains(template["bigrams"], p), i)),
                      lambda i: i.isNotNull())
    best = _let(places, lambda hits: F.transform(hits, lambda s, i: best_from(hits, s, i)))
    return F.aggregate(F.filter(F.filter(best, lambda r: r["dice"] >= least), same_licence),
                       F.expr("cast(array() as array<struct<dice:double,s:int,e:int>>)"), unite)


def license_matches(text: Column, templates: Mapping[str, Sequence[str]] = TEMPLATES,
                    least: float = 0.8) -> Column:
    """Array of (license, dice, segment) for every template and run of words at least as
    similar as ``least``; empty for a null text. Case, punctuation and line ends do not
    count. Runs may be (2 - ``least``) / ``least`` times as long as the template."""
    text = F.coalesce(text, F.lit(""))
    rows = F.array(*(_template(name, t, least) for name, texts in templates.items() for t in texts))
    plain = F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")
    possible = _let(plain, lambda p: F.filter(rows, lambda t: F.exists(t["rare"], lambda b: F.contains(p, b))))

    def wording(pieces, run):
        """The run as it stands in the text, up to the white space after its last word."""
        return F.regexp_replace(F.array_join(F.slice(pieces, run["s"] + 1, run["e"] - run["s"] + 2), ""),
                                r"\s[^A-Za-z0-9]*$", "")

    def matches(pieces, pairs, near):
        return F.flatten(F.transform(near, lambda t: F.transform(_similar_runs(pairs, t, least), lambda r: F.struct(
            t["license"].alias("license"), r["dice"].alias("dice"), wording(pieces, r).alias("segment")))))

    def pairs_of(pieces):
        words = F.transform(pieces, lambda p: F.regexp_replace(F.lower(p), "[^a-z0-9]+", ""))
        return _let(words, lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))

    # Each piece is a word and what stands between it and the next.
    pieces = F.split(text, "(?<![A-Za-z0-9])(?=[A-Za-z0-9])")
    return F.flatten(F.transform(
        F.filter(F.array(possible), lambda near: F.size(near) > 0),
        lambda near: _let(pieces, lambda p: _let(pairs_of(p), lambda pairs: matches(p, pairs, near)))))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document: ``doc_id``, ``license`` and ``dice`` of its best match (of equal
    ones the first by name; null if none), ``licenses`` (all found, by name) and
    ``notices`` (their wording in the text)."""
    found = docs.select(F.col(doc_id).alias("doc_id"), license_matches(F.col(text), **options).alias("found"))
    best = F.array_min(F.transform("found", lambda m: F.struct((-m["dice"]).alias("order"), m["license"].alias("license"))))
    return found.select(
        "doc_id", best["license"].alias("license"), (-best["order"]).alias("dice"),
        F.array_sort(F.array_distinct(F.col("found")["license"])).alias("licenses"),
        F.array_distinct(F.col("found")["segment"]).alias("notices"))
