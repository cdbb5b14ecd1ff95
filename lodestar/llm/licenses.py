"""License notices in documents, found by patience alignment with known texts.

Words that occur once in a stretch of text and once in a template anchor the
alignment.  The longest run of anchors in the same order is kept, and the gaps
between them are aligned in the same way.  A template counts as present when
enough of its words are matched in order, among them those that tell its license
from others, and none that names another license stands between them.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame

# Wording of common license notices, as their publishers recommend it.
TEMPLATES = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software""",
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either version 3
        of the License, or (at your option) any later version.""",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "BSD": """Redistribution and use in source and binary forms, with or without modification,
        are permitted provided that the following conditions are met""",
    "CC-BY-4.0": """This work is licensed under a Creative Commons Attribution 4.0 International
        License.""",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "All rights reserved": "All rights reserved.",
    "BSD notice": "Released under the BSD License.",
    "BSD-2-Clause notice": "Released under the BSD-2-Clause License.",
    "BSD-3-Clause notice": "Released under the BSD-3-Clause License.",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": """This work is licensed under a Creative Commons Attribution-NonCommercial 4.0
        International License.""",
    "CC-BY-SA-4.0": """This work is licensed under a Creative Commons Attribution-ShareAlike 4.0
        International License.""",
}
# The third clause tells the BSD licenses apart, so both templates reach past its place.
_BSD = TEMPLATES["BSD"] + """ Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials
    provided with the distribution."""
_AS_IS = "This software is provided by the copyright holders and contributors"
TEMPLATES["BSD-2-Clause"] = f"{_BSD} {_AS_IS}"
TEMPLATES["BSD-3-Clause"] = f"""{_BSD} Neither the name of the copyright holder nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written permission."""
# The GNU licenses share their wording but for name and version.
for _name, _title, _version in (("GPL-2.0", "General", "2"), ("LGPL-2.1", "Lesser General", "2.1"),
                                ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")):
    for _kind in ("", " notice"):
        TEMPLATES[_name + _kind] = TEMPLATES["GPL-3.0" + _kind].replace("General", _title).replace(
            "version 3", f"version {_version}")
# By template: words that must be matched, and words that name another license.
_OTHER_GNU, _OTHER_CC = "lesser library affero", "noncommercial sharealike noderivatives nc sa nd"
TELLING = {
    "MIT notice": ("mit", ""), "Apache-2.0": ("apache 2", ""), "Apache-2.0 notice": ("apache 2", ""),
    "BSD notice": ("bsd", ""), "BSD-2-Clause notice": ("bsd-2-clause", ""),
    "BSD-3-Clause notice": ("bsd-3-clause", ""),
    "BSD-2-Clause": ("by", "endorse promote"), "BSD-3-Clause": ("endorse promote", ""),
    "GPL-2.0": ("general public 2", _OTHER_GNU), "GPL-3.0": ("general public 3", _OTHER_GNU),
    "LGPL-2.1": ("lesser 2.1", ""), "LGPL-3.0": ("lesser 3", ""), "AGPL-3.0": ("affero 3", ""),
    "CC-BY-4.0": ("attribution 4", _OTHER_CC), "CC-BY-4.0 notice": ("by 4", _OTHER_CC),
    "CC-BY-NC-4.0": ("attribution-noncommercial 4", ""), "CC-BY-NC-4.0 notice": ("by-nc 4", ""),
    "CC-BY-SA-4.0": ("attribution-sharealike 4", ""), "CC-BY-SA-4.0 notice": ("by-sa 4", ""),
}
TELLING |= {f"{name} notice": TELLING[name] for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")}
# Ways to write a version that mean the same.
_SAME = {f"{v}{n}{zero}": n for n in "1234" for v in ("", "v") for zero in ("", ".0")} | {"v2.1": "2.1"}
_WORD = re.compile(r"\w+(?:[.\-]\w+)*")


def words(text: str | None) -> list[str]:
    return [_SAME.get(w, w) for w in _WORD.findall((text or "").lower())]


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence of ``pairs``, ordered by their first number, whose second number rises."""
    tops: list[int] = []
    ends: list[int] = []
    back = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back[i] = ends[pile - 1] if pile else -1
        tops[pile:pile + 1], ends[pile:pile + 1] = [b], [i]
    out, i = [], ends[-1] if ends else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Matched positions (in text, in template), rising in both."""
    matched, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            matched.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matched.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once = {w for w, n in Counter(template[b:b_end]).items() if n == 1}
        once &= {w for w, n in Counter(text[a:a_end]).items() if n == 1}
        where = {w: j for j, w in enumerate(template[b:b_end], b) if w in once}
        anchors = _increasing([(i, where[w]) for i, w in enumerate(text[a:a_end], a) if w in once])
        for i, j in anchors:
            matched.append((i, j))
            todo.append((a, i, b, j))
            a, b = i + 1, j + 1
        if anchors:
            todo.append((a, a_end, b, b_end))
    return sorted(matched)


def scan(text: str | None, templates: dict[str, list[str]], coverage: float) -> list[tuple]:
    """(template, coverage, first word, last word) of every notice in a text.

    If ``coverage`` of a template is present, then among any words of it that
    make up more than the rest, one is matched.  So only the surroundings of
    the template's words that are rarest in the text are aligned.
    """
    found = []
    own = words(text)
    vocabulary = {w for t in templates.values() for w in t}.intersection(own)
    if not vocabulary:
        return found
    at: dict[str, list[int]] = {w: [] for w in vocabulary}
    for i, w in enumerate(own):
        if w in at:
            at[w].append(i)
    for name, template in templates.items():
        need = math.ceil(coverage * len(template))
        telling, others = (set(x.split()) for x in TELLING.get(name, ("", "")))
        telling &= set(template)
        if not telling.issubset(at):
            continue
        if sum(w in at for w in template) < need:
            continue
        rare = sorted(range(len(template)), key=lambda j: len(at.get(template[j], ())))
        hits, slack = [], len(template) // 2 + 2
        for start in sorted({i - j for j in rare[:len(template) - need + 1] for i in at.get(template[j], ())}):
            # Without its surroundings first: a copy next to it would hide the words that are unique.
            low = max(0, start)
            near = align(own[low:start + len(template)], template)
            if len(near) < len(template):
                wide = align(own[max(0, start - slack):max(0, start) + len(template) + slack], template)
                if len(wide) > len(near):
                    low, near = max(0, start - slack), wide
            if len(near) >= need and telling.issubset(template[j] for _, j in near) and others.isdisjoint(
                    own[low + near[0][0]:low + near[-1][0] + 1]):
                hits.append((-len(near), near[-1][0] - near[0][0], low + near[0][0], low + near[-1][0]))
        taken: list[tuple[int, int]] = []
        for n, _, first, last in sorted(hits):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                found.append((name, -n / len(template), first, last))
    return found


def _scan_all(batches: Iterator[pd.DataFrame], templates: dict[str, list[str]],
              coverage: float) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(doc, *hit) for doc, text in zip(batch["doc_id"], batch["text"])
                for hit in scan(text, templates, coverage)]
        yield pd.DataFrame(rows, columns=["doc_id", "license", "coverage", "first_word", "last_word"])


def license_notices(docs: DataFrame, coverage: float = 0.8,
                    templates: dict[str, str] | None = None) -> DataFrame:
    """Every license notice in every whole text, one row each.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``license``,
    ``coverage`` (share of the template's words matched in order),
    ``first_word`` and ``last_word`` (word positions of the match).  Notices of
    one template do not overlap; the best match comes first and ties go to the
    earlier one.  Null and empty texts, and texts without a notice, give no row.
    """
    lists = {name: words(text) for name, text in (templates or TEMPLATES).items()}
    return docs.select("doc_id", "text").mapInPandas(
        partial(_scan_all, templates=lists, coverage=coverage),
        "doc_id long, license string, coverage double, first_word long, last_word long")
