"""Find licence notices in whole texts.

Templates and texts are cut into overlapping windows of words. Each window's set
of word pairs has a MinHash signature in bands; windows that agree with a
template's window in any band are candidates. With 8 bands of 2 rows, sets that
share 80 % of their pairs collide with a probability of 99.97 %, equal ones always.
The exact share of the template's pairs that the window holds then decides, and
pairs that tell a licence from a similar one must be among them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlab.llm import hashed_text as ht

#: Licences whose notices follow a pattern: name, title and version.
GNU = [
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
]
CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-SA", "Attribution-ShareAlike"),
]
#: Other public licence notices as they stand in works, each with the name of its licence.
PHRASES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "under the Apache 2.0 License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "under the BSD License"),
    ("BSD", "BSD 2-Clause License"),
    ("BSD", "BSD 3-Clause License"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("EPL-2.0", "Eclipse Public License 2.0"),
    ("EPL-2.0", "Eclipse Public License, Version 2.0"),
    ("ISC", "with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("ISC", "under the ISC License"),
    ("MIT", "under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages"),
    ("proprietary", "All rights reserved"),
]
#: Identifiers of the SPDX licence list, as in `SPDX-License-Identifier: MIT`, where the name above is not one.
IDENTIFIERS = {"BSD": ["BSD-2-Clause", "BSD-3-Clause"], "proprietary": []}


def _notices() -> list[tuple[str, str]]:
    """All notices, each with the name of its licence."""
    found = list(PHRASES)
    for name, title, version in GNU:
        found += [(name, f"{title}, version {version}"), (name, f"{title} v{version}"), (name, f"version {version} of the {title}"),
                  (name, f"{title} as published by the Free Software Foundation, either version {version}")]
    for code, title in CREATIVE_COMMONS:
        found += [(f"CC-{code}-4.0", f"CC {code} 4.0"), (f"CC-{code}-4.0", f"Creative Commons {title} 4.0 International")]
    names = dict.fromkeys(name for name, _ in found)
    return found + [(name, f"SPDX-License-Identifier: {i}") for name in names for i in IDENTIFIERS.get(name, [name])]


NOTICES = _notices()
#: Most words in a window; longer templates have several, half a window apart.
WINDOW = 16
BANDS, ROWS = 8, 2
#: Least share of a template window's word pairs that a text's window must hold.
CONTAINED = 0.8
#: Templates of two licences that share this much are similar: the pairs that only one has must be found.
SIMILAR = 0.5
SEEDS = np.random.default_rng(3).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)


def _pairs(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Hashes of neighbouring words for runs of rows, and where each text begins in them."""
    for rows, data, bounds in ht.chunks(texts):
        words, _, _, firsts = ht.words(data, bounds, ht.PUNCTUATION)
        pairs, owner = ht.shingles(words, firsts, 2)
        yield rows, pairs, np.searchsorted(owner, np.arange(len(bounds)))


def _bands(pairs: np.ndarray, width: int) -> np.ndarray:
    """Band values (windows x BANDS) of every `width` neighbouring pairs."""
    view = np.lib.stride_tricks.sliding_window_view(pairs, width)
    rows = [np.lib.stride_tricks.sliding_window_view(ht.mixed(pairs * seed), width).min(axis=1) for seed in SEEDS]
    return np.stack([ht.mixed(rows[i] * ht.BASE + rows[i + 1]) for i in range(0, len(rows), ROWS)], axis=1) if len(view) else np.zeros((0, BANDS), np.uint64)


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Find the notices that each whole text holds.

    Returns one row per input row: `doc` (the columns in `carry`, by default all)
    and `licenses`, an array of licence name, `contained` (share of the template
    window's word pairs found, the best of all places) and `places` (their number),
    sorted by name. Where notices overlap, the fullest match counts. It is empty for null and empty texts.
    Notices need two words at least.
    """
    windows = []
    for _, pairs, firsts in _pairs(pa.array([t for _, t in notices])):
        for (name, _), a, b in zip(notices, firsts, firsts[1:]):
            width = min(int(b - a), WINDOW - 1)
            windows += [(name, pairs[i:i + width]) for i in sorted({*range(a, b - width, WINDOW // 2), b - width})]
    needed = [_telling(name, pairs, windows) for name, pairs in windows]
    tables = {width: [(name, w, n, _bands(w, width)[0]) for (name, w), n in zip(windows, needed) if len(w) == width] for width in sorted({len(w) for _, w in windows})}
    telling = {width: np.unique(np.concatenate([w for _, w, _, _ in templates])) for width, templates in tables.items()}
    every = np.unique(np.concatenate([*telling.values()]))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("doc"), F.col(f"`{text}`").alias("text"))
    kind = pa.list_(pa.struct([("license", pa.string()), ("contained", pa.float64()), ("places", pa.int64())]))

    def matches(pairs: np.ndarray, known: np.ndarray, width: int) -> Iterator[tuple[float, int, int, str]]:
        """Share, first and last pair and name of each match of templates with `width` pairs; `known` are the places of any template's pairs."""
        known = known[np.isin(pairs[known], telling[width])]
        needed = int(np.ceil(CONTAINED * width))
        # A window that holds enough of a template has that many of its pairs close together.
        dense = known[:max(len(known) - needed + 1, 0)][known[needed - 1:] - known[:max(len(known) - needed + 1, 0)] < width]
        for group in np.split(dense, np.flatnonzero(np.diff(dense) > width) + 1):
            if len(group):
                first = max(group[0] - width, 0)
                part = pairs[first:group[-1] + 2 * width]
                bands = _bands(part, width) if len(part) >= width else np.zeros((0, BANDS), np.uint64)
                for name, template, apart, own in tables[width]:
                    for at in np.flatnonzero((bands == own).any(axis=1)).tolist():
                        share = float(np.isin(template, part[at:at + width]).mean())
                        if share >= CONTAINED and np.isin(apart, part[at:at + width]).all():
                            yield share, first + at, first + at + width, name

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            licenses: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for rows, pairs, firsts in _pairs(batch.column("text")):
                known = np.flatnonzero(np.isin(pairs, every))
                found: dict[int, list] = {}
                for width in tables:
                    for share, first, last, name in matches(pairs, known, width):
                        doc = int(np.searchsorted(firsts, first, "right")) - 1
                        if last <= firsts[doc + 1]:
                            found.setdefault(doc, []).append((-share, first - last, first, last, name))
                for doc, all_matches in found.items():
                    licenses[rows.start + doc] = _best(all_matches)
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(licenses, kind)], ["doc", "licenses"])

    found = T.StructType([T.StructField("license", T.StringType()), T.StructField("contained", T.DoubleType()), T.StructField("places", T.LongType())])
    return rows.mapInArrow(run, T.StructType([rows.schema["doc"], T.StructField("licenses", T.ArrayType(found))]))


def _telling(name: str, pairs: np.ndarray, windows: list[tuple[str, np.ndarray]]) -> np.ndarray:
    """The pairs of a template window that some similar window of another licence lacks."""
    others = (np.isin(pairs, other) for licence, other in windows if licence != name)
    return pairs[np.any([np.zeros(len(pairs), bool), *(~held for held in others if held.mean() >= SIMILAR)], axis=0)]


def _best(matches: list[tuple[float, int, int, int, str]]) -> list[dict]:
    """The fullest, then longest match at each place, gathered by licence."""
    taken: list[tuple[int, int]] = []
    found: dict[str, dict] = {}
    for share, _, first, last, name in sorted(matches):
        if all(last <= a or first >= b for a, b in taken):
            taken.append((first, last))
            entry = found.setdefault(name, {"license": name, "contained": -share, "places": 0})
            entry["places"] += 1
    return [found[name] for name in sorted(found)]
