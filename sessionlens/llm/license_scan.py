"""License scans: find licence notices and headers inside documents, also altered ones.

Each text is cut into overlapping windows of shingles (five bare words, or all words of a shorter template). MinHash values of a window
are looked up among those of the templates; a shared value makes the pair a candidate, and the exact
share of the template's shingles found in the window decides. Template lengths are rounded up to powers of
two; windows are twice as long and start every such length, so a notice lies whole in one of them. The number
of MinHash values follows from the template that fills its windows least: a notice that holds just the asked
share of it is missed with a probability of about ``MISSED`` at most.

Defined results: null and empty texts have no notice. A template of fewer than five words is one shingle of
its own length and is found only unaltered.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .words import bare_words, hashes, in_portions, joined_hashes, mixed, windows

SHINGLE = 5
MISSED = 1e-4

#: Short notices and the opening sentences of common licences, by SPDX identifier.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

_NOTICE = {"license": (T.StringType(), pa.string()), "template": (T.IntegerType(), pa.int32()),
           "containment": (T.DoubleType(), pa.float64()), "first_word": (T.IntegerType(), pa.int32())}


class TemplateIndex:
    """MinHash values of the templates, grouped by words in a shingle and template length (in doubling steps)."""

    def __init__(self, templates: tuple[tuple[str, str], ...], min_containment: float = 0.8):
        self.names = [name for name, _ in templates]
        words = [hashes(bare_words(text)) for _, text in templates]
        self.shingles = [np.unique(windows(own, SHINGLE)) for own in words]
        self.classes: dict[int, dict[int, list[int]]] = {}
        for number, own in enumerate(self.shingles):
            if len(own):
                lengths = self.classes.setdefault(min(SHINGLE, len(words[number])), {})
                lengths.setdefault(1 << (len(own) - 1).bit_length(), []).append(number)

        self.seeds = {(size, length): self._seeds(length, numbers, min_containment)
                      for size, lengths in self.classes.items() for length, numbers in lengths.items()}

    def _seeds(self, length: int, numbers: list[int], min_containment: float) -> np.ndarray:
        """One seed for each MinHash value that the templates of one length class need."""
        similarity = 1.0
        for own in (len(self.shingles[number]) for number in numbers):
            shared = min(own, max(1, math.ceil(min_containment * own - 1e-9)))
            similarity = min(similarity, shared / (2 * length + own - shared))
        return mixed(np.arange(1, math.ceil(math.log(MISSED) / math.log1p(-similarity)) + 1, dtype=np.uint64)) | np.uint64(1)

    def candidates(self, found: np.ndarray, size: int) -> set[tuple[int, int, int]]:
        """(template, first, end) of windows of ``found``, shingles of ``size`` words, that share a MinHash value with a template."""
        out = set()
        for length, numbers in self.classes[size].items():
            starts = np.arange(0, len(found), length)
            for seed in self.seeds[size, length]:
                cells = np.minimum.reduceat(found * seed, starts)
                value = np.minimum(cells, np.append(cells[1:], cells[-1]))
                for number in numbers:
                    least = (self.shingles[number] * seed).min()
                    out.update((number, int(i) * length, int(i + 2) * length) for i in np.flatnonzero(value == least))
        return out


def find_notices(index: TemplateIndex, texts: list[str | None], min_containment: float) -> list[list[dict]]:
    """The notices in each text: the window with the highest containment per template."""
    out: list[list[dict]] = [[] for _ in texts]
    for first, portion in in_portions(texts):
        words, starts, _ = joined_hashes(portion)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for size in index.classes:
            found = windows(words, size)
            for number, begin, end in index.candidates(found, size):
                places = begin + np.flatnonzero(np.isin(found[begin:end], index.shingles[number]))
                owner = np.searchsorted(starts, places, "right") - 1
                for text in np.unique(owner).tolist():
                    own = places[owner == text]
                    share = len(np.unique(found[own])) / len(index.shingles[number])
                    if share >= min_containment:
                        key = (text, number)
                        best[key] = max(best.get(key, (0.0, 0)), (share, -int(own[0] - starts[text])))
        for (text, number), (share, at) in sorted(best.items()):
            out[first + text].append({"license": index.names[number], "template": number, "containment": share, "first_word": -at})
    return out


def notices_column(templates: tuple[tuple[str, str], ...] = TEMPLATES, min_containment: float = 0.8) -> Callable:
    """A column function: the notices in a text as an array of structs."""
    made: list[TemplateIndex] = []
    kind = T.ArrayType(T.StructType([T.StructField(name, kinds[0]) for name, kinds in _NOTICE.items()]))

    def apply(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(TemplateIndex(templates, min_containment))
        return pa.array(find_notices(made[0], texts.to_pylist(), min_containment),
                        pa.list_(pa.struct([(name, kinds[1]) for name, kinds in _NOTICE.items()])))

    return F.arrow_udf(apply, kind)


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, min_containment: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document and licence template found in it.

    Returns ``id_col``, ``license``, ``template`` (its number), ``containment`` (share of the template's shingles
    in the best window) and ``first_word`` (where in the text, in bare words).
    """
    notices = notices_column(templates, min_containment)(F.col(text_col))
    return docs.select(F.col(id_col), F.explode(notices).alias("notice")).select(id_col, "notice.*")
