"""Licence notices: texts of restricted licences, and coverage against a version that tries all chains."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamrelay.llm import licenses

GPL = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as published by "
    "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
CC = "This work is licensed under a Creative Commons {} License. 2"
TEXTS = {
    CC.format("Attribution 4.0 International"): "cc-by",
    CC.format("Attribution 3.0 Unported"): "cc-by",
    CC.format("Attribution-ShareAlike 4.0 International"): "cc-by-sa",
    CC.format("Attribution-NonCommercial 4.0 International"): "cc-by-nc",
    CC.format("Attribution-NoDerivatives 4.0 International"): "cc-by-nd",
    CC.format("Attribution-NonCommercial-ShareAlike 4.0 International"): "cc-by-nc-sa",
    CC.format("Attribution-NonCommercial-NoDerivatives 4.0 International"): "cc-by-nc-nd",
    CC.format("Attribution-NonCommercial-NoDerivs 4.0 International"): "",  # an unusual name gets no label rather than a freer one
    "Creative Commons Attribution-NonCommercial 4.0 International Public License": "cc-by-nc",
    GPL.format("General Public", 3): "gpl-3",
    GPL.format("General Public", 2): "gpl-2",
    GPL.format("General Public", 1): "gpl-1",
    GPL.format("Affero General Public", 3): "agpl-3",
    GPL.format("Lesser General Public", 3): "lgpl",
    GPL.format("Lesser General Public", 2.1): "lgpl",
    "Licensed under the GNU Affero General Public License, version 3": "agpl-3",
    "Licensed under the GNU General Public License version 3. Licensed under the GNU Affero General Public License version 3": "agpl-3,gpl-3",
    "Licensed under the GNU General Public License version 4": "",
    "Redistribution and use in source and binary forms, with or without modification, are not permitted provided that the following conditions are met": "",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.": "apache-2",
    "Licensed under the Acme License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.": "",
}


def test_restricted_works_get_no_freer_label(spark):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    scans = rows.select("text", licenses.license_scan(F.col("text")).alias("s")).collect()
    labels = {r.text: ",".join(sorted({x.label for x in r.s.spans})) for r in scans}
    assert labels == TEXTS


def chained_share(text, notice):
    """The largest share of a notice that a chain of maximal matches covers, with every chain tried."""
    n, own = len(notice), []
    for i in range(len(text)):
        for k in range(n):
            size = 0
            while i + size < len(text) and k + size < n and text[i + size] == notice[k + size]:
                size += 1
            # What the operator sees are the longest matches that end at each word of the text.
            own += [(i, k, s) for s in range(licenses.MIN_MATCH, size + 1)]
    longest = {}
    for i, k, s in own:
        longest[i + s] = max(longest.get(i + s, 0), s)
    own = sorted((i + s, k + s, s) for i, k, s in own if s == longest[i + s] and longest.get(i + s + 1, 0) != s + 1)
    best = {}
    for end, stop, size in own:
        start = end - size
        best[end, stop] = max(
            [size] + [w + min(end - max(start, e), stop - p) for (e, p), w in best.items() if e < end and p < stop and start - e <= licenses.MAX_GAP]
        )
    return max(best.values(), default=0) / n


@pytest.mark.parametrize("seed", range(4))
def test_shares_equal_all_chains(seed):
    rng = random.Random(seed)
    for _ in range(60):
        notice = [rng.choice("abcdefgh") for _ in range(14)]
        text = []
        for _ in range(rng.randrange(1, 5)):
            at = rng.randrange(10)
            text += notice[at : at + rng.randrange(3, 12)] + [rng.choice("abcdefgh") for _ in range(rng.randrange(16))]
        scanner = licenses.Scanner({}, [licenses.Notice("x", " ".join(notice))])
        number = {w: i for i, w in enumerate(sorted(set(notice)))}
        numbers = [number.get(w, -1) for w in text]
        matches = []
        for _, start, end in scanner.runs(np.array(numbers), np.array([0, len(numbers)])):
            matches += scanner.matches(numbers[start:end], int(start))[0]
        got = scanner.covered(matches, numbers).get(0, (0.0,))[0]
        assert got == pytest.approx(chained_share(text, notice)), (notice, text)
