from __future__ import annotations

import random
import re

import pytest

from panelhouse.llm.license_templates import TEMPLATES
from panelhouse.llm.licenses import (
    ROWS_PER_BAND,
    min_window_similarity,
    plan_bands,
    scan_licenses,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, sort_by_doc_id, documents, generate_text


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def test_lsh_bands_bound_false_negative_rate_at_min_similarity():
    sizes = range(3, 300)
    for size, banding in zip(sizes, plan_bands(sizes, 0.8, 0.001)):
        assert (
            1 - min_window_similarity(size, 0.8) ** ROWS_PER_BAND
        ) ** banding.n_bands <= 0.001


def test_scan_licenses_matches_brute_force(spark):
    rng, texts = random.Random(0), [*EDGE_CASE_TEXTS]
    for i, (_, notice) in enumerate(TEMPLATES * 12):
        words = notice.split()
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = ["also"] * rng.randrange(2)
        texts.append(
            f"{generate_text(i, i % 11)} {' '.join(words)} {generate_text(0, i % 5)}"
        )
    for text, row in zip(
        texts, sort_by_doc_id(scan_licenses(documents(spark, texts))), strict=True
    ):
        containments = [
            (n, len(shingles(t) & shingles(text)) / len(shingles(t)))
            for n, t in TEMPLATES
        ]
        actual = [(match.license, match.containment) for match in row.license_matches]
        assert actual == sorted(pair for pair in containments if pair[1] >= 0.8)


def test_best_matching_template_determines_license_at_any_offset(spark):
    fragments = ["released under the", "under the mit", "the mit license"]
    texts = [
        "This work is LICENSED under the GNU General Public\nLicense -- version 3",
        f"All rights reserved. {generate_text('long', 150_000)} Licensed under CC BY-NC 4.0.",
        f" {generate_text('gap', 40)} ".join(fragments),
        "all rights reserved " * 2000,
    ]
    rows = sort_by_doc_id(scan_licenses(documents(spark, texts)))
    reserved = "LicenseRef-All-Rights-Reserved"
    assert [r.licenses for r in rows] == [
        ["GPL-3.0"],
        ["CC-BY-NC-4.0", reserved],
        [],
        [reserved],
    ]
    assert [match[2:] for match in rows[1].license_matches] == [
        (150_003, 150_009),
        (0, 2),
    ]


def test_resolves_license_variant_and_version_or_falls_back_to_family(spark):
    gnu_header = (
        "This is free software: you can redistribute it and/or modify it under the terms of the GNU"
        " {} Public License as published by the Free Software Foundation, either version {} of the"
        " License, or (at your option) any later version."
    )
    bsd_notice = (
        "Redistribution and use in source and binary forms, with or without modification, are"
        f" permitted provided that the following conditions are met: {generate_text('two clauses', 55)}"
    )
    third_clause = (
        "3. Neither the name of Example Corp. nor the names of its contributors may be used to"
        " endorse or promote products derived from this software without specific prior written"
        " permission."
    )
    expected = {
        gnu_header.format("Affero General", "3"): ["AGPL-3.0"],
        gnu_header.format("Lesser General", "2.1"): ["LGPL-2.1"],
        gnu_header.format("General", "2").replace("modify", "change"): ["GPL-2.0"],
        gnu_header.format("General", "1"): ["GPL"],
        gnu_header.format("Unheard Of General", "3"): ["GPL"],
        "Licensed under the GNU Lesser General Public License, version 2.1": [
            "LGPL-2.1"
        ],
        "Licensed under the GNU General Public License, version 1": ["GPL"],
        bsd_notice: ["BSD-2-Clause"],
        f"{bsd_notice} {third_clause}": ["BSD-3-Clause"],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "Licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "Creative Commons Attribution-NoDerivatives 4.0 International License": [
            "CC-BY-ND-4.0"
        ],
    }
    rows = sort_by_doc_id(scan_licenses(documents(spark, expected)))
    assert [row.licenses for row in rows] == list(expected.values())


def test_reports_all_tied_licenses(spark):
    templates = [(name, "free for all to use") for name in ("Second-1", "First-2")]
    (row,) = scan_licenses(
        documents(spark, ["Free for all to use!"]), templates
    ).collect()
    assert row.licenses == ["First-2", "Second-1"]


def test_rejects_template_shorter_than_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), [("MIT", "MIT License")])
