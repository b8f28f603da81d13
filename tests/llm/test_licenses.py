"""Test license detection and inheritance. All files and copyright holders are fictional."""

import math
import re
import textwrap

import pytest

from tallyspan.llm import licenses
from tallyspan.llm.license_templates import TEMPLATES
from tallyspan.llm.licenses import scan_licenses
from tests.helpers import multiset, make_df, rows
from tests.llm.corpus import TextGenerator, collect_by_id, with_conflicting_columns

FILE_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
MIT = TEMPLATES["MIT"][-1]
GPL = TEMPLATES["GPL-3.0"][1]


def tree(spark, files):
    return make_df(
        spark, [(n, *file) for n, file in enumerate(files.items())], FILE_SCHEMA
    )


def test_detects_every_template_in_headers_and_license_files(spark):
    files, expected = {}, {}
    for name, variants in TEMPLATES.items():
        for index, variant in enumerate(
            [*variants, f"SPDX-License-Identifier: {name}"]
        ):
            lines = ["Copyright 2024 Example Authors", "", *textwrap.wrap(variant, 72)]
            header = "".join(f"# {line}\n" for line in lines)
            files[f"{name}/{index}/a/main.py"] = f"{header}\nimport os\n"
            files[f"{name}/{index}/b/COPYING.txt"] = "\n".join(lines)
        expected |= {path: name for path in files if path not in expected}
    scanned = scan_licenses(tree(spark, files)).where("origin = 'own'")
    assert dict(scanned.select("path", "license").collect()) == expected


def test_cosine_similarity_uses_tf_idf_vectors(spark):
    templates = {"A": ["license red"], "B": ["license blue"]}
    (row,) = scan_licenses(tree(spark, {"x": "License red, new"}), templates).collect()
    dot_product = 1 + 2 * (1 + math.log(2)) ** 2
    assert (row.license, row.cosine) == (
        "A",
        pytest.approx(math.sqrt(dot_product / (dot_product + 2))),
    )


def test_files_inherit_from_nearest_license_file(spark):
    files = {
        "p/LICENSE": MIT,
        "p/a/b/c.txt": "plain",
        "p/a/own.txt": "Licensed under CC BY-NC 4.0.",
        "p/vendor/LICENSE.md": GPL,
        "p/vendor//deep/d.txt": None,
        "p/vendored.txt": "",
        "p/odd/LICENSE": "Ask us first.",
        "p/odd/e.txt": "plain",
        "p/a/license.py": "import os",
        "pq/f.txt": "Her driving licence was under the seat, along with the rights of way map.",
    }
    scanned = collect_by_id(scan_licenses(tree(spark, files)), "path")
    assert [(scanned[path].license, scanned[path].license_path) for path in files] == [
        ("MIT", "p/LICENSE"),
        ("MIT", "p/LICENSE"),
        ("CC-BY-NC-4.0", "p/a/own.txt"),
        ("GPL-3.0", "p/vendor/LICENSE.md"),
        ("GPL-3.0", "p/vendor/LICENSE.md"),
        ("MIT", "p/LICENSE"),
        ("NOASSERTION", "p/odd/LICENSE"),
        ("NOASSERTION", "p/odd/LICENSE"),
        ("MIT", "p/LICENSE"),
        (None, None),
    ]


def test_license_grant_takes_precedence_over_all_rights_reserved(spark):
    text = f"# Copyright Example.\n# All rights reserved.\n# {TEMPLATES['BSD-3-Clause'][1]}\ncode"
    assert rows(scan_licenses(tree(spark, {"a": text})), "license") == multiset(
        ("BSD-3-Clause",)
    )


def test_handles_edge_case_rows_and_tied_license_files(spark):
    long_text = f"{TextGenerator().text(200_000)}. Released under the MIT License. {TextGenerator().text(50)}"
    records = [
        (1, "LICENSE-MIT", MIT),
        (1, "COPYING", GPL),
        (None, "a", "x"),
        (None, "a", "x"),
    ]
    records += [(3, None, long_text), (4, None, None), (5, "b", "# comment\n" * 50_000)]
    scanned = scan_licenses(
        with_conflicting_columns(make_df(spark, records, FILE_SCHEMA))
    )
    assert rows(scanned, "doc_id", "license", "origin") == multiset(
        *[
            (1, "MIT", "own"),
            (1, "GPL-3.0", "own"),
            *[(None, "GPL-3.0", "inherited")] * 2,
        ],
        *[(3, "MIT", "own"), (4, None, "none"), (5, "GPL-3.0", "inherited")],
    )
    assert scan_licenses(make_df(spark, [], FILE_SCHEMA)).isEmpty()


def test_plans_avoid_python_udfs_and_shuffling_notice_terms(spark, monkeypatch, capsys):
    def with_explain(write):
        return lambda df: df.explain() or write(df)

    for name in ("saved", "staged"):
        monkeypatch.setattr(licenses, name, with_explain(getattr(licenses, name)))
    scan_licenses(tree(spark, {"LICENSE": MIT})).explain()
    plans = capsys.readouterr().out
    assert not any(
        node in plans for node in ("Python", "Arrow", "Pandas", "Cartesian", "Loop")
    )
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((.*notice#.*)", plans)
    assert len(shuffle_keys) == 1 and "term#" not in shuffle_keys[0]
