from __future__ import annotations

import random
import re
from dataclasses import astuple

import pytest

from tests.llm.made_up import create_documents_df, prose, words
from tests.support.compare import assert_rows_equal, read_table_rows
from wiretally.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    COMMON_TEMPLATES,
    LICENSE_GRANTS,
    Template,
)
from wiretally.llm.licenses import MatchRule, LicenseScanner, scan_licenses
from wiretally.llm.queries import license_findings


@pytest.fixture(scope="module")
def scanner() -> LicenseScanner:
    return LicenseScanner(COMMON_TEMPLATES, astuple(MatchRule()))


def names(matches: list[tuple]) -> list[str]:
    return sorted({name for name, *_ in matches})


def test_identifies_each_template_at_any_offset(scanner):
    for offset in (0, 1, 7, 130):
        padding = prose(offset, 1)
        texts = [f"{padding} {text.upper()} {padding}" for _, text in COMMON_TEMPLATES]
        assert list(map(names, scanner.scan(texts))) == [
            [name] for name, _ in COMMON_TEMPLATES
        ]


def test_ignores_near_misses_and_notices_split_across_texts(scanner):
    texts = [
        "GNU General Public License, version 9",
        LICENSE_GRANTS["MIT"][:250],
        "All rights",
        "reserved",
    ]
    assert scanner.scan(texts) == [[], [], [], []]


def test_retrieval_matches_brute_force():
    def get_shingles(tokens: list[str]) -> set[tuple[str, ...]]:
        return set(zip(tokens, tokens[1:], tokens[2:]))

    rng, rule = random.Random(1), MatchRule()
    templates = {
        str(size): words(size, size) for size in (3, 6, 14, 19, 34, 35, 120, 700)
    }
    texts, expected = [], []
    for i, (name, template) in enumerate(list(templates.items()) * 25):
        noisy_copy = [word if rng.random() > 0.1 else "other" for word in template]
        overlap = len(get_shingles(noisy_copy) & get_shingles(template))
        total = len(get_shingles(template))
        texts.append(" ".join([*words(rng.randrange(300), -i), *noisy_copy, "end"]))
        expected.append([(name, overlap / total)] * (overlap >= rule.needed(total)))
    results = LicenseScanner(
        [(n, " ".join(t)) for n, t in templates.items()], astuple(rule)
    ).scan(texts)
    assert [[match[:2] for match in matches] for matches in results] == expected
    assert 50 < sum(map(len, expected)) < 150


def test_reports_licenses_and_spans_for_edge_case_rows(spark):
    def build_match(name: str, start: int, length: int) -> dict:
        return {
            "license": name,
            "containment": 1.0,
            "start": start,
            "end": start + length,
        }

    long_text = prose(100_000, 1)
    rows = [(1, None), (None, ""), *[(2, "😀 CC BY 4.0; the MIT\nLicense")] * 2]
    rows.append((3, f"{long_text} all rights reserved"))
    expected = [(1, [], []), (None, [], [])]
    expected += [
        (
            2,
            ["CC-BY-4.0", "MIT"],
            [build_match("CC-BY-4.0", 2, 9), build_match("MIT", 13, 15)],
        )
    ] * 2
    expected.append(
        (
            3,
            [ALL_RIGHTS_RESERVED],
            [build_match(ALL_RIGHTS_RESERVED, len(long_text) + 1, 19)],
        )
    )
    assert_rows_equal(
        scan_licenses(create_documents_df(spark, rows, "licenses")).drop("text"),
        expected,
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_breaks_ties_by_template_order_and_rejects_short_templates(spark):
    tied_scanner = LicenseScanner(
        [("b", "one two three"), ("a", "One, two, three")], astuple(MatchRule())
    )
    assert names(tied_scanner.scan(["one two three"])[0]) == ["b"]
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(create_documents_df(spark, []), [Template("x", "two words")])


def test_sample_licenses_match_regex_search(spark, sample_tables):
    patterns = {
        "Apache-2.0": r"Apache License, Version 2\.0",
        "CC-BY-NC-4.0": r"CC BY-NC 4\.0",
        "GPL-3.0": "GNU General Public License, version 3",
        ALL_RIGHTS_RESERVED: r"All rights reserved\b",
        "MIT": r"the MIT License\b",
    }
    expected = [
        (
            row["doc_id"],
            [name for name in patterns if re.search(patterns[name], row["text"], re.I)],
        )
        for row in read_table_rows(sample_tables, "documents")
    ]
    assert_rows_equal(license_findings(spark, sample_tables).drop("matches"), expected)
