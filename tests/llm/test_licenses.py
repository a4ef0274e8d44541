from __future__ import annotations

import random
import re
from itertools import product

import pytest

from fareloom.llm import queries
from fareloom.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from fareloom.llm.licenses import LicenseScanConfig, scan_licenses
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_doc_id,
    make_docs_df,
    make_edge_case_rows,
    prose,
    make_texts_df,
    with_conflicting_columns,
)


def make_shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def get_license_text(name: str) -> str:
    return max(
        (template.text for template in STANDARD_TEMPLATES if template.license == name),
        key=len,
    )


def build_text_with_matches(*parts: str | LicenseTemplate) -> tuple[str, list[tuple]]:
    """Return the concatenated text and the expected exact match for each template part."""
    texts, matches, offset = [], [], 0
    for part in parts:
        texts.append(part.text if isinstance(part, LicenseTemplate) else part)
        n_words = len(re.findall(r"[^\W_]+", texts[-1]))
        if isinstance(part, LicenseTemplate):
            matches.append((offset, offset + n_words - 1, part.license, 1))
        offset += n_words
    return " ".join(texts), matches


def assert_matches(spark, cases: list[tuple[str, list[tuple]]], *scan_args) -> None:
    result = collect_by_doc_id(
        scan_licenses(make_texts_df(spark, [text for text, _ in cases]), *scan_args)
    )
    for n, (_, expected) in enumerate(cases):
        assert [tuple(match.values()) for match in result[n]["matches"]] == expected
        assert result[n]["licenses"] == sorted({match[2] for match in expected})


def test_each_template_matches_only_its_own_license_at_any_alignment(spark):
    cases = [
        (
            f"{prose(n, n_before)} {template.text.upper()}\n{prose(-n, n_after)}",
            [template.license],
        )
        for n, template in enumerate(STANDARD_TEMPLATES)
        for n_before, n_after in [(0, 0), (0, 9), (31, 0), (32, 9), (33, 1)]
    ]
    result = collect_by_doc_id(
        scan_licenses(make_texts_df(spark, [text for text, _ in cases]))
    )
    assert [result[n]["licenses"] for n in range(len(cases))] == [
        names for _, names in cases
    ]


@pytest.mark.parametrize(
    "scan", [LicenseScanConfig(), LicenseScanConfig(window=6, stride=2, band_rows=2)]
)
def test_containment_of_edited_passages_matches_brute_force(spark, scan):
    rng = random.Random(0)
    words = [f"term{n}" for n in range(42)]
    template, texts = " ".join(words), []
    for n in range(150):
        edited = list(words)
        for pos in rng.sample(range(42), rng.randint(0, 5)):
            edited[pos] = rng.choice(["", "other", f"{words[pos]} more"])
        texts.append(
            f"{prose(n, rng.randint(0, 300))} {' '.join(edited)} {prose(-n, 20)}"
        )
    containments = [
        len(make_shingles(text) & make_shingles(template)) / 40 for text in texts
    ]
    assert 0.8 in containments and 0.775 in containments

    result = collect_by_doc_id(
        scan_licenses(
            make_texts_df(spark, texts), [LicenseTemplate("Own", template)], scan
        )
    )
    for n, containment in enumerate(containments):
        assert [match["containment"] for match in result[n]["matches"]] == [
            containment
        ] * (containment >= 0.8)


def best_by_trying_every_template(text: str) -> list[str]:
    """Find the best-matching license by brute force, assuming at most one notice in the text."""
    text_shingles = make_shingles(text)
    candidates = []
    for name, template_text, required_phrases in STANDARD_TEMPLATES:
        template_shingles = make_shingles(template_text)
        if len(template_shingles & text_shingles) >= 0.8 * len(
            template_shingles
        ) and all(
            make_shingles(phrase) <= text_shingles for phrase in required_phrases
        ):
            candidates.append(
                (
                    len(template_shingles & text_shingles)
                    - len(template_shingles - text_shingles),
                    name,
                )
            )
    return [max(candidates)[1]] if candidates else []


def test_identifies_real_world_notice_variants(spark):
    # The copyright holder is fictional.
    bsd_text = get_license_text("BSD-3-Clause").replace(
        "copyright holder", "University of Nowhere at All"
    )
    gpl_text = get_license_text("GPL-2.0")
    cases = {
        bsd_text: "BSD-3-Clause",
        re.sub(r"[123]\.", "*", bsd_text): "BSD-3-Clause",
        gpl_text.replace("GNU", "GNU Lesser"): "LGPL-2.0",
        gpl_text.replace("GNU", "GNU Library"): "LGPL-2.0",
        gpl_text.replace("2 of the License", "1, or any later version"): "GPL-1.0",
        gpl_text.replace("either ", ""): "GPL-2.0",
        get_license_text("LGPL-2.1").replace(
            " of the License", ", or any later version"
        ): "LGPL-2.1",
        gpl_text.replace("version 2", "version 7"): None,
        gpl_text.replace("GNU General", "Nowhere"): None,
        "under the terms of the MIT OpenCourseWare agreement": None,
        "Photo: CC BY-SA 3.0": "CC-BY-SA-3.0",
        "Creative Commons Attribution-NoDerivs 2.0 Generic": "CC-BY-ND-2.0",
        "Licence: GNU GPL v3": "GPL-3.0",
        "see https://creativecommons.org/licenses/by-nc/4.0/": "CC-BY-NC-4.0",
    }
    texts = [f"{prose(n, n)} {text} {prose(-n, 9)}" for n, text in enumerate(cases)]
    result = collect_by_doc_id(scan_licenses(make_texts_df(spark, texts)))
    expected = [[name] if name else [] for name in cases.values()]
    assert [result[n]["licenses"] for n in range(len(texts))] == expected
    assert list(map(best_by_trying_every_template, texts)) == expected


def test_detects_notice_whose_text_is_contained_in_another_template(spark):
    bsd2, bsd3 = (
        LicenseTemplate(name, get_license_text(name))
        for name in ("BSD-2-Clause", "BSD-3-Clause")
    )
    pairs = [(bsd3, bsd2), (bsd2, bsd3), (bsd2, bsd2)]
    assert_matches(
        spark,
        [
            build_text_with_matches(first, prose(1, 5_000), second)
            for first, second in pairs
        ],
    )


def test_nearby_similar_notices_get_separate_spans(spark):
    names = ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "BSD-2-Clause", "BSD-3-Clause"]
    templates = [LicenseTemplate(name, get_license_text(name)) for name in names]
    cases = [
        build_text_with_matches(first, prose(gap, gap), second)
        for first, second, gap in product(templates, templates, [0, 3, 40])
    ]
    gpl2, gpl3 = (
        LicenseTemplate(f"GPL-{n}.0", f"GNU General Public License, version {n}")
        for n in "23"
    )
    assert_matches(
        spark,
        [
            *cases,
            build_text_with_matches(gpl2, "or the", gpl3),
            build_text_with_matches(*STANDARD_TEMPLATES),
        ],
    )


def test_adjacent_edited_notices_are_not_merged_and_reordered_notices_match(spark):
    words = [f"term{n}" for n in range(42)]
    early_edit, late_edit = (
        " ".join([*words[:pos], "other", *words[pos + 1 :]]) for pos in (5, 35)
    )
    reordered = " ".join(words[20:] + words[:20])
    cases = [
        (
            f"{early_edit} {late_edit}",
            [(0, 41, "Own", 37 / 40), (42, 83, "Own", 37 / 40)],
        ),
        (reordered, [(0, 41, "Own", 38 / 40)]),
        (
            f"{early_edit} {reordered}",
            [(0, 41, "Own", 37 / 40), (42, 83, "Own", 38 / 40)],
        ),
    ]
    assert_matches(spark, cases, [LicenseTemplate("Own", " ".join(words))])


def test_suppressed_match_does_not_suppress_overlapping_matches(spark):
    templates = [
        LicenseTemplate("A", "a b c d e f"),
        LicenseTemplate("B", "f g h i j"),
        LicenseTemplate("C", "j k l m"),
    ]
    expected = [(0, 5, "A", 1), (9, 12, "C", 1)]
    assert_matches(spark, [("a b c d e f g h i j k l m", expected)], templates)


def test_band_count_bounds_false_negative_probability():
    config = LicenseScanConfig()
    n_bands = config.bands(range(1, 200))
    assert all(
        (1 - config.least_similarity(n)) ** n_bands <= 1e-4 for n in range(1, 200)
    )
    assert (
        LicenseScanConfig(max_miss_chance=1e-8).bands([1])
        > config.bands([1])
        > config.bands([2])
    )


def test_handles_edge_case_rows_trailing_notices_and_scattered_fragments(spark):
    fragments = ["Apache License Version", "License Version 2", "Version 2.0"]
    scattered_text = f" {prose(1, 200)} ".join(fragments)
    rows = [
        *make_edge_case_rows(),
        *[
            (
                100,
                f"{LONG_TEXT}\nAll rights reserved. CC BY-SA 4.0. All rights reserved.",
            )
        ]
        * 2,
        (101, scattered_text),
        (102, "All rights are reserved for the MIT students with a license"),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "tokens", "licenses", "template", "start", "band"
    )
    result = scan_licenses(docs_df).collect()
    assert len(result) == len(rows)
    expected = [
        (40_000, 40_002, "All-Rights-Reserved", 1),
        (40_003, 40_007, "CC-BY-SA-4.0", 1),
        (40_008, 40_010, "All-Rights-Reserved", 1),
    ]
    for row in result:
        assert list(map(tuple, row.matches)) == (expected if row.doc_id == 100 else [])


def test_long_text_with_many_notices_is_not_copied_per_match(spark):
    row = scan_licenses(
        make_texts_df(spark, ["All rights reserved. " * 50_000])
    ).first()
    expected = [
        (start, start + 2, "All-Rights-Reserved", 1) for start in range(0, 150_000, 3)
    ]
    assert list(map(tuple, row.matches)) == expected


def test_handles_empty_input_and_rejects_short_templates(spark):
    assert scan_licenses(make_docs_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(make_docs_df(spark, []), [LicenseTemplate("Short", "two words")])


def test_sample_corpus_findings_match_license_mentions(spark, sample_dir):
    findings_df = queries.license_findings(spark, sample_dir)
    rows = findings_df.join(
        queries.read_documents(spark, sample_dir), "doc_id"
    ).collect()
    expected_ids = {
        row.doc_id
        for row in rows
        if re.search("(?i)licensed? |license\\.|rights reserved", row.text)
    }
    assert expected_ids and {row.doc_id for row in rows if row.licenses} == expected_ids
