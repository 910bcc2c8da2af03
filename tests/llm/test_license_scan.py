"""Tests for license scanning. All file contents and copyright holders are fictional."""

import math
import random

import pyarrow as pa
import pytest

from carestrata.llm import license_scan, queries, queries_sql
from carestrata.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.helpers import assert_matches_sql, tuples
from tests.llm.corpus import (
    documents,
    write_parquet_table,
    huge_text,
    edge_case_rows,
    generate_text,
    words_of,
)

NOTICES = {template.label: template.text for template in TEMPLATES if template.slack}


def split(text):
    return words_of(text, lower=True, pattern=r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def find_reference_matches(texts, templates):
    """Find matches by brute force, trying every template at every word offset of every text."""
    corpus = [
        set(split(text))
        for text in [*texts, *(template.text for template in templates)]
    ]
    matches_per_text = [[] for _ in texts]
    for template in templates:
        template_words, slack = split(template.text), template.slack
        weights = [
            math.log1p(len(corpus) / sum(word in words for words in corpus))
            for word in template_words
        ]
        phrases = [split(phrase) for phrase in template.key_phrases or [template.text]]
        spans = [
            next(
                range(i, i + len(p))
                for i in range(len(template_words))
                if template_words[i : i + len(p)] == p
            )
            for p in phrases
        ]
        anchor = min(
            (pos for span in spans for pos in span),
            key=lambda pos: (-weights[pos], pos),
        )
        for matches, words in zip(matches_per_text, map(split, texts)):

            def occurs_near(span, offset, tolerance):
                starts = range(
                    max(offset + span.start - tolerance, 0),
                    offset + span.start + tolerance + 1,
                )
                return any(
                    words[pos : pos + len(span)]
                    == template_words[span.start : span.stop]
                    for pos in starts
                )

            for offset in range(-len(template_words), len(words)):
                if all(
                    occurs_near(span, offset, 0 if anchor in span else slack)
                    for span in spans
                ):
                    score = sum(
                        w
                        for pos, w in enumerate(weights)
                        if occurs_near(range(pos, pos + 1), offset, slack)
                    )
                    if score / sum(weights) >= 0.8:
                        match_span = (
                            max(offset, 0),
                            min(offset + len(template_words), len(words)),
                        )
                        matches.append(
                            (
                                *match_span,
                                template.name,
                                template.label,
                                pytest.approx(score / sum(weights)),
                            )
                        )
    return [
        sorted(matches, key=lambda match: match[:3]) for matches in matches_per_text
    ]


def test_scan_matches_brute_force(spark):
    rng, texts = random.Random(2), []
    for template in [
        *TEMPLATES,
        *(template for template in TEMPLATES * 5 if template.slack),
    ]:
        edited_words = [
            rng.choices([word, "", f"{word} extra", "other"], [40, 1, 2, 1])[0]
            for word in template.text.split()
        ]
        texts.append(
            " ".join(
                [
                    generate_text(len(texts), rng.randint(0, 2)),
                    *edited_words[rng.randint(0, 9) // 8 :],
                ]
            )
        )
    scanned_df = license_scan.scan_licenses(
        documents(spark, enumerate(texts)).coalesce(2)
    )
    actual = [
        list(map(tuple, matches))
        for _, matches in tuples(scanned_df, "doc_id", "matches")
    ]
    assert actual == find_reference_matches(texts, TEMPLATES)
    assert sum(any(match[4] < 1 for match in matches) for matches in actual) > 10


def test_detects_notices_with_comment_markers_and_substituted_names(spark):
    clause_with_holder = NOTICES["bsd-3-clause"].replace(
        "the copyright holder", "Example Widgets and Sons, Inc."
    )
    labels_by_text = {
        "/* Copyright 2031 A. Nonymous\n * "
        + NOTICES["mit"].upper().replace("\n", "\n *"): ["mit"],
        f"{NOTICES['bsd']} 3. {clause_with_holder}": ["bsd", "bsd-3-clause"],
        f"# Frobnicator {NOTICES['gpl-2.0']}": ["gpl", "gpl-2.0"],
        f"# Frobnicator {NOTICES['lgpl-3.0']}": ["lgpl", "lgpl-3.0"],
        "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        NOTICES["mit"].replace("without restriction", "with restriction"): [],
        " ".join(reversed(NOTICES["isc"].split())): [],
        "Permission is hereby granted, free of charge, to park here at weekends without restriction.": [],
        "A licence to fish, mit Sahne, by the Apache trail.": [],
    }
    docs = documents(spark, enumerate(labels_by_text), clashing=True)
    assert [
        labels
        for _, labels in tuples(license_scan.scan_licenses(docs), "doc_id", "licenses")
    ] == [*labels_by_text.values()]
    filtered_df = license_scan.drop_licensed(docs, ["gpl", "cc-by-nc"])
    assert filtered_df.columns == docs.columns and tuples(filtered_df, "doc_id") == [
        (n,) for n in range(10) if n not in (2, 5)
    ]


def test_detects_compound_spdx_expressions_and_british_spelling(spark):
    labels_by_text = {
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["apache-2.0", "mit"],
        "# SPDX-License-Identifier: (LGPL-2.1-or-later OR ISC) AND GPL-3.0-only": [
            "gpl-3.0",
            "isc",
            "lgpl-2.1",
        ],
        "/* SPDX-License-Identifier: MIT */ #include <zlib.h>": ["mit"],
        "She studied at Caltech or MIT.": [],
        "Under the MIT Licence, or the GNU General Public Licence version 2.": [
            "gpl",
            "gpl-2.0",
            "mit",
        ],
    }
    scanned_df = license_scan.scan_licenses(documents(spark, enumerate(labels_by_text)))
    assert [labels for _, labels in tuples(scanned_df, "doc_id", "licenses")] == [
        *labels_by_text.values()
    ]


def test_family_mentions_match_sql_on_sample_data_and_edge_cases(
    spark, data_dir, tmp_path
):
    texts = [
        "MIT",
        "License",
        "cc cc by by cc-BY",
        "émit license mit licensed",
        f"{huge_text()} Apache\nLicense",
    ]
    texts.append("The MIT Licence")
    rows = [
        *enumerate(texts),
        *edge_case_rows(),
        *[(7, "gnu_general public LICENSE; MIT license")] * 2,
    ]
    write_parquet_table(
        tmp_path, "documents", rows, doc_id=pa.int64(), text=pa.string()
    )
    for input_dir in (f"{data_dir}/sf0.01", str(tmp_path)):
        report = queries.document_licenses(spark, input_dir)
        assert_matches_sql(
            report.drop("labels", "score"),
            input_dir,
            queries_sql.LICENSE_FAMILY_MENTIONS,
        )
        for row in report.collect():
            assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
            assert 0.8 <= row.score <= 1 if row.labels else row.score == 0


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        license_scan.scan_licenses(
            documents(spark, []),
            [LicenseTemplate("own", "own", "some words", ("other words",))],
        )
