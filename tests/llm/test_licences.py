"""Test licence detection on reformatted licence texts and notices. The copyright holders are fictional."""

import textwrap
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pytest

from daybook.llm import licences
from daybook.llm.known_licences import FULL_TEXT_DIGESTS, LICENCE_TEXTS, known_licences
from daybook.llm.licences import read_licence_folder, scan_licences, text_digest
from daybook.llm.queries import licence_scan
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_columns, table
from tests.support import values

FULL_TEXTS = {licence: "\n\n".join(parts) for licence, *parts in LICENCE_TEXTS}

# Location of the full texts of the long licences on Debian and its derivatives.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")


def get_licence_matches(spark, texts, catalogue_df=None):
    return [
        row.matches
        for row in sorted(
            scan_licences(
                documents(spark, list(enumerate(texts))), catalogue_df
            ).collect()
        )
    ]


def test_digests_do_not_collide_across_licences():
    licences_by_digest = defaultdict(set)
    for licence, text in known_licences():
        licences_by_digest[text_digest(text)].add(licence)
    assert all(len(names) == 1 for names in licences_by_digest.values())


@pytest.mark.parametrize(
    ("one", "other", "same"),
    [
        (
            "Licenced under the Apache Licence v2",
            "LICENSED UNDER: Apache License, Version 2.0.",
            True,
        ),
        (
            "1. the owner & the organisation",
            " * (a) The holder and the organization",
            True,
        ),
        (
            "© Pier Ltd\nfree to use",
            "# Copyright (c) 1999 Ada Quill. All rights reserved.\r\n# Free to use",
            True,
        ),
        ("copyright notice stays\nfree to use", "free to use", False),
        ("licensed under GPL 2.0", "licensed under GPL 3.0", False),
        ("licensed under LGPL 2.1", "licensed under LGPL 2.0", False),
    ],
)
def test_text_digest_normalization(one, other, same):
    assert (text_digest(one) == text_digest(other)) is same


def test_matches_full_texts_paragraphs_and_lines_but_not_mentions_or_modified_terms(
    spark,
):
    mit = (
        FULL_TEXTS["MIT"].replace("sublicense", "sub-licence").replace('"', "“").upper()
    )
    bsd = textwrap.indent(
        f"Copyright 2001-2020 Ada Quill\nAll rights reserved.\n\n{FULL_TEXTS['BSD-3-Clause']}",
        " * ",
    )
    expected = {
        f"The MIT License (MIT)\n\nCopyright (c) 2024 Pier Ltd\n\n{textwrap.fill(mit, 50)}": {
            ("text", "MIT")
        },
        bsd: {("text", "BSD-3-Clause")},
        f"A story.\n\n{FULL_TEXTS['MPL-2.0']}\n\nThe end.": {("paragraph", "MPL-2.0")},
        "word\n" * 100_000
        + "// SPDX-License-Identifier: CC-BY-SA-4.0": {("line", "CC-BY-SA-4.0")},
        FULL_TEXTS["ISC"].replace("with or", "only"): set(),
        "This work is not licensed under the MIT License.": set(),
        "Copyright 2020 Ada Quill": set(),
    }
    results = get_licence_matches(spark, expected)
    assert [
        {(match.unit, match.licence) for match in matches} for matches in results
    ] == list(expected.values())
    assert (results[2][0][:2], results[3][0][:2]) == ((3, 4), (100_001, 100_001))


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(),
    reason="this system has no folder of licence texts",
)
def test_long_licences_match_with_optional_appendix_but_not_modified_terms(spark):
    expected = {}
    for licence in FULL_TEXT_DIGESTS:
        file_names = licence, licence.removesuffix(".0"), licence.partition("-")[0]
        text = next(
            SYSTEM_LICENCES_DIR / name
            for name in file_names
            if (SYSTEM_LICENCES_DIR / name).exists()
        ).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        reformatted = textwrap.indent(
            f"Copyright 2021 Ada Quill\n\n{text.upper()}", "# "
        )
        expected |= dict.fromkeys([text, terms, reformatted], [licence])
        expected[text.replace(" not ", " ", 3)] = []
    results = get_licence_matches(spark, expected)
    assert [
        [match.licence for match in matches if match.unit == "text"]
        for matches in results
    ] == [*expected.values()]


def test_reads_catalogue_from_directory(spark, tmp_path):
    files = {
        "Pier 1.0+.txt": "Free to moor.\nNo wake.",
        "Quay-2.txt": "Pay first.",
        "notes.md": "Ahoy",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    results = get_licence_matches(
        spark,
        ["free to moor, no wake", "Ahoy"],
        read_licence_folder(spark, str(tmp_path)),
    )
    assert results == [[(1, 1, "text", "Pier 1.0+")], []]


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_custom_catalogue_with_edge_case_rows(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(licences, "MOST_BROADCAST_DIGESTS", most_broadcast)
    rows = [
        ("own", "First text!"),
        ("own", "the first text"),
        ("blank", None),
        (None, "a text that has no id at all"),
    ]
    catalogue_df = table(spark, rows, licence=pa.string(), text=pa.string())
    results = scan_licences(documents(spark, EDGE_CASE_ROWS), catalogue_df).collect()
    assert len(results) == len(set(EDGE_CASE_ROWS))
    assert [(row.doc_id, row.matches) for row in results if row.matches] == [
        (905, [(1, 1, "text", "own")])
    ]
    assert scan_licences(documents(spark, []), catalogue_df.limit(0)).isEmpty()


def test_sample_corpus_matches_reference(spark, sample_dir):
    notices = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    rows = sorted(read_sample_columns(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            ",".join(
                name
                for name, phrase in notices.items()
                if phrase.lower() in text.lower()
            ),
        )
        for doc_id, text in rows
    ]
    assert values(licence_scan(spark, sample_dir), "doc_id", "licences") == expected
