"""Tests for license notice matching and license inheritance. All files and authors are fictional."""

import math
import re
from collections import Counter

import pytest

from tests.helpers import assert_rows, get_physical_plan
from tests.llm import corpus
from tillwatch.llm.license_notices import STANDARD_NOTICES
from tillwatch.llm.licenses import scan_licenses
from tillwatch.sources.tables import local_table, read_table

MIT, APACHE, GPL = (
    STANDARD_NOTICES[name][-1] for name in ("MIT", "Apache-2.0", "GPL-2.0")
)


def make_files_df(spark, rows):
    return corpus.with_conflicting_columns(
        local_table(spark, rows, "doc_id bigint, path string, text string")
    )


def test_identifies_every_standard_notice(spark):
    notices = [
        (name, text) for name, texts in STANDARD_NOTICES.items() for text in texts
    ]
    notices += [
        (name, f"// SPDX-License-Identifier: {name}") for name in STANDARD_NOTICES
    ]
    files = [
        (i, None, f"{corpus.make_random_text(i)}\n\n{text}")
        for i, (_, text) in enumerate(notices)
    ]
    result_df = scan_licenses(make_files_df(spark, files))
    expected = [(i, name, 1.0) for i, (name, _) in enumerate(notices)]
    assert_rows(result_df.select("doc_id", "license", "similarity"), expected)
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop",
        get_physical_plan(result_df),
    )


def test_thresholded_cosine_similarity_matches_brute_force(spark):
    templates = {
        "A": ["free to use and free to share"],
        "B": ["not for use in any commercial product"],
    }
    notices = [(name, notice) for name, (notice,) in templates.items()]
    notices += [(name, f"spdx license identifier {name.lower()}") for name in templates]
    doc_frequencies = Counter(term for _, text in notices for term in set(text.split()))

    def tfidf_vector(text):
        idf = {
            term: 1 + math.log(5 / (1 + count))
            for term, count in doc_frequencies.items()
        }
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in Counter(text.split()).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def find_best_match(text):
        similarity, name = max(
            (
                sum(
                    weight * tfidf_vector(notice).get(term, 0)
                    for term, weight in tfidf_vector(text).items()
                ),
                name,
            )
            for name, notice in notices
        )
        return (name, round(similarity, 9)) if similarity >= 0.6 else (None, None)

    words = "it is free to use and free to share but not for use in any commercial product today".split()
    texts = [
        " ".join(words[start:end])
        for start in range(len(words))
        for end in range(start + 1, len(words) + 1)
    ]
    result_df = scan_licenses(
        make_files_df(spark, [(i, None, text) for i, text in enumerate(texts)]),
        templates,
        0.6,
    )
    assert_rows(
        result_df.select("doc_id", "license", "similarity"),
        [(i, *find_best_match(text)) for i, text in enumerate(texts)],
    )


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    notice = f"Copyright 2020 Jo Example. All rights reserved.\n\n{GPL}"
    header = "\n".join(f"# {line.strip()}" for line in notice.split("\n"))
    files = {
        "LICENSE": (f"Copyright Jo Example\n\n{MIT}", "MIT", "LICENSE"),
        "main.py": ("print()", "MIT", "LICENSE"),
        "lib/Copying.txt": (APACHE, "Apache-2.0", "lib/Copying.txt"),
        "lib/deep/er/a.py": (None, "Apache-2.0", "lib/Copying.txt"),
        "lib/deep/LICENSE": ("To be decided.", "Apache-2.0", "lib/Copying.txt"),
        "lib/own.py": (f"{header}\n\nimport os", "GPL-2.0", "lib/own.py"),
        "lib/sibling.py": ("", "Apache-2.0", "lib/Copying.txt"),
        "library/b.py": ("Bring your driving license.", "MIT", "LICENSE"),
        "dual/LICENSE-MIT": (MIT, "MIT", "dual/LICENSE-MIT"),
        "dual/LICENSE-APACHE": (APACHE, "Apache-2.0", "dual/LICENSE-APACHE"),
        "dual/c.py": ("pass", "Apache-2.0", "dual/LICENSE-APACHE"),
    }
    result_df = scan_licenses(
        make_files_df(spark, [(None, path, text) for path, (text, *_) in files.items()])
    )
    expected = [
        (path, name, license_path, license_path != path)
        for path, (_, name, license_path) in files.items()
    ]
    assert_rows(
        result_df.select("path", "license", "license_path", "inherited"), expected
    )


def test_preserves_edge_case_rows_and_scans_long_files_in_full(spark):
    licensed_row = (
        7,
        "a/b",
        f"{corpus.make_random_text(1, words=60_000)}\nReleased under the MIT License.",
    )
    rows = [
        *((row[0], row[3], row[1]) for row in corpus.make_edge_case_documents()),
        licensed_row,
        licensed_row,
    ]
    expected = [
        (*row[:2], *(("MIT", 1.0) if row is licensed_row else (None, None)))
        for row in rows
    ]
    assert_rows(
        scan_licenses(make_files_df(spark, rows)).select(
            "doc_id", "path", "license", "similarity"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("phrase", "name"),
    [("MIT License", "MIT"), ("CC BY-NC", "CC-BY-NC-4.0"), ("GNU General", "GPL-3.0")],
)
def test_detects_notices_in_sample_documents(spark, medium_tables, phrase, name):
    docs = read_table(spark, medium_tables, "documents").withColumnRenamed(
        "source", "path"
    )
    result_df = scan_licenses(docs).where(f"license = '{name}'").select("doc_id")
    assert_rows(
        result_df, docs.where(docs.text.contains(phrase)).select("doc_id").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).isEmpty()
