"""Tests for license detection. All repositories and copyright holders here are fictional."""

import math
import random
import re
from collections import Counter
from functools import cache, partial
from itertools import combinations, pairwise

import pytest

from pressvault.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from pressvault.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.corpus import generate_text, table
from tests.support import collect_rows, collect_sorted_tuples

COLUMNS = {"doc_id": "bigint", "path": "string", "text": "string"}
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Ltd. All rights reserved."


def get_license_text(name):
    return max(TEMPLATES[name], key=len).strip()


def test_classifies_notices_at_any_position(spark):
    cases = [
        ("Released under the MIT licence.", "MIT"),
        (f"{generate_text(0, 100_000)}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        (
            f"{generate_text(1, 40)}. Licensed under CC BY 4.0. {generate_text(2, 40)}",
            "CC-BY-4.0",
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
        ),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("// SPDX-License-Identifier: GPL-2.0\nint x;", "GPL-2.0"),
        (COPYRIGHT_NOTICE, "LicenseRef-All-Rights-Reserved"),
        ("SPDX-License-Identifier: Made-Up-1.7", "Made-Up-1.7"),
        ("Kim lost a driving license at MIT and asked for permission to leave.", None),
        ("license", None),
        (generate_text(3, 200), None),
    ]
    for name in [name for name in TEMPLATES if "\n" in get_license_text(name)]:
        header = "\n".join(
            f"# {line}"
            for line in [COPYRIGHT_NOTICE, "", *get_license_text(name).split("\n")]
        )
        cases.append((f"{header}\n\n{generate_text(4, 300)}", name))
    files_df = table(
        spark, COLUMNS, [(n, f"r/{n}.py", text) for n, (text, _) in enumerate(cases)]
    )
    assert collect_sorted_tuples(scan_licenses(files_df), "doc_id", "license") == [
        (n, name) for n, (_, name) in enumerate(cases)
    ]


def detect_licenses(spark, texts, **options):
    files_df = table(
        spark, COLUMNS, [(n, f"r/{n}.py", text) for n, text in enumerate(texts)]
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            scan_licenses(files_df, **options), "doc_id", "license", "cosine"
        )
    ]


def test_detects_every_template_variant_in_a_source_file(spark):
    cases = [
        (variant.strip(), name)
        for name, variants in TEMPLATES.items()
        for variant in variants
    ]
    cases += [
        ("Released under GPLv3.", "GPL-3.0"),
        ("Distributed under the terms of the AGPLv3.", "AGPL-3.0"),
        (
            "Creative Commons Attribution-NonCommercial 4.0 International",
            "CC-BY-NC-4.0",
        ),
    ]
    detected = detect_licenses(
        spark,
        [
            f"{generate_text(0, 50)}\n\n{notice}\n\n{generate_text(1, 250)}"
            for notice, _ in cases
        ],
    )
    assert [name for name, _ in detected] == [name for _, name in cases]


def test_custom_templates_do_not_require_license_keywords(spark):
    texts = [
        f"{generate_text(0, 50)}\nFrei für alle.",
        f"{generate_text(0, 50)}\nGemeinfrei.",
    ]
    detected = detect_licenses(
        spark, texts, templates={"Frei": ["frei für alle", "gemeinfrei"]}, min_cosine=1
    )
    assert detected == [("Frei", 1.0), ("Frei", 1.0)]


def test_ignores_license_name_without_license_context(spark):
    detected = detect_licenses(
        spark, ["Mit Milch? Mit. MIT!", "Mit. Released under MIT.", "## License\n\nMIT"]
    )
    assert [name for name, _ in detected] == [None, "MIT", "MIT"]


def test_matches_full_header_regardless_of_blank_lines(spark):
    body = "\n".join(generate_text(n, 10) for n in range(40))
    cases = [
        (
            prefix
            + line_end.join(get_license_text(name).split("\n"))
            + separator
            + body,
            name,
        )
        for name in TEMPLATES
        if "\n" in get_license_text(name)
        for prefix in ("", f"{COPYRIGHT_NOTICE}\n", f"{body}\n")
        for line_end in ("\n", "\n\n", "\r\n * ")
        for separator in ("\n", "\n\n")
    ]
    assert detect_licenses(spark, [text for text, _ in cases]) == [
        (name, pytest.approx(1)) for _, name in cases
    ]


@cache
def terms(text):
    return Counter([*text.split(), *pairwise(text.split())])


def cosine(text, template, templates):
    def unit_vector(document):
        doc_freqs = {
            term: sum(
                term in terms(template_text) for (template_text,) in templates.values()
            )
            for term in terms(document)
        }
        idf = {
            term: 1 + math.log((len(templates) + 1) / (count + 1))
            for term, count in doc_freqs.items()
        }
        weights = {
            term: (1 + math.log(tf)) * idf[term] for term, tf in terms(document).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    template_vector = unit_vector(template)
    return sum(
        weight * template_vector.get(term, 0)
        for term, weight in unit_vector(text).items()
    )


def test_score_is_tf_idf_cosine_similarity(spark):
    templates = {
        "A": ["license red green red blue"],
        "B": ["license red yellow"],
        "C": ["license black"],
    }
    text = "license red green red red white"
    result_df = scan_licenses(
        table(spark, COLUMNS, [(1, "x", text)]), templates, min_cosine=0.1
    )
    assert collect_sorted_tuples(result_df, "license", "cosine") == [
        ("A", pytest.approx(cosine(text, *templates["A"], templates)))
    ]


def test_detects_interleaved_header_when_any_line_window_matches(spark):
    rng = random.Random(0)
    templates = {"A": [generate_text(1, 18)], "B": [generate_text(2, 18)]}
    texts = []
    expected = []
    for case_index in range(120):
        name, lines = rng.choice("AB"), []
        words = templates[name][0].split()
        for start in range(0, len(words), 3):
            lines += [
                " ".join(words[start : start + 3]),
                generate_text(rng.random(), rng.randint(0, 1 + case_index // 30)),
            ]
        windows = (
            " ".join(lines[start:stop])
            for start, stop in combinations(range(len(lines) + 1), 2)
        )
        best_score = max(
            cosine(window, *templates[name], templates) for window in windows
        )
        texts.append("\n".join(lines))
        expected.append(
            (name, pytest.approx(best_score)) if best_score >= 0.6 else (None, None)
        )
    assert 20 < expected.count((None, None)) < 100
    # Append a letter to every word so that the scanner drops none of them as stop words.
    add_suffix = partial(re.sub, r"(?<=\w)\b", "x")
    suffixed_templates = {
        name: [add_suffix(variant)] for name, (variant,) in templates.items()
    }
    assert (
        detect_licenses(
            spark, list(map(add_suffix, texts)), templates=suffixed_templates
        )
        == expected
    )


def test_files_inherit_from_nearest_license_file(spark, skewed):
    cases = [
        ("a/LICENSE", get_license_text("MIT"), "MIT", None),
        ("a/x.py", "", "MIT", "a/LICENSE"),
        ("a/x.py", "", "MIT", "a/LICENSE"),
        ("a/lib/COPYING.txt", get_license_text("GPL-3.0"), "GPL-3.0", None),
        ("a/lib/licence.md", get_license_text("GPL-3.0"), "GPL-3.0", None),
        ("a/lib/deep/er/y.c", None, "GPL-3.0", "a/lib/COPYING.txt"),
        ("a/lib/deep/own.c", "SPDX-License-Identifier: ISC", "ISC", None),
        ("a/library/LICENSE", "Ask us.", UNKNOWN_LICENSE, None),
        ("a/library/license.py", "# Apache License, Version 2.0", "Apache-2.0", None),
        ("a/library/z.py", "pass", UNKNOWN_LICENSE, "a/library/LICENSE"),
        ("ab/x.py", "pass", None, None),
        ("", None, None, None),
        (None, "MIT License", "MIT", None),
        (None, "pass", None, None),
        *((f"a/hot/{n % 7}/{n}", "pass", "MIT", "a/LICENSE") for n in range(50)),
    ]
    result_df = scan_licenses(
        table(spark, COLUMNS, [(None, path, text) for path, text, _, _ in cases])
    )
    expected = Counter(
        (path, name, declared_in) for path, _, name, declared_in in cases
    )
    assert (
        Counter(collect_sorted_tuples(result_df, "path", "license", "declared_in"))
        == expected
    )


def test_restricted_or_unknown_license_overrides_directory_license(spark):
    spdx_ids = [
        "EPL-2.0",
        "BUSL-1.1",
        "BSD-4-Clause",
        "GPL-2.0 WITH Linux-syscall-note",
    ]
    cases = {
        "LICENSE": (get_license_text("MIT"), "MIT"),
        "COPYRIGHT": (COPYRIGHT_NOTICE, ALL_RIGHTS_RESERVED),
        "vendor/LICENSE": ("Proprietary. You may not copy this.", UNKNOWN_LICENSE),
        "vendor/a.py": ("pass", UNKNOWN_LICENSE),
        "closed/LICENSE.txt": (COPYRIGHT_NOTICE, ALL_RIGHTS_RESERVED),
        "closed/a.py": ("pass", ALL_RIGHTS_RESERVED),
        **{
            f"{spdx_id}.c": (f"/* SPDX-License-Identifier: {spdx_id} */", spdx_id)
            for spdx_id in spdx_ids
        },
        **{
            f"{spdx_id}.h": (
                f"{COPYRIGHT_NOTICE}\n// SPDX-License-Identifier: {spdx_id}",
                spdx_id,
            )
            for spdx_id in spdx_ids
        },
        "named.py": (f"{COPYRIGHT_NOTICE}\nLicensed under the ISC License.", "ISC"),
        "pointing.py": (f"{COPYRIGHT_NOTICE}\nSee the LICENSE file.", "MIT"),
        "referring.py": ("Licensed under the terms in the LICENSE file.", "MIT"),
        "other.py": ("Licensed under the Example Source Agreement.", UNKNOWN_LICENSE),
        "denying.py": (
            "This file is not licensed under the MIT License.",
            UNKNOWN_LICENSE,
        ),
        "older.py": (
            "Licensed under the Mozilla Public License Version 1.1.",
            UNKNOWN_LICENSE,
        ),
        "tools/license-check.py": ("# SPDX-License-Identifier: GPL-3.0", "GPL-3.0"),
        "tools/a.py": ("pass", "MIT"),
        "dual/LICENSE-APACHE-2.0.txt": (get_license_text("Apache-2.0"), "Apache-2.0"),
        "dual/a.py": ("pass", "Apache-2.0"),
    }
    result_df = scan_licenses(
        table(spark, COLUMNS, [(1, path, text) for path, (text, _) in cases.items()])
    )
    assert dict(collect_sorted_tuples(result_df, "path", "license")) == {
        path: name for path, (_, name) in cases.items()
    }


def test_root_license_file_applies_to_all_non_null_paths(spark):
    files_df = table(
        spark,
        COLUMNS,
        [
            (1, "LICENSE", get_license_text("ISC")),
            (2, "x", ""),
            (3, "src/y", ""),
            (4, None, ""),
        ],
    )
    assert collect_sorted_tuples(scan_licenses(files_df), "doc_id", "license") == [
        (1, "ISC"),
        (2, "ISC"),
        (3, "ISC"),
        (4, None),
    ]


def test_empty_input(spark):
    assert collect_rows(scan_licenses(table(spark, COLUMNS, []))) == []
