"""Tests for license scanning. Copyright holders and years in the notices are fictional."""

import textwrap
from importlib.resources import files

from kitchenscope.llm.license_catalog import ALL_RIGHTS_RESERVED, get_license_texts
from kitchenscope.llm.licenses import (
    canonical_digest,
    read_license_texts,
    scan_licenses,
)
from kitchenscope.llm.queries import license_scan
from kitchenscope.sources.files import create_small_dataframe
from tests.helpers import evaluate_column_function, load_table, collect_sorted_tuples
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    documents,
    get_sorted_ids,
    create_edge_case_documents,
    generate_prose,
)


def get_license_text(spdx_id):
    return next(
        text
        for name, text in get_license_texts()
        if name == spdx_id and len(text) > 200
    )


def collect_license_matches(spark, texts, catalog_df=None):
    result_df = scan_licenses(documents(spark, texts), catalog_df)
    return [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "doc_id", "is_license_text", "licenses"
        )
    ]


def test_each_catalog_license_matches_only_itself(spark):
    names, texts = zip(*get_license_texts())
    assert collect_license_matches(spark, texts) == [(True, [name]) for name in names]


def test_matching_ignores_formatting_but_rejects_changed_terms(spark, either_size):
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    spelling_variant = mit.replace("sublicense", "sub-licence").replace(
        "HOLDERS", "OWNERS"
    )
    comment_block = textwrap.indent(
        textwrap.fill(spelling_variant.replace(" and ", " & "), 23), " * "
    )
    cases = {
        f"MIT License\n\nCopyright (c) 2031 Ada Example\n{mit}": (True, ["MIT"]),
        f"/* © Example Ltd\r\n{comment_block.upper()} */": (True, ["MIT"]),
        f"Copyright 2031 Example\nAll rights reserved.\n{bsd}": (
            True,
            ["BSD-3-Clause"],
        ),
        bsd.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("3.", "iii."): (True, ["BSD-3-Clause"]),
        f"{generate_prose(1)}\n{mit}\n{generate_prose(2)}": (False, ["MIT"]),
        mit.replace("without restriction", "with restriction"): (False, []),
        f"{generate_prose(1)}\nThis file is released under the GNU GPL v2.\nAll rights reserved": (
            False,
            ["GPL-2.0-only", ALL_RIGHTS_RESERVED],
        ),
        "Not licensed under the MIT License.\nLicensed under CC BY-NC 5.0": (False, []),
    }
    assert collect_license_matches(spark, cases) == list(cases.values())


def test_detects_wrapped_multi_paragraph_license_in_longer_file(spark):
    def format_as_header(text, width):
        wrapped = "\n\n".join(
            textwrap.fill(paragraph, width) for paragraph in text.strip().split(".\n")
        )
        return f"#!/bin/sh\n# Copyright 2031 Ada Example\n{textwrap.indent(wrapped, '# ')}\nexit 0"

    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-2-Clause")
    cases = {
        format_as_header(mit, 70): ["MIT"],
        format_as_header(mit, 16): ["MIT"],
        format_as_header(get_license_text("BSD-3-Clause"), 70): ["BSD-3-Clause"],
        f"{format_as_header(bsd, 70)}\n{format_as_header(mit, 50)}": [
            "BSD-2-Clause",
            "MIT",
        ],
        format_as_header(mit.replace("WITHOUT WARRANTY", "WITH WARRANTY"), 70): [],
        format_as_header(mit[:-40], 70): [],
        f"{generate_prose(1)}\nLicensed under the Apache License,\nVersion 2.0.\n{generate_prose(2)}": [
            "Apache-2.0"
        ],
        f"{generate_prose(1)}\nLicensed under the GPL v2 or later": [
            "GPL-2.0-or-later"
        ],
        f"Licensed under the GPL v. 3.\n{generate_prose(1)}": ["GPL-3.0-only"],
    }
    assert collect_license_matches(spark, cases) == [
        (False, names) for names in cases.values()
    ]


def test_detects_long_licenses_and_ignores_appendix_sample_header(spark):
    names = "Apache-2.0 GPL-2.0-only GPL-3.0-only LGPL-2.1-only LGPL-3.0-only MPL-2.0".split()
    cases = {}
    for name in [*names, "CC0-1.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0", "Unlicense"]:
        text = (files("kitchenscope.llm") / "license_texts" / f"{name}.txt").read_text(
            "utf-8"
        )
        cases[text] = (True, [name])
        cases["".join(text.partition("END OF TERMS AND CONDITIONS")[:2])] = (
            True,
            [name],
        )
        cases[
            f"{generate_prose(1)}\n{textwrap.indent(text, '# ')}\n{generate_prose(2)}"
        ] = (False, [name])
        cases[f"{text}\nLicensed under the AGPL v3"] = (False, ["AGPL-3.0-only", name])
    assert collect_license_matches(spark, cases) == list(cases.values())


def test_detects_older_gnu_license_headers(spark):
    header = """
    # This {0} is free software; you can redistribute it and/or modify it under the terms of the
    # GNU {1} Public License as published by the Free Software Foundation; either version {2} of
    # the License, or (at your option) any later version.
    #
    # This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
    # even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
    # GNU {1} Public License for more details.
    #
    # You should have received a copy of the GNU {1} Public License along with this {0}; if not,
    # write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA
    # 02110-1301 USA
    """
    cases = {
        header.format("program", "General", "2"): (True, ["GPL-2.0-or-later"]),
        header.format("library", "Lesser General", "2.1")
        + "exit": (False, ["LGPL-2.1-or-later"]),
        header.format("program", "General", "4"): (False, []),
    }
    assert collect_license_matches(spark, cases) == list(cases.values())


def test_catalog_with_blank_or_null_texts_matches_nothing(spark):
    catalog_df = create_small_dataframe(
        spark, [("Blank", "\n"), ("Null", None)], "license string, text string"
    )
    assert (
        collect_license_matches(spark, ["All rights reserved.", ""], catalog_df)
        == [(False, [])] * 2
    )


def test_reads_custom_licenses_from_directory(spark, tmp_path):
    for name in ("Tea-1.0.txt", "Cuppa-1.0.txt"):
        (tmp_path / name).write_text("Copyright <year> <holder>\nBuy the author a tea.")
    (tmp_path / "Blank.txt").write_text("\n")
    matches = collect_license_matches(
        spark, ["BUY the author\na tea!", ""], read_license_texts(spark, str(tmp_path))
    )
    assert matches == [(True, ["Cuppa-1.0", "Tea-1.0"]), (False, [])]


def test_wrapped_terms_are_not_treated_as_copyright_line(spark):
    texts = ["the above\ncopyright notice", "the above copyright notice", "the above"]
    wrapped_digest, unwrapped_digest, truncated_digest = evaluate_column_function(
        spark, canonical_digest, texts
    )
    assert wrapped_digest == unwrapped_digest != truncated_digest


def test_detects_license_notices_in_medium_dataset(spark, medium_data):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            row["doc_id"],
            [name for line, name in notices.items() if line in row["text"].split("\n")],
        )
        for row in load_table(medium_data, "documents")
    ]
    assert any(names for _, names in expected)
    assert collect_sorted_tuples(
        license_scan(spark, medium_data), "doc_id", "licenses"
    ) == sorted(expected)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = scan_licenses(create_edge_case_documents(spark)).collect()
    assert get_sorted_ids(rows) == get_sorted_ids(EDGE_CASE_ROWS)
    assert all(len(row["digest"]) == 64 and row["licenses"] == [] for row in rows)
    assert scan_licenses(documents(spark, [])).isEmpty()
