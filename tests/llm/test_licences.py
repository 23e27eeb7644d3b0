import re
import textwrap

from ordermart.llm import queries
from ordermart.llm.licence_texts import BSD_CONDITIONS, BSD_DISCLAIMER, MIT, FULL_TEXTS
from ordermart.llm.licences import read_licences, scan_licences
from tests.llm.support import documents, sql_rows, make_df, with_clashing_columns
from tests.support import executed_plan, rows


def test_query_detects_notices_without_false_positives(spark, generated):
    keywords = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "MIT License",
    }
    result = queries.license_scan(spark, generated)
    assert not re.search("Python|Pandas|Arrow", executed_plan(result))
    texts = sql_rows("SELECT doc_id, text FROM documents", generated)
    detected = {
        (row.doc_id, licence) for row in result.collect() for licence in row.licences
    }
    mentioned = {
        (i, name) for i, text in texts for name in keywords if keywords[name] in text
    }
    assert result.count() == len(texts)
    assert detected <= mentioned and len(detected) > 0.9 * len(mentioned)


def test_matches_on_normalized_wording(spark):
    # The copyright holders are fictional.
    reflowed = textwrap.indent(textwrap.fill(MIT, 37), " * ").replace("\n", "\r\n")
    respelled = (
        MIT.replace("sublicense", "sub-licence").replace("HOLDERS", "OWNERS").upper()
    )
    bsd = f"Copyright (c) 1999 Nobody\nAll rights reserved.\n{BSD_CONDITIONS}{BSD_DISCLAIMER}"
    cases = [
        (f"MIT License\n\nCopyright (c) 2021 Some One\n\n{MIT}", ["MIT"], "MIT"),
        (f"/* © 2020 Nobody\r\n{reflowed} */", ["MIT"], "MIT"),
        (respelled.replace(" AND ", " & ").replace('"', "“"), ["MIT"], "MIT"),
        (bsd, ["BSD-2-Clause"], "BSD-2-Clause"),
        (MIT.replace("free of charge", "for a fee"), [], None),
        (MIT + "It shall be used for good.", [], None),
        ("This is not released under the MIT License.", [], None),
        (
            "# SPDX-License-Identifier: ISC\nreleased under the mit licence",
            ["ISC", "MIT"],
            None,
        ),
        (
            "Notes\n\nLicensed under the Apache\nLicense, Version 2.0\n\nMore",
            ["Apache-2.0"],
            None,
        ),
        ("word " * 300_000 + "\nLicensed under CC BY 4.0", ["CC-BY-4.0"], None),
        ("", [], None),
        (None, [], None),
    ]
    actual = scan_licences(documents(spark, [text for text, *_ in cases]))
    expected = [(doc_id, *result) for doc_id, (_, *result) in enumerate(cases)]
    assert rows(actual, "doc_id", "licences", "whole_licence") == expected


def test_distinguishes_licence_files_from_source_headers(spark):
    # The copyright holder is fictional.
    texts = [f"Copyright 2020 Nobody\n\n{text}" for text in FULL_TEXTS.values()]
    texts.append(
        "This library is free software; you can redistribute it and/or\n"
        "modify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either\n"
        "version 2.1 of the License, or (at your option) any later version.\n\nint main();"
    )
    commented = [textwrap.indent(text, "// ", lambda line: True) for text in texts]
    actual = rows(
        scan_licences(documents(spark, commented)),
        "doc_id",
        "licences",
        "whole_licence",
    )
    expected = [*(([name], name) for name in FULL_TEXTS), (["LGPL-2.1-or-later"], None)]
    assert [row[1:] for row in actual] == expected


def test_handles_custom_licences_duplicate_rows_and_extra_columns(spark, tmp_path):
    # These licences are fictional.
    for name, text in {
        "Tea-1.0.txt": "Buy me tea.",
        "Zest": "BUY ME TEA",
        "Blank": "--",
    }.items():
        (tmp_path / name).write_text(text)
    data = [(1, "Buy me\ntea!"), (1, "Buy me\ntea!"), (None, "buy me tea"), (2, "--")]
    docs = with_clashing_columns(make_df(spark, "doc_id long, text string", data))
    actual = scan_licences(docs, read_licences(spark, str(tmp_path)))
    assert rows(actual, "doc_id", "licences") == [
        (None, ["Tea-1.0"]),
        (1, ["Tea-1.0"]),
        (2, []),
    ]


def test_empty_table(spark):
    assert scan_licences(documents(spark, [])).collect() == []
