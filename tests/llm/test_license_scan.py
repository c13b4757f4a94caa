"""Licence look-ups with changed case, punctuation, spelling, line breaks and copyright lines."""

from __future__ import annotations

import textwrap
from pathlib import Path

from pointmend.llm import license_scan, licenses
from tests.llm.rows import ODD_TEXTS, documents, prose


def found(spark, texts):
    return sorted(map(tuple, license_scan.find_licenses(documents(spark, texts)).collect()))


def test_variants_of_one_license(spark):
    mit = licenses.MIT
    texts = [
        mit,
        "Copyright (c) 2020 Somebody Made Up\nAll rights reserved.\n\n" + mit.upper().replace(",", "").replace('"', "'"),
        mit.replace("sublicense", "sub-licence"),
        mit.replace(" the ", " \n  the  "),
        mit.replace("free of charge", "for money"),
        prose(1, 30) + "\n\n" + licenses.ZERO_BSD_GRANT,
    ]
    assert found(spark, texts) == [(i, "MIT", "text", 0) for i in range(4)]


def test_wrapped_texts_keep_lines_that_speak_of_copyright(spark):
    known = [(license, text) for license, text in licenses.TEXTS if len(text) < 3000]
    head = "Copyright (c) 2021 Somebody Made Up\nCopyright Made Up Holders\n\n"
    texts, expected = [], set()
    for width in range(30, 100, 3):
        for license, text in known:
            expected.add((len(texts), license))
            texts.append(head + "\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in text.split("\n\n")))
    assert {(i, license) for i, license, scope, _ in found(spark, texts) if scope == "text"} == expected


def test_paragraphs_and_notices(spark):
    notice = licenses.APACHE_NOTICE.replace("\n\n", "\n")
    texts = [
        *ODD_TEXTS,
        "Released under the MIT License.\n" + prose(2, 10),
        prose(3, 10) + "\nThis work is licensed under the GNU General Public Licence, version 3.",
        "licensed under CC-BY-NC 4.0",
        prose(4, 10) + "\n\n" + notice + "\n\n" + prose(5, 10),
        "This is not released under the MIT License.",
        "The MIT professor spoke.",
    ]
    n = len(ODD_TEXTS)
    assert found(spark, texts) == [
        (n, "MIT", "line", 0),
        (n + 1, "GPL-3.0", "line", 1),
        (n + 2, "CC-BY-NC-4.0", "line", 0),
        (n + 3, "Apache-2.0", "paragraph", 1),
    ]


def test_full_texts(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    files = {f.name.removesuffix(".txt"): f.read_text() for f in sorted(folder.iterdir())}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(files)
    texts = [*files.values(), files["Apache-2.0"].split("   END OF TERMS")[0], files["GPL-3.0"].replace("https:", "http:"), files["GPL-3.0"][:9000]]
    assert [(i, license) for i, license, scope, _ in found(spark, texts) if scope == "text"] == list(enumerate([*files, "Apache-2.0", "GPL-3.0"]))


def test_every_known_text_is_found_and_names_one_license(spark):
    known = licenses.TEXTS + [(license, f"Licensed under the {name}.") for license, names in licenses.NAMES for name in names]
    rows = found(spark, [text for _, text in known])
    assert {(i, license) for i, license, _, _ in rows} >= {(i, license) for i, (license, _) in enumerate(known)}
    assert found(spark, []) == []


def test_copyright_signs_and_tags(spark):
    texts = ["© 2020 Jane Made-Up\n\n" + licenses.MIT, "Copyright © 2020 Jane Made-Up\n" + licenses.MIT, "// SPDX-License-Identifier: MIT", "# spdx-license-identifier: GPL-3.0-or-later", "SPDX-License-Identifier: made-up"]
    assert {(i, license) for i, license, *_ in found(spark, texts)} == {(0, "MIT"), (1, "MIT"), (2, "MIT"), (3, "GPL-3.0")}
