import re
import site
import textwrap
from pathlib import Path

import pytest

from marketstar.llm.licence_texts import TEXTS
from marketstar.llm.licences import scan_licences

COMMON = Path("/usr/share/common-licenses")


def test_whole_texts_match_in_any_dress(documents):
    dressed = [
        "The MIT License (MIT)\n\nCopyright (c) 2020 Some Body\n" + TEXTS["MIT"],
        TEXTS["MIT"].upper().replace("NONINFRINGEMENT", "non-infringement").replace(",", " ,"),
        "© 2021 Someone Else\nAll rights reserved.\n" + TEXTS["BSD-3-Clause"].replace("\n\n", "\n \n"),
        TEXTS["0BSD"], TEXTS["ISC"] + "\nAnd one more condition.", "prose " * 50 + TEXTS["MIT"],
    ]
    found = {r["doc_id"]: r["licence"] for r in scan_licences(documents(dressed)).collect()}
    assert found == {0: "MIT", 1: "MIT", 2: "BSD-3-Clause", 3: "0BSD", 4: None, 5: None}


@pytest.mark.skipif(not COMMON.is_dir(), reason="this system has no folder of licence texts")
def test_long_licences_and_their_headers(documents):
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0", "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    texts = [(COMMON / name).read_text() for name in names]
    header = ' * Licensed under the Apache License, Version 2.0 (the "License");\n * you may not use this file'
    found = {r["doc_id"]: r for r in scan_licences(documents([*texts, texts[0].split("APPENDIX")[0], header])).collect()}
    assert [found[i]["licence"] for i in range(8)] == [*names.values(), "Apache-2.0", None]
    assert found[7]["notices"] == ["Apache-2.0"]


def test_notices_are_whole_lines(documents):
    texts = [
        "Some prose.\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.", "Released under the MIT Licence\n" * 3,
        "He said it was released under the MIT License.", "all rights reserved", "", None, "\n\n",
    ]
    found = {r["doc_id"]: r["notices"] for r in scan_licences(documents(texts).withColumnRenamed("lang", "licence")).collect()}
    assert found == {0: ["CC-BY-NC-4.0", "MIT"], 1: ["MIT"], 2: [], 3: ["LicenseRef-All-Rights-Reserved"], 4: [], 5: [], 6: []}


def test_empty_table_and_null_ids(documents, spark):
    assert scan_licences(documents([])).count() == 0
    rows = spark.createDataFrame([(None, "Released under the MIT License"), (1, "x"), (1, "x")], "doc_id long, text string")
    assert sorted(r["notices"] for r in scan_licences(rows).collect()) == [[], [], ["MIT"]]


def _rewrapped(text, width):
    return "\n\n".join(textwrap.fill(" ".join(part.split()), width) for part in re.split(r"\n\s*\n", text))


def test_licence_files_as_packages_ship_them(documents):
    """Files of installed packages that say they are MIT, BSD or Apache texts, as they are and wrapped anew."""
    starts = {"MIT": "Permission is hereby granted, free of charge", "Apache-2.0": "Apache License"}
    shipped = {"MIT": [], "Apache-2.0": []}
    for folder in {Path(p) for p in site.getsitepackages()}:
        for path in sorted(folder.glob("*.dist-info/**/LICENSE*")):
            text = path.read_text(errors="replace")
            for name, start in starts.items():
                at, length = text.find(start), {"MIT": 1300, "Apache-2.0": 12_000}[name]
                if 0 <= at < 200 and abs(len(text) - length) < length / 10:
                    shipped[name].append(text)
    texts = [(name, text) for name, found in shipped.items() for text in found]
    if not texts:
        pytest.skip("no installed package ships such a licence file")
    dressed = [t for _, text in texts for t in (text, _rewrapped(text, 60), _rewrapped(text, 100), text.replace(" not ", " ", 1).replace("without restriction", "with restriction"))]
    found = {r["doc_id"]: r["licence"] for r in scan_licences(documents(dressed)).collect()}
    for kind, share in ((0, 0.9), (1, 0.8), (2, 0.8)):
        known = [found[4 * i + kind] == name for i, (name, _) in enumerate(texts)]
        assert sum(known) >= share * len(known), (kind, sum(known), len(known))
    assert not any(found[4 * i + 3] for i in range(len(texts)))  # a changed condition


@pytest.mark.parametrize("name", sorted(TEXTS))
def test_known_texts_are_found_at_any_width(documents, name):
    head = "The Some License\n\nCopyright (c) 2019-2024 Some Body and\n\nAll rights reserved.\n\n"
    texts = [head + _rewrapped(TEXTS[name], width) for width in (45, 60, 72, 79, 100, 5000)]
    assert {r["licence"] for r in scan_licences(documents(texts)).collect()} == {name}
