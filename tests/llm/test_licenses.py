import os
import textwrap

from pantry.llm import licenses


def test_equal_texts_in_other_clothes(spark):
    mit = next(t for i, t in licenses.KNOWN_TEXTS if i == "MIT" and "hereby" in t)
    docs = [
        (1, "Copyright (c) 2020 A. N. Author\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace("\n", "\n  ")),
        (2, mit + " And more."),
        (3, "Some text.\nreleased under the MIT licence\nLicensed under the Apache License, v2.0"),
        (4, None),
        (5, ""),
        (6, "Licensed under CC BY 4.0"),
        (6, "Licensed under CC BY 4.0"),
        (None, "Copyright 2001 only"),
    ]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, license_id string")
    rows = {r.doc_id: (r.license_id, r.line_licenses) for r in licenses.scan_licenses(df, licenses.known_licenses(spark)).collect()}
    assert rows == {
        1: ("MIT", []), 2: (None, []), 3: (None, ["Apache-2.0", "MIT"]), 4: (None, []), 5: (None, []),
        6: ("CC-BY-4.0", ["CC-BY-4.0"]), None: (None, []),
    }
    assert licenses.scan_licenses(df.limit(0), licenses.known_licenses(spark)).count() == 0


def test_line_breaks_do_not_matter(spark):
    docs, expected = [], {}
    for license_id, text in licenses.KNOWN_TEXTS:
        if "\n\n" in text:
            for width in range(50, 110):
                parts = [textwrap.fill(" ".join(p.split()), width) for p in text.split("\n\n")]
                for statement in ("Copyright (c) 2020 A. N. Author", "Copyright The Made-up Authors", "(c) 2021 Author"):
                    expected[len(docs)] = license_id
                    docs.append((len(docs), "\n\n".join([statement, *parts])))
    df = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in licenses.scan_licenses(df, licenses.known_licenses(spark)).collect()}
    assert found == expected


def test_full_texts(spark):
    texts = {path.stem: path.read_text("utf-8") for path in licenses.FULL_TEXTS.glob("*.txt")}
    apache, bsd = texts["Apache-2.0"], texts["BSD-3-Clause"]
    docs = [*texts.items(), ("Apache-2.0", apache[: apache.index("APPENDIX")])]
    docs += [("Apache-2.0", "\n\n".join(textwrap.fill(p, width) for p in apache.split("\n\n"))) for width in range(50, 110)]
    docs += [("BSD-3-Clause", f"BSD 3-Clause License\n\nCopyright (c) 2020, A. N. Author\nAll rights reserved.\n\n{bsd}")]
    docs += [(None, apache[:5000])]
    df = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(docs)], "doc_id long, text string")
    found = {r.doc_id: r.license_id for r in licenses.scan_licenses(df, licenses.known_licenses(spark)).collect()}
    assert {"Apache-2.0", "BSD-2-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0"} <= set(found.values())
    assert [found[k] for k in range(len(docs))] == [i for i, _ in docs]


def test_notices_in_the_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    result = licenses.document_licenses(spark, folder)
    assert "Python" not in result._jdf.queryExecution().toString()
    declared = [r for r in result.collect() if r.line_licenses]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    marked = {i for i, t in texts.items() if any(line in (n for _, n in licenses.KNOWN_TEXTS) for line in (t or "").split("\n"))}
    assert {r.doc_id for r in declared} == marked != set()


def test_identifier_lines_of_all_known_licenses(spark):
    known = licenses.known_licenses(spark)
    ids = sorted({r.license_id for r in known.collect()})
    assert "BSD-3-Clause" in ids and "CC0-1.0" in ids
    docs = spark.createDataFrame([(k, f"# SPDX-License-Identifier: {i}\ncode") for k, i in enumerate(ids)], "doc_id long, text string")
    got = {r.doc_id: r.line_licenses for r in licenses.scan_licenses(docs, known).collect()}
    assert got == {k: [i] for k, i in enumerate(ids)}
