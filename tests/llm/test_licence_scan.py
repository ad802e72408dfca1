from __future__ import annotations

import textwrap
from importlib import resources

from sellcast.llm.licence_scan import document_licences, find_licences, known_licences
from sellcast.llm.licence_texts import LICENCES
from tests.llm.conftest import make


def found(spark, docs):
    return {(r.doc_id, r.line, r.licence) for r in find_licences(docs, known_licences(spark)).collect()}


def test_spelling_case_and_copyright_lines(spark):
    mit = LICENCES["MIT"][0]
    docs = make(spark, ["Copyright (c) 2020 A. Person\n\n" + mit.upper().replace("LICENSE", "LICENCE").replace(", ", " ;\n "),
                        "text\nlicenced under CC-BY-NC 4.0\nmore", mit.replace("free of charge", "at a price"), "Licensed under CC BY 4.0 or later."])
    assert found(spark, docs) == {(1, 0, "MIT"), (2, 2, "CC-BY-NC-4.0")}


def test_full_texts_in_other_case_and_line_breaks(spark):
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in resources.files("sellcast.llm").joinpath("licences").iterdir()}
    assert {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(texts)

    def rewrapped(text):
        """Each paragraph broken at another width, but for those that state a copyright."""
        parts = text.split("\n\n")
        return "\n\n".join(p if "opyright (C) " in p else textwrap.fill(" ".join(p.split()), 97, break_on_hyphens=False) for p in parts)

    names = sorted(texts)
    docs = make(spark, [texts[n].upper() for n in names] + [rewrapped(texts[n]) for n in names] + [texts[n].replace("the", "a", 1) for n in names])
    whole = {x for x in found(spark, docs) if x[1] == 0}
    assert whole == {(i + shift, 0, n) for i, n in enumerate(names, 1) for shift in (0, len(names))}


def test_odd_rows(spark, odd_docs, no_docs):
    assert found(spark, odd_docs) == set() == found(spark, no_docs)


def test_all_documents(spark, sf001):
    notices = {text: name for name, texts in LICENCES.items() for text in texts}
    want = {(r.doc_id, i, notices[line]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()
            for i, line in enumerate(r.text.split("\n"), 1) if line in notices}
    got = {(r.doc_id, r.line, r.licence) for r in document_licences(spark, sf001).collect()}
    assert want and {x for x in got if x[1]} == want
