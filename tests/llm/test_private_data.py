"""Values in these texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from sellcast.llm.private_data import document_private_data, mask, personal_data
from tests.llm.conftest import make

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = ["a@b.c_d@e.f x.y@z", "1.2.3.4.5.6.7.8 256.1.1.1 001.002.003.255 1.2.3", "4111 1111 1111 1111 then 4111-1111-1111-1112",
         "41111111111111111111111 +1 (555) 123-4567 +12 3 +123456789012345678", "é\U0001f600 mail: ü.a@b-c.de. 4111111111111111 4",
         "@ a@ @b.c a@@b.c +1+22222222 ++4912345678", "9" * 3000 + " " + "x" * 30_000 + "@"]


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def brute(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            d = re.sub("[^0-9]", "", m.group())
            if (kind == "email" or kind == "ip" and max(map(int, m.group().split("."))) <= 255
                    or kind == "card" and 16 <= len(d) <= 19 and luhn(d) or kind == "phone" and 8 <= len(d) <= 15):
                out.append((kind, m.start(), m.end()))
    return out


def spans(df, kinds=tuple(PLAIN)):
    return {r.doc_id: [(k, s.start, s.end) for k in kinds for s in r[k]] for r in df.collect()}


def test_odd_rows(spark, odd_docs):
    docs = odd_docs.unionByName(make(spark, TEXTS, 100))
    assert spans(personal_data(docs)) == {r.doc_id: brute(r.text) for r in docs.collect()}


def test_empty(no_docs):
    assert personal_data(no_docs).count() == 0 and mask(no_docs).count() == 0


def test_terms_that_reveal_a_value(spark):
    beside = [f"w{i} v{i} Zorro x@y.org u{i} the" for i in range(5)]
    docs = make(spark, [*beside, "Zorro rides the\nhill", *[f"the hill {i}" for i in range(40)]])
    found = spans(personal_data(docs, threshold=0.8), ("term",))
    assert found[6] == [("term", 0, 5)] and found[7] == []
    copies = make(spark, [beside[0]] * 9 + ["Zorro rides"] + [f"the hill {i}" for i in range(40)])
    assert not any(spans(personal_data(copies, threshold=0.8), ("term",)).values())


def test_terms_far_from_the_value(spark):
    far = [f"Zorro {' '.join(f'w{i}x{k}' for k in range(30))}.\nMail (x@y.org) the" for i in range(5)]
    docs = make(spark, [*far, "Zorro rides the hill", *[f"the hill {i}" for i in range(40)]])
    found = spans(personal_data(docs, threshold=0.8), ("term",))
    assert found[1][0] == ("term", 0, 5) and found[6] == [("term", 0, 5)] and found[7] == []
    near = [far[0].replace(f"w0x{k}", "changed") for k in (5, 15, 25)]
    copies = make(spark, [*near, "Zorro rides", *[f"the hill {i}" for i in range(40)]])
    assert not any(spans(personal_data(copies, threshold=0.8), ("term",)).values())


def test_mask(spark):
    rows = mask(make(spark, ["to é@x ab@c.de, or +49 123 45678!", None, "plain"])).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["to é@x [EMAIL], or [PHONE]!", None, "plain"]
    assert rows[0].digest == "x" and rows[0]["rank"] == 7


def test_all_documents(spark, sf001):
    want = {r.doc_id: brute(r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in document_private_data(spark, sf001).collect():
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in want[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(text.encode()).hexdigest() and r.spans.startswith(text)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x[0] == k for x in want[r.doc_id]) for k in PLAIN]
