"""Fill-in-middle against a plain regular expression over whole texts."""

import hashlib
import random
import re

from eventide.llm.infilling import UnitIndex, fill_in_middle, without_infilling
from tests.llm.rows import documents, empty

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(text, key):
    text = text or ""
    units = UNITS.findall(text)
    n = len(units)
    digits = hashlib.sha256(f"42:{key}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_cuts_equal_those_of_the_whole_text():
    pick = random.Random(3)
    for size in (1, 2, 7, 40, 300):
        for block in (1, 3, 8, 64):
            text = "".join(pick.choice("ab é漢\U0001F9FF\n\t\x0b\x0e\x1f ") for _ in range(size))
            index, units = UnitIndex(text.encode(), block), UNITS.findall(text)
            assert index.total.tolist() == [len(units), len(text)]
            for n in range(len(units) + 1):
                before = "".join(units[:n])
                assert index.cut(n) == (len(before.encode()), len(before))


def test_outputs_and_restored_texts(spark):
    pick = random.Random(4)
    made = [(i, "".join(pick.choice(["one", " two", "  ", "\n", "é漢", "<", "<S", ">", "P>"]) for _ in range(i % 60)), "a") for i in range(100, 400)]
    made += [(i, "holds <M> itself", "a") for i in range(20, 40)]  # marks made up for the test
    for docs in (documents(spark), documents(spark, made)):
        docs = docs.withColumn("key", docs.doc_id.cast("string"))
        rows = docs.select("key", "text", fill_in_middle("text", "key").alias("x")).select(
            "key", "text", "x.*", without_infilling("x.output", "x.form").alias("back")).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(r.text, r.key or "")
            assert r.back == (r.text or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert empty(spark).select(fill_in_middle("text", "source")).count() == 0
