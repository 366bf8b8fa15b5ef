"""Rearranged texts against a plain version that works on one text at a time."""

import hashlib
import re

import pytest

from lexiframe.llm import fill_in_middle
from tests.llm.rows import ODD_TEXTS, table

TEXTS = ODD_TEXTS + ["has a <P> in it", "a < b > S", "<S", "ends with <", "漢字かな" * 50, "don't stop\r\n", "\x00\x7f", *(f"text {i} of many, é{i}!" for i in range(200))]


def plain_version(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) by the rules, without Arrow."""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_plain_version_and_can_be_undone(spark, monkeypatch):
    for slice_bytes in (4 << 20, 50):
        monkeypatch.setattr(fill_in_middle, "_BYTES", slice_bytes)
        docs = table(spark, TEXTS).withColumnRenamed("key", "fim")  # replaced
        out = fill_in_middle.fill_in_middle(docs)
        assert out.columns == docs.columns
        got = out.withColumn("back", fill_in_middle.restored(out["fim.output"], out["fim.form"])).collect()
        assert len(got) == len(TEXTS) + 2
        for r in got:
            assert r.back == (r.text or "")
            if r.doc_id is not None:
                assert tuple(r.fim) == plain_version(r.doc_id, r.text or "")
        assert {r.fim.form for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("plain, suffix_first, form", [(100, 0, "plain"), (0, 100, "spm"), (0, 0, "psm")])
def test_shares_of_forms(spark, plain, suffix_first, form):
    docs = table(spark, ["some text"] * 20)
    assert {r.fim.form for r in fill_in_middle.fill_in_middle(docs, 2, plain, suffix_first).collect()} == {form}


def test_empty_table(spark):
    assert fill_in_middle.fill_in_middle(table(spark, ["x"]).where("false")).count() == 0
