"""Redirects, pinyin search keys and learner entries on small rows with known results."""

from lexiframe.operators import cedict as C
from lexiframe.operators.redirects import follow_redirects


def test_redirects_end_at_a_page_or_loop(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(13)]
    loops = [("self", "self"), ("x", "y"), ("y", "z"), ("z", "y"), ("into", "x")]
    rows = chain + loops + [("A", "a"), ("a", "End")]
    got = {r.title: (r.target, r.hops) for r in follow_redirects(spark.createDataFrame(rows, "title string, redirect_title string")).collect()}
    want = {f"c{i}": ("c13", 13 - i) for i in range(13)}
    want |= {t: (None, None) for t, _ in loops} | {"A": ("End", 2), "a": ("End", 1)}
    assert got == want


def test_no_redirects(spark):
    assert follow_redirects(spark.createDataFrame([], "title string, redirect_title string")).count() == 0


def test_pinyin_search_key(spark):
    cases = {"Lu:4 hao3": "lü hao", "LU:4": "lü", "lü3": "lü", "Ü2": "ü", "": "", "a1b2c3": "abc",
             "ma12 5 r5, xx6": "ma12 5 r, xx6", "san1·ba1": "san·ba"}
    df = spark.createDataFrame([(p,) for p in cases], "pinyin string")
    assert {r.pinyin: r.key for r in df.select("pinyin", C.pinyin_search_key("pinyin").alias("key")).collect()} == cases


def test_learner_entries(spark):
    rows = [
        ("f.2", 1, "甲", "甲", "jia3", "later/first"),
        ("f.1", 9, "甲", "甲", "jia3", "first/CL:個|个[ge4],,隻|只[zhi1]//variant of 乙/Variant of 丙"),
        ("f.1", 10, "甲", "甲", "jia3", "CL:隻|只[zhi1],本[ben3]/old variant of 乙/ first"),
        ("f.1", 2, "丁", "丁", "ding1", ""),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no long, traditional string, simplified string, pinyin string, glosses string")
    got = {r.traditional: (r.meanings, r.classifiers, r.variant_of) for r in C.learner_entries(df).collect()}
    assert got == {
        "甲": (["first", "Variant of 丙", " first", "later"], ["個|个[ge4]", "隻|只[zhi1]", "本[ben3]"], ["乙"]),
        "丁": ([], [], []),
    }
