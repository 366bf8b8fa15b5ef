"""Page elements from dump lines and dump files, and their parsing."""

import os

from pyspark.sql import functions as F

from lexiframe.sources import xml_dump as X

# A small dump made up for the test: a numeric title, a namespace page, an
# empty text element, a blank-only text, a bare '&' and a page cut off by the
# end of the file.
DUMP = """<mediawiki>
  <siteinfo><sitename>Sample</sitename></siteinfo>
  <page>
    <title>007</title><ns>0</ns><id>1</id>
    <revision><id>91</id><timestamp>2026-01-28T19:27:09Z</timestamp><text bytes="7" xml:space="preserve"> a &lt;b&gt;
 &#13;
</text><sha1>abc</sha1></revision>
  </page>
  <page>
    <title>Talk:lamp</title><ns>1</ns><id>2</id><revision><id>92</id><text bytes="2">hi</text></revision>
  </page>
  <page>
    <title>blank</title><ns>0</ns><id>3</id><revision><id>93</id><text bytes="0"/></revision>
  </page>
  <page>
    <title>spaces</title><ns>0</ns><id>4</id><redirect title="Foo &amp; bar" /><revision><id>94</id><text bytes="2">  </text></revision>
  </page>
  <page>
    <title>amp</title><ns>0</ns><id>5</id><revision><id>95</id><text bytes="3">a & b</text></revision>
  </page>
</mediawiki>
  <page>
    <title>cut</title><ns>0</ns><id>6</id><revision><id>96</id><text bytes="3">abc"""


def lines_df(spark, name="sample-20260101-pages-meta-current.xml", text=DUMP):
    rows = [(name, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_elements_from_lines_small_blocks(spark):
    # Blocks of 3 lines force elements to span blocks.
    els = X.page_elements_from_lines(lines_df(spark), block_lines=3)
    got = sorted((r.first_line, r.complete) for r in els.collect())
    assert got == [(3, True), (9, True), (12, True), (15, True), (18, True), (22, False)]


def test_parse(spark):
    parsed = X.parse_page_elements(X.page_elements_from_lines(lines_df(spark), block_lines=4))
    by_id = {r.first_line: r for r in parsed.collect()}
    p = by_id[3]
    assert (p.page_id, p.title, p.text, p.problem) == (1, "007", " a <b>\n \r\n", None)
    assert str(p.rev_ts) == "2026-01-28 19:27:09"
    assert (p.text_bytes, p.sha1, p.rev_id) == (7, "abc", 91)
    assert by_id[12].text is None and by_id[12].problem is None
    assert by_id[15].text == "  " and by_id[15].redirect_title == "Foo & bar"
    assert by_id[18].problem == "malformed"
    assert by_id[22].problem == "truncated"


def test_file_reader_matches_line_reader(spark, scratch):
    path = os.path.join(scratch, "sample-20260101-pages-meta-current.xml")
    good = DUMP[: DUMP.index("</mediawiki>") + len("</mediawiki>")] + "\n"
    with open(path, "w", encoding="utf-8") as f:
        f.write(good)
    from_files = X.read_pages(X.page_elements_from_files(spark, path))
    from_lines = X.read_pages(X.page_elements_from_lines(lines_df(spark, text=good)))
    cols = ["page_id", "title", "text", "redirect_title", "rev_id"]
    a = sorted(tuple(r) for r in from_files.select(cols).collect())
    b = sorted(tuple(r) for r in from_lines.select(cols).collect())
    assert a == b and len(a) == 4


def test_file_reader_splits_a_large_file(spark, scratch):
    path = os.path.join(scratch, "big-20260101-pages-meta-current.xml")
    with open(path, "w", encoding="utf-8") as f:
        f.write("<mediawiki>\n")
        for i in range(20000):
            f.write(f"  <page>\n    <title>w{i}</title><ns>0</ns><id>{i}</id><revision><id>{i}</id>"
                    f"<text xml:space=\"preserve\">== Noun ==\n# sense {i}\n</text></revision>\n  </page>\n")
        f.write("</mediawiki>\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        els = X.page_elements_from_files(spark, path)
        assert els.rdd.getNumPartitions() > 1
        pages = X.read_pages(els)
        r = pages.agg(F.count("*"), F.count_distinct("page_id")).first()
        assert tuple(r) == (20000, 20000)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_one_parse_per_element(spark):
    from lexiframe.operators.wiki import content_pages
    pages = content_pages(X.read_pages(X.page_elements_from_lines(lines_df(spark))))
    plan = pages._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_xml") == 1


def test_raw_file_ingest_keeps_the_last_copy(spark, scratch):
    from lexiframe.plans import jobs
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    # A made-up dump whose page 1 is written twice in a row, the second copy newer.
    body = "\n".join(
        ["<mediawiki>"]
        + [f"  <page>\n    <title>p{i}</title><ns>0</ns><id>{i % 3}</id><revision><id>{i}</id>"
           f"<text xml:space=\"preserve\">copy {i}</text></revision>\n  </page>" for i in range(6)]
        + ["</mediawiki>", ""])
    with open(os.path.join(raw, "sample-20260101-pages-meta-current.xml"), "w") as f:
        f.write(body)
    out = os.path.join(scratch, "ingest")
    assert jobs.dump_ingest_files(spark, raw, out) == {"pages": True, "quarantine": True}
    got = {r.page_id: r.text for r in spark.read.parquet(os.path.join(out, "pages")).collect()}
    assert got == {0: "copy 3", 1: "copy 4", 2: "copy 5"}
