"""Queries over dump files against plain Python that reads the same lines."""

import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from lexiframe.plans import dumps
from lexiframe.vocab import NAMESPACE_PREFIXES, PART_OF_SPEECH_TAGS, SECTION_ALIASES
from tests.conftest import data_dir
from tests.test_reading import HEADING, distance

V = "20260601"


def read_pages(tables_dir, tables, prefixes):
    """(file, page_id) -> page of the last readable copy in each file."""
    files = defaultdict(list)
    for t in tables:
        for r in pq.read_table(f"{tables_dir}/{t}.parquet").to_pylist():
            if r["file_name"].startswith(prefixes):
                files[r["file_name"]].append((r["line_no"], r["line"]))
    pages = {}
    for name, lines in files.items():
        for element in re.findall(r"<page>.*?</page>", "\n".join(x for _, x in sorted(lines)), re.S):
            try:
                page = ET.fromstring(element)
            except ET.ParseError:
                continue
            redirect, text = page.find("redirect"), page.find("revision/text").text
            pages[name, int(page.findtext("id"))] = {
                "ns": int(page.findtext("ns")), "title": page.findtext("title"), "text": text or "",
                "redirect": None if redirect is None else redirect.get("title"), "rev": int(page.findtext("revision/id"))}
    return pages


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def titles(request):
    d = data_dir(request.param)
    best = {}
    for (_, page_id), p in read_pages(d, ("dump_xml_lines", "redirect_xml_lines"), f"simplewiktionary-{V}-").items():
        if p["title"] is not None:
            best[p["title"]] = max(best.get(p["title"], (-1, -1, None)), (p["rev"], page_id, p), key=lambda x: x[:2])
    return d, {t: p for t, (_, _, p) in best.items()}


def sections_of(text):
    """(level, name, lines) of every heading line."""
    out = []
    for line in text.split("\n"):
        if m := HEADING.match(line):
            out.append((len(m[1]), m[2].strip(" \t\r"), []))
        elif out:
            out[-1][2].append(line)
    return out


def gives_entry(page):
    end = r"(.*?)(?:== *[a-z0-9]+ *==[ |\n]|(?=\n?\Z))"
    return page["redirect"] is None and any((m := re.search(f"== *{h} *=={end}", page["text"], re.S | re.I | re.A)) and m[1] for h in PART_OF_SPEECH_TAGS)


def is_content(title):
    return not title.startswith(NAMESPACE_PREFIXES)


def leads_to(word, titles):
    seen = set()
    while word in titles and titles[word]["redirect"] is not None:
        if word in seen:
            return None
        seen.add(word)
        word = titles[word]["redirect"]
    return word


def test_word_relations(spark, titles):
    tables_dir, pages = titles
    want = set()
    for title, p in pages.items():
        if p["redirect"] is None and is_content(title):
            for _, name, lines in sections_of(p["text"]):
                relation = SECTION_ALIASES.get(name.lower())
                if relation in ("antonyms", "homonyms", "homophones", "otherSpellings", "related", "synonyms"):
                    for line in lines:
                        for inside in re.findall(r"\[\[([^\[\]]*)\]\]", line):
                            word = re.split(r"[|#]", inside)[0].strip(" ")
                            if word and is_content(word):
                                end = leads_to(word, pages)
                                ok = end in pages and is_content(end) and gives_entry(pages[end])
                                want.add((title, relation, word, end if ok else None))
    got = [tuple(r) for r in dumps.wiki_word_relations_job(spark, tables_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want and any(r[3] for r in want)


def test_page_link_rank(spark, titles):
    tables_dir, pages = titles
    tokens = {t for t, p in pages.items() if p["redirect"] is None and is_content(t)}
    links = {t: set() for t in tokens}
    for t in tokens:
        for inside in re.findall(r"\[\[([^\[\]\n]*)\]\]", pages[t]["text"]):
            word = re.split(r"[|#]", inside)[0].strip(" ")
            end = leads_to(word, pages) if word and is_content(word) else None
            if end in tokens and end != t:
                links[t].add(end)
    rank = dict.fromkeys(tokens, 1 / len(tokens))
    for _ in range(200):
        idle = sum(rank[t] for t in tokens if not links[t])
        new = dict.fromkeys(tokens, (0.15 + 0.85 * idle) / len(tokens))
        for s, ends in links.items():
            for t in ends:
                new[t] += 0.85 * rank[s] / len(ends)
        rank = new
    got = {r.token: r for r in dumps.page_link_rank(spark, tables_dir).collect()}
    assert got.keys() == tokens and any(links.values())
    assert all(got[t]["rank"] == pytest.approx(rank[t], rel=1e-3) for t in tokens)
    assert {t: r.links_in for t, r in got.items()} == {t: sum(t in ends for ends in links.values()) for t in tokens}


def test_headword_spelling_neighbours(spark, titles):
    tables_dir, pages = titles
    words = sorted(t for t in pages if is_content(t))
    near = {(a, b, d) for a in words for b in words if a != b and abs(len(a) - len(b)) <= 2 and (d := distance(a, b)) <= 2}
    assert {tuple(r) for r in dumps.headword_spelling_neighbours(spark, tables_dir).collect()} == near


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_entries_of_other_editions(spark, scale):
    want = []
    editions = ("enwiktionary", "eswiktionary", "zhwiktionary")
    for (name, page_id), p in read_pages(data_dir(scale), ("dump_xml_lines",), tuple(f"{e}-{V}-" for e in editions)).items():
        if p["ns"] == 0 and p["title"] is not None and is_content(p["title"]):
            language, edition = "", name.split("-")[0]
            sense = r";[0-9]+:(.*)" if edition == "eswiktionary" else r"#+(?![:*#])(.*)"
            for i, (level, heading, lines) in enumerate(sections_of(p["text"]), 1):
                language = heading if level == 2 else language
                senses = [m[1].strip(" \t\r") for x in lines if (m := re.match(sense, x, re.S))]
                if level >= 3 and any(senses):
                    want.append((name, page_id, i, edition, p["title"], language, heading, [s for s in senses if s]))
    got = sorted(tuple(r) for r in dumps.wiki_editions_clean_job(spark, data_dir(scale)).collect())
    assert got == sorted(want) and want
