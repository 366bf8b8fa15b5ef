"""Token files: ids against those of whole texts, exact round trips, single reads and damage."""

import os
import random

import numpy as np
import pytest
import tokenizers
import zstandard

from lexiframe.llm import queries, token_files
from tests.llm.rows import ODD_TEXTS, table


@pytest.fixture(scope="module")
def tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER), encoding="utf-8") as f:
        return f.read()


def whole_texts(tokenizer):
    model = tokenizers.Tokenizer.from_str(tokenizer)
    model.encode_special_tokens = True
    return lambda text: model.encode(text or "", add_special_tokens=False).ids


def test_words_encode_like_whole_texts(tokenizer, monkeypatch):
    draw = random.Random(3)
    parts = ["a", "word", " ", "  ", "\n", " \n", "'s", "'", "é", "漢", "1", "23", "!", "\t", "\x1c", "\x85", "\xa0", "　", "é", "\U0001F600", "\r\n", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 60))) for _ in range(3000)] + ["x" * 3000, " " * 3000]
    monkeypatch.setattr(token_files, "_CACHE", 500)
    encode, whole = token_files.word_encoder(tokenizer), whole_texts(tokenizer)
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole(text), repr(text)


def test_known_pieces_of_new_words_are_not_encoded_again(tokenizer, monkeypatch):
    asked, symbols = [], token_files._as_symbols
    monkeypatch.setattr(token_files, "_as_symbols", lambda piece: asked.append(piece) or symbols(piece))
    encode, whole = token_files.word_encoder(tokenizer), whole_texts(tokenizer)
    for text in ("one two, three.\nFour", "six two. one, three,\nFour 12, 12."):
        assert np.frombuffer(encode(text), "<u4").tolist() == whole(text)
    assert len(asked) == len(set(asked)) == 10


def test_kept_pieces_are_bounded_in_texts_without_blanks(tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "_CACHE", 500)
    kept, missing = [], token_files._Pieces.__missing__
    monkeypatch.setattr(token_files._Pieces, "__missing__", lambda self, piece: kept.append(len(self)) or missing(self, piece))
    encode = token_files.word_encoder(tokenizer)
    for i in range(2000):
        encode(f"{i}\n{i}x")
    assert 400 < max(kept) < 510


@pytest.mark.parametrize("file_bytes", [1, 2000, 1 << 27])
def test_round_trip(spark, scratch, tokenizer, file_bytes):
    texts = ODD_TEXTS + [f"text number {i} " * (i % 40) for i in range(150)]
    files = token_files.write_token_files(table(spark, texts), scratch, tokenizer, 2, file_bytes)
    frames = token_files.list_frames(files)
    got = sorted(token_files.read_frames(frames).collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in got]
    assert ids == [None, *range(len(texts)), len(texts) - 1]
    whole, start = whole_texts(tokenizer), 0
    for r in got:
        want = [*whole(texts[r.doc_id] if r.doc_id is not None else texts[-1]), 2]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (start, len(want), want)
        start += len(want)

    # Any reader of the format sees one run of ids.
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f.path, "rb"), read_across_frames=True).read()
                     for f in sorted(files.collect()))
    assert plain == b"".join(r.ids for r in got)

    some = token_files.read_frames(frames.where("doc_id in (7, 60)")).collect()
    assert sorted((r.doc_id, r.ids) for r in some) == [(r.doc_id, r.ids) for r in got if r.doc_id in (7, 60)]


def test_damage_is_noticed(spark, scratch, tokenizer):
    files = token_files.write_token_files(table(spark, ["some text", "more text"]), scratch, tokenizer, 2)
    frames = token_files.list_frames(files)
    wrong = frames.withColumn("checksum", frames["checksum"] + 1)
    with pytest.raises(Exception, match="damaged frame"):
        token_files.read_frames(wrong).collect()


def test_empty_table(spark, scratch, tokenizer):
    files = token_files.write_token_files(table(spark, ["x"]).where("false"), scratch, tokenizer, 2)
    assert files.count() == 0 and token_files.read_frames(token_files.list_frames(files)).count() == 0
