"""The corpus operators applied to whole tables, as functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiframe.llm import (
    byte_bpe, fill_in_middle, hamming_search, line_quality, mixing, near_duplicates, quality_classifier, ranked_search, secret_scan,
    token_counts, token_files, url_rules, warc)
from lexiframe.llm.common import Workspace, documents
from lexiframe.session import scratch_path
from lexiframe.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

# (verdict, host, path); the longest rule that fits a URL decides.
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
GOOD = 0.3  # least score of a document that counts as good
# Personal data that is masked before texts are published, and what takes its place.
# The part before '@' has at most 64 characters, which also bounds the search in long runs.
MASKS = {r"[\w.+-]{1,64}@[\w-]+(?:\.[\w-]+)+": "<email>", r"\+?\d[\d ()-]{7,}\d": "<number>"}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every page's URL by the site rules, else by rules mined from pages labelled bad or toxic."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    labels = read_table(spark, tables_dir, "labels").where("quality is not null or toxic is not null")
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", bad.alias("blocked"))
    return url_rules.judge_urls(pages, SITE_RULES, url_rules.mine_rules(labelled)).select(
        "page_id", "host", "path", "rule", "verdict", "mined")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and reject repetitive ones and those that are mostly their host's boilerplate."""
    return line_quality.judge_documents(documents(spark, tables_dir)).drop("text")


def masked_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens every document has, and how many once personal data is masked."""
    docs = token_counts.masking_edits(documents(spark, tables_dir).select("doc_id", "text"), MASKS)
    return token_counts.count_edited(docs, vocabulary_ranks(tokenizer_dir)).select(
        "doc_id", F.size("edits").alias("n_edits"), "n_tokens", "n_tokens_edited", "n_chars_encoded")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their two-word shingles; the first of a group is kept."""
    return near_duplicates.near_duplicates(documents(spark, tables_dir), width=2)


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and return the count and both digests.

    The vocabulary comes from ``tokenizer_dir``, by default the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = vocabulary_ranks(tokenizer_dir)
    encoded = byte_bpe.encode_texts(documents(spark, tables_dir).select("doc_id", "text"), ranks)
    return byte_bpe.decode_ids(encoded.select("doc_id", "ids"), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and return what each record says of its payload."""
    folder = scratch_path(spark, "warc")
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(archives).select(
        "page_id", F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_bytes")).alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), F.col("payload_digest")).alias("payload_digest"), "record_type", "refers_to")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by the standard weights."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "source")
    return mixing.mix_sources(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the secrets of every document by form, and list where they are."""
    found = secret_scan.scan_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest codes, among all embeddings, of every embedding whose id is divisible by 100."""
    codes = hamming_search.binary_codes(read_table(spark, tables_dir, "embeddings"))
    return hamming_search.nearest_codes(codes, codes.where(F.col("vec_id") % 100 == 0))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the ids is held out of the fit to test it."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality_classifier.fit(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def middle_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange every document for training on missing middles, and rebuild each text from the result."""
    docs = fill_in_middle.fill_in_middle(documents(spark, tables_dir).select("doc_id", "text"))
    text = fill_in_middle.restored(F.col("fim.output"), F.col("fim.form"))
    return docs.select("doc_id", "fim.n", "fim.form", "fim.prefix_chars", "fim.middle_chars",
                       F.sha2("fim.output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))


def stored_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's token ids to files, read the files back, and return where each document is."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        tokenizer = f.read()
    files = token_files.write_token_files(documents(spark, tables_dir), scratch_path(spark, "token-ids"), tokenizer, END_OF_DOCUMENT)
    return token_files.read_frames(token_files.list_frames(files)).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best, by the words they share."""
    index = Workspace(spark, "index").save(ranked_search.index_documents(documents(spark, tables_dir)))
    return ranked_search.search(index, read_table(spark, tables_dir, "benchmark"))


def vocabulary_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file's content, from ``tokenizer_dir`` or the folder that TOKENIZER_DIR names."""
    folder = os.path.abspath(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return byte_bpe.read_ranks(f"{folder}/{VOCABULARY}")
