"""Run the operators on a folder of corpus tables, returning one summary row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm import corpus
from hourbook.llm.columns import extract_words
from hourbook.llm.corpus import read_table, tokenizer_path, with_piece_digests
from hourbook.llm.licenses import get_distinct_labels, scan_licenses
from hourbook.llm.mixing import calibrate
from hourbook.llm.pieces import encode_pieces
from hourbook.llm.quality import apply_quality_rules, learn_rules
from hourbook.llm.simhash import near_duplicate_groups
from hourbook.llm.substrings import remove_duplicate_substrings
from hourbook.llm.token_files import TokenFiles
from hourbook.llm.topics import with_topics
from hourbook.llm.warc import WebArchive
from hourbook.sources.scratch import new_scratch_folder


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look up each one by URL and summarize the record read back."""
    pages = read_table(spark, data_dir, "pages")
    archive = WebArchive(spark, new_scratch_folder(spark, "web-archive"))
    archive.write(pages)
    return archive.read(archive.find(pages)).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, tokenizer_path(corpus.PIECE_MODEL), round_trip=True)
    return with_piece_digests(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files and read back each document's offset, length and checksum."""
    files = TokenFiles(spark, new_scratch_folder(spark, "token-files"))
    docs = read_table(spark, data_dir, "documents")
    files.write(docs, tokenizer_path(corpus.WORD_TOKENIZER), end_id=corpus.EOS_TOKEN_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return files.read(packed=True).select("doc_id", "start", "n_tokens", checksum)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        shingle_words=corpus.SHINGLE_WORDS,
        max_distance=corpus.MAX_BIT_DISTANCE,
    )
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.array_join(extract_words("text"), " "), 256).alias("kept_sha256")
    deduplicated = remove_duplicate_substrings(docs, window_words=corpus.WINDOW_WORDS)
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the fixed and learnt quality rules."""
    docs = read_table(spark, data_dir, "documents")
    rules = learn_rules(docs, read_table(spark, data_dir, "labels"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions a license family, and the labels of all matched templates."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    name_matches = F.filter("matches", lambda match: match["kind"] == "name")
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["start"]).alias("first_word"),
        F.array_max(name_matches["start"]).alias("last_word"),
        F.array_join(get_distinct_labels(name_matches), ",").alias("base_labels"),
        F.array_join(get_distinct_labels(F.col("matches")), ",").alias("labels"),
        "score",
    )


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it is in the mixture."""
    docs = with_topics(read_table(spark, data_dir, "documents"))
    mixture = calibrate(docs, corpus.MIX_TARGETS, budget_share=corpus.MIX_BUDGET_SHARE)
    sampling_results = mixture.draw(docs)
    return sampling_results.select(
        "doc_id", *corpus.MIX_TARGETS, "n_tokens", "probability", "sampled"
    )
