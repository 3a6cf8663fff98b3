"""Convert raw documents to training token ids: filter, deduplicate twice, mix and encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage consumes the full output of the previous one. Its result is checkpointed to the shared
directory as Parquet, so losing an executor recomputes at most part of one stage.

All stages but the last return the five columns of `documents` and drop any others, regardless of
name. Every stage handles nulls in any column and very long texts; empty input gives empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm import corpus
from hourbook.llm.corpus import (
    DOCUMENT_COLUMNS,
    read_table,
    tokenizer_path,
    with_piece_digests,
)
from hourbook.llm.mixing import calibrate
from hourbook.llm.pieces import encode_pieces
from hourbook.llm.quality import apply_quality_rules, learn_rules
from hourbook.llm.simhash import drop_near_duplicates
from hourbook.llm.substrings import remove_duplicate_substrings
from hourbook.llm.topics import with_topics
from hourbook.operators.sizes import repartition_for_cores
from hourbook.session import get_or_create_session
from hourbook.sources.scratch import IterationCheckpointer, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the fixed rules and those learnt from the labelled data in `sf_dir`.

    Null and empty texts are dropped as too short. Duplicate rows are all kept or all dropped.
    """
    labelled_df = read_table(spark, sf_dir, "documents")
    rules = learn_rules(labelled_df, read_table(spark, sf_dir, "labels"))
    return (
        apply_quality_rules(_select_documents(docs), rules)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Duplicate rows form one group, as do all null and blank texts. One row per group is kept.
    """
    return drop_near_duplicates(
        _select_documents(docs),
        shingle_words=corpus.SHINGLE_WORDS,
        max_distance=corpus.MAX_BIT_DISTANCE,
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings and recompute `n_chars` for the modified documents.

    A document is dropped if all its words are removed. Documents with nothing removed, such as
    null or short texts, are returned unchanged.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select(*DOCUMENT_COLUMNS), window_words=corpus.WINDOW_WORDS
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return retained_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that word counts match the target source, language and topic weights.

    A null source or language is its own category. Duplicates all count and are sampled together.
    """
    topics_df = with_topics(_select_documents(docs))
    mixture = calibrate(
        topics_df, corpus.MIX_TARGETS, budget_share=corpus.MIX_BUDGET_SHARE
    )
    return mixture.draw(topics_df).filter("sampled").select(*DOCUMENT_COLUMNS)


def encode_to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece `ids`, token count and digests. Null text has no tokens."""
    encoded_df = encode_pieces(
        _select_documents(docs), tokenizer_path(corpus.PIECE_MODEL), round_trip=True
    )
    digest_columns = ("n_tokens", "ids_sha256", "decoded_sha256")
    return with_piece_digests(encoded_df).select(
        "doc_id", *digest_columns, "lang", "source", "ids"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_targets),
    ("sentencepiece_encoding", encode_to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the final result, deleting intermediate results."""
    checkpointer = IterationCheckpointer(
        read_table(spark, sf_dir, "documents"), "corpus-stage"
    )
    for _, stage in STAGES:
        checkpointer.advance(lambda docs, stage=stage: stage(spark, docs, sf_dir))
    return checkpointer.state


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    spark = SparkSession.getActiveSession() or get_or_create_session()
    with scratch_scope(spark):
        run(spark, options.data).write.parquet(options.output)


def _select_documents(docs: DataFrame) -> DataFrame:
    return repartition_for_cores(docs.select(*DOCUMENT_COLUMNS), ["doc_id"])


if __name__ == "__main__":
    main()
