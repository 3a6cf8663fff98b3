"""Near-duplicate document detection with SimHash (Charikar, STOC 2002).

Text is lowercased (A-Z only) and split into overlapping word shingles, including duplicates, each
hashed with XXH64. A fingerprint bit is set if it is set in more than half of the hashes. Documents
with fingerprints within a small Hamming distance are linked, and groups are the connected components.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hourbook.llm.batches import concat_ranges, with_computed_columns
from hourbook.llm.columns import temp_column_name
from hourbook.llm.hamming import find_spanning_edges
from hourbook.llm.words import LOWERCASE_TABLE, Words
from hourbook.operators.components import component_roots
from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join
from hourbook.sources.scratch import materialize, materialize_with_cleanup

# Matches the seed of Spark's built-in `xxhash64`.
_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's `doc_id`, `simhash` (signed long) and `component_id` (its group's lowest id).

    Text shorter than a shingle forms a single shingle, and long text is not truncated. Null or
    blank text has fingerprint 0 and is matched normally. A bit set in exactly half of the hashes
    is 0. Rows with duplicate or null ids are each grouped by their own text; `component_id` is null
    only if all ids in the group are. Empty input gives empty output, and other columns are not read.
    """

    def compute_groups() -> DataFrame:
        members = _assign_duplicate_groups(
            docs, _row_key(doc_id, text), text, shingle_words, max_distance
        )
        return members.selectExpr(
            "identity.doc_id", "simhash", "leader.doc_id AS component_id"
        )

    return materialize_with_cleanup(
        docs.sparkSession, compute_groups, "near-duplicate-groups"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with all columns unchanged.

    Keeps the lowest id, with nulls sorted last. Ties are broken by text hash, and an arbitrary row
    is kept if both id and hash are equal.
    """
    row_key = _row_key(doc_id, text)
    key_col = temp_column_name()

    def find_duplicate_keys() -> DataFrame:
        members = _assign_duplicate_groups(
            docs, row_key, text, shingle_words, max_distance
        )
        counts = members.groupBy(
            "identity", F.expr("identity = leader AS leads")
        ).count()
        return counts.filter("NOT leads OR count > 1").select(
            counts["identity"].alias(key_col), "leads"
        )

    duplicates = materialize_with_cleanup(
        docs.sparkSession, find_duplicate_keys, "near-duplicates"
    )
    keyed_docs = docs.withColumn(key_col, row_key)
    if not duplicates.filter("leads").isEmpty():
        keyed_docs = keyed_docs.dropDuplicates([key_col])
    return keyed_docs.join(
        duplicates.filter("NOT leads").select(key_col), key_col, "left_anti"
    ).drop(key_col)


def with_simhash(
    docs: DataFrame, *, text: str = "text", shingle_words: int = 4
) -> DataFrame:
    """Add or replace `simhash`, the fingerprint of each text as a signed long."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return with_computed_columns(
        docs, [text], "simhash long", lambda texts: [simhashes(texts, shingle_words)]
    )


def simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute SimHash fingerprints for a batch of texts."""
    words = Words(texts, LOWERCASE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    shingles = words.phrases(
        concat_ranges(words.firsts[:-1], shingle_counts), widths.repeat(shingle_counts)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", shingle_counts.sum()
    )

    # Count set bits one byte at a time, which takes eight passes over the hashes instead of 64.
    row_offsets = 256 * np.arange(len(texts)).repeat(shingle_counts)
    bit_counts = [
        np.bincount(row_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(is_set, bitorder="little").view("<i8")


def _row_key(doc_id: str, text: str) -> Column:
    """Build a key that distinguishes rows with duplicate or null ids and ranks them within a group."""
    return F.struct(
        F.isnull(doc_id).alias("lacks_id"),
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, row_key: Column, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (`identity`), its `simhash` and the lowest key in its group (`leader`)."""
    texts = docs.select(row_key.alias("identity"), F.col(text).alias("text"))
    fingerprints = materialize(
        with_simhash(texts, shingle_words=shingle_words).drop("text"), "simhashes"
    )
    roots = component_roots(
        find_spanning_edges(fingerprints.select("simhash"), max_distance)
    )

    hash_stats = fingerprints.groupBy("simhash").agg(F.min("identity"), F.count("*"))
    components = hash_stats.toDF("simhash", "first", "n").join(
        roots, F.expr("simhash = node"), "left"
    )
    components = materialize_if_large(
        components.withColumn("root", F.coalesce("root", "simhash")), "simhash-roots"
    )
    groups = components.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("n").alias("size")
    )
    # Most documents are in singleton groups, which can be left out of the joins below.
    groups = materialize(groups.filter("size > 1").drop("size"), "group-leaders")
    leaders = lookup_join(
        components.select("simhash", "root"), groups, ["root"], "inner"
    ).drop("root")
    members = lookup_join(
        fingerprints, materialize(leaders, "fingerprint-leaders"), ["simhash"]
    )
    return members.withColumn("leader", F.coalesce("leader", "identity"))
