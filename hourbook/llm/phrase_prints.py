"""Text fingerprints for estimating compression-based similarity.

Texts are parsed with LZ78: each phrase is the shortest next substring not yet in the dictionary.
The Jaccard similarity of two phrase sets is a proxy for compression distance, and is estimated
from the smallest hashes of each set (Raff and Nicholas, "An Alternative to NCD for Large Sequences,
Lempel-Ziv Jaccard Distance", KDD 2017).
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from hourbook.llm.batches import Columns, to_string_list, with_computed_columns
from hourbook.llm.columns import let

SIGNATURE_SIZE = 128


def with_fingerprints(
    docs_df: DataFrame, text_cols: Mapping[str, str], *, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add fingerprint columns containing the `size` smallest phrase hashes of each text.

    `text_cols` maps output column names to input text columns. A fingerprint is an ascending array
    of integers that depends only on the full text, so equal texts and duplicate rows get equal
    fingerprints. Null or empty text yields an empty fingerprint, and empty input yields empty
    output. Other columns may have any type; those with an output column's name are replaced.
    """

    def fingerprint_batch(*columns: pa.Array) -> Columns:
        encoded = pa.concat_arrays(columns).dictionary_encode()
        fingerprints = [
            fingerprint(text, size) for text in to_string_list(encoded.dictionary)
        ]
        per_row = pa.array(fingerprints, pa.list_(pa.int32())).take(encoded.indices)
        return [
            per_row.slice(i * len(column), len(column))
            for i, column in enumerate(columns)
        ]

    schema = ", ".join(f"`{name}` array<int>" for name in text_cols)
    return with_computed_columns(
        docs_df, list(text_cols.values()), schema, fingerprint_batch
    )


def estimate_jaccard_similarity(
    left: Column | str, right: Column | str, *, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two phrase sets from their fingerprints.

    The result is exact when the union has at most `size` phrases. Returns 1 if both fingerprints
    are empty, and null if either is null.
    """

    def compute_overlap(min_hashes: Column) -> Column:
        n_shared = F.array_size(
            F.array_intersect(min_hashes, F.array_intersect(left, right))
        )
        return F.when(F.array_size(min_hashes) == 0, 1.0).otherwise(
            n_shared / F.array_size(min_hashes)
        )

    return let(
        F.slice(F.sort_array(F.array_union(left, right)), 1, size), compute_overlap
    )


def fingerprint_to_hex(fingerprints: Column | str) -> Column:
    """Format a fingerprint as a hexadecimal string with eight digits per hash."""
    hex_hashes = F.transform(fingerprints, lambda value: F.lpad(F.hex(value), 8, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def fingerprint(text: str, size: int = SIGNATURE_SIZE) -> np.ndarray:
    """Return the `size` smallest distinct 31-bit phrase hashes in ascending order."""
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, phrases(text))), np.uint32
    )
    sorted_hashes = np.sort(hashes >> 1).view(np.int32)
    return sorted_hashes[np.diff(sorted_hashes, prepend=-1) != 0][:size]


def phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary over the text's code points."""
    dictionary, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary
