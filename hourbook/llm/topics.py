"""Word counts and approximate topics, for data mixing on a corpus that lacks this metadata."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from hourbook.llm.batches import Columns, to_string_list, with_computed_columns
from hourbook.llm.words import LOWERCASE_TABLE, Words

# Shorter words are mostly stop words, which say little about a text's topic.
_CONTENT_WORD_BYTES = 5


def with_topics(docs: DataFrame, *, text: str = "text", bits: int = 3) -> DataFrame:
    """Add or replace `n_tokens` (the full text's word count) and `topic` (0 to 2**bits - 1).

    The topic is a SimHash: each bit is the side of a fixed random hyperplane on which the bag of
    content words lies, so texts with similar vocabulary tend to share a topic. It needs no training
    and is language-agnostic. Tied bits are 0, and a null or empty text gets topic 0.
    """

    def compute(texts: pa.Array) -> Columns:
        words = Words(texts, LOWERCASE_TABLE)
        is_content = words.lengths >= _CONTENT_WORD_BYTES
        content_words = words.to_arrow().filter(is_content).dictionary_encode()
        vocab_hashes = np.fromiter(
            map(xxh3_64_intdigest, to_string_list(content_words.dictionary)), np.uint64
        )
        hashes = vocab_hashes[content_words.indices.to_numpy()]
        text_indices = words.owners()[is_content]
        projections = (
            np.bincount(text_indices, (hashes >> bit & 1) - 0.5, len(texts))
            for bit in range(bits)
        )
        return [
            words.counts,
            sum((projection > 0) << bit for bit, projection in enumerate(projections)),
        ]

    return with_computed_columns(docs, [text], "n_tokens long, topic long", compute)
