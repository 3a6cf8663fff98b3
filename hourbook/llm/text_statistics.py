"""Text statistics for quality filtering, computed per row with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.llm.columns import (
    WORD_PATTERN,
    let,
    null_to_empty,
    with_computed_struct_fields,
    extract_words,
)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add or replace these counts, computed over the full text. All are 0 for null or empty text.

    - `n_words`: words. `word_chars`: code points in those words.
    - `n_symbols`: characters in `#*$%&|<>`. `n_capitals`, `n_digits`, `n_exclamations` (`!?`).
    - `n_lines`: lines containing a word. `n_dup_lines`: such lines that duplicate an earlier one.
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.
    """
    content = null_to_empty(text)
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(content, F.lit("[#*$%&|<>]")),
            "n_capitals": F.regexp_count(content, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(content, F.lit("[0-9]")),
            "n_exclamations": F.regexp_count(content, F.lit("[!?]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(
                _sorted_trigrams(words), _count_words_in_repeated_trigrams
            ),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    parts = F.struct(extract_words(text).alias("words"), lines.alias("lines"))
    return with_computed_struct_fields(docs, parts, compute_counts)


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their start indices, sorted to find duplicates in O(n log n)."""

    def build_trigram(word: Column, index: Column) -> Column:
        trigram = F.concat_ws(" ", word, words[index + 1], words[index + 2])
        return F.struct(trigram.alias("wording"), index.alias("start"))

    first_words = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    return F.sort_array(F.transform(first_words, build_trigram))


def _count_words_in_repeated_trigrams(triples: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        previous = F.get(triples, index - 1)
        following = F.get(triples, index + 1)
        return (trigram["wording"] == previous["wording"]) | (
            trigram["wording"] == following["wording"]
        )

    starts = F.filter(triples, is_repeated)["start"]
    word_indices = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(word_indices))
