"""Group labels that match no audit keyword into themes, as candidates for new rules.

Mentors write a short stock phrase for the type of work, often with an added topic or a typo.
Frequent normalized labels (`wording`) become the themes. Each label is assigned to the theme with
the highest character trigram containment, regardless of where in the label the trigrams occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook import wording
from hourbook.functions.dates import is_date_like
from hourbook.functions.hours import total
from hourbook.functions.text import mentions, equals_ignore_case
from hourbook.models.durations import is_plausible_duration
from hourbook.models.features import normalize_label
from hourbook.operators.sizes import materialize_if_large
from hourbook.operators.skew import lookup_join, skew_join
from hourbook.sheets.preparation import clean_export, is_office_work
from hourbook.sources.scratch import materialize

# Keywords that the audit uses to classify entry labels.
_KNOWN_WORDS = (
    *wording.TIMESHEET_WORDS,
    *wording.NO_SHOW_WORDS,
    *wording.NO_RESPONSE_WORDS,
    *wording.DUMMY_WORDS,
    *wording.SESSION_WORDS,
    *wording.TASK_WORDS,
    *wording.COMMUNICATION_WORDS,
    *wording.REPORT_WORDS,
    *wording.CHAT_WORDS,
)
_MIN_THEME_ENTRIES = 3
# Minimum fraction of a theme's trigrams that a label must contain to match it.
_MIN_SIMILARITY = 0.6
# A smaller overlap may be coincidental, unless it covers all of the theme's trigrams.
_MIN_SHARED_TRIGRAMS = 5
_EXAMPLES_PER_THEME = 3


def is_recognised(label: str) -> Column:
    """Return whether the label matches any audit keyword."""
    is_exact_match = equals_ignore_case(
        label, wording.MISSED_MEETING_LABEL
    ) | equals_ignore_case(label, wording.REPORT_LABEL)
    return mentions(label, _KNOWN_WORDS) | is_exact_match


def label_themes(export: DataFrame, support_denominator: int = 2_000) -> DataFrame:
    """Return one row per theme of unrecognised labels; unmatched labels count under a null theme.

    A normalized label must cover at least 1 / `support_denominator` of all entries to be a theme.
    `has_near_rule` flags themes recognised in another spelling, where a rule only needs extending.
    `mean_minutes` and `office_share` suggest which category a new rule should assign.
    """
    labels = materialize(_aggregate_normalized_labels(export), "wordings")
    total_entries = labels.agg(F.sum("entries")).scalar()
    entry_count = F.col("entries")
    is_frequent = (entry_count >= _MIN_THEME_ENTRIES) & (
        entry_count * support_denominator >= total_entries
    )
    candidates = labels.filter(is_frequent & F.col("wording").rlike(r"\p{L}"))
    # A candidate that contains a more frequent one is a variant of that theme, not a new theme.
    self_matches = (
        _match_best_themes(candidates, candidates)
        .filter("wording_id = theme_id")
        .select("wording_id")
    )
    themes = materialize(
        candidates.join(self_matches, "wording_id", "left_semi"), "themes"
    )

    unrecognised = labels.filter("NOT is_known")
    theme_lookup = themes.selectExpr(
        "wording_id AS theme_id", "wording AS theme", "is_known AS has_near_rule"
    )
    matches = lookup_join(
        materialize_if_large(_match_best_themes(unrecognised, themes), "best-themes"),
        theme_lookup,
        ["theme_id"],
    )
    members = unrecognised.join(matches, "wording_id", "left").fillna(
        False, "has_near_rule"
    )
    return _summarize_themes(materialize(members, "theme-members")).orderBy(
        F.desc("entry_count"), "theme"
    )


def _aggregate_normalized_labels(export: DataFrame) -> DataFrame:
    valid_minutes = F.when(is_plausible_duration(), F.col("duration_minutes"))
    measures = {
        "entries": F.count("*"),
        "office_entries": F.count_if(is_office_work("student_full_name")),
        "timed_entries": F.count(valid_minutes),
        "minutes": total(valid_minutes),
    }
    # Pre-aggregate by raw label so that text processing runs once per distinct label.
    by_label = clean_export(export).filter("entry_label != ''").groupBy("entry_label")
    return (
        by_label.agg(*(measure.alias(name) for name, measure in measures.items()))
        .filter(~is_date_like("entry_label"))
        .groupBy(
            normalize_label("entry_label").alias("wording"),
            is_recognised("entry_label").alias("is_known"),
        )
        .agg(*(F.sum(name).alias(name) for name in measures))
        .withColumn("wording_id", F.struct("wording", "is_known"))
    )


def _match_best_themes(labels: DataFrame, themes: DataFrame) -> DataFrame:
    """Return the best `theme_id` for each matching `wording_id`, breaking ties by theme frequency.

    This is a similarity join with prefix filtering: a matching label must contain one of the
    theme's rarest trigrams, so only those are joined. Candidate pairs are then compared in full.
    """
    label_trigrams = labels.select(
        "wording_id", F.explode(_char_trigrams("wording")).alias("triple")
    )
    rarest_trigrams = materialize(
        _select_rarest_trigrams(themes, label_trigrams), "rarest-triples"
    )
    candidate_pairs = (
        skew_join(label_trigrams, rarest_trigrams, ["triple"], "inner")
        .drop("triple")
        .distinct()
    )
    shared_trigrams = F.array_intersect(
        _char_trigrams("wording_id.wording"), _char_trigrams("theme_id.wording")
    )
    ranking_key = "(shared / size, entries, xxhash64(theme_id), theme_id)"
    # The explode stops Spark from inlining the intersection into every predicate that uses it.
    return (
        candidate_pairs.select(
            "*", F.explode(F.array(F.size(shared_trigrams))).alias("shared")
        )
        .filter(
            f"shared / size >= {_MIN_SIMILARITY} AND shared >= least(size, {_MIN_SHARED_TRIGRAMS})"
        )
        .groupBy("wording_id")
        .agg(F.expr(f"max_by(theme_id, {ranking_key}) AS theme_id"))
    )


def _select_rarest_trigrams(themes: DataFrame, label_trigrams: DataFrame) -> DataFrame:
    """Select each theme's rarest trigrams, one more than a matching label may be missing."""
    theme_trigrams = themes.withColumn("triples", _char_trigrams("wording")).selectExpr(
        "wording_id AS theme_id",
        "entries",
        "size(triples) AS size",
        "explode(triples) AS triple",
    )
    rarity_rank = F.row_number().over(
        Window.partitionBy("theme_id").orderBy("count", "triple")
    )
    trigram_counts = label_trigrams.groupBy("triple").count()
    ranked = theme_trigrams.join(trigram_counts, "triple").withColumn(
        "place", rarity_rank
    )
    return ranked.filter(f"place <= size - floor(size * {_MIN_SIMILARITY}) + 1").select(
        theme_trigrams.columns
    )


def _char_trigrams(col_name: str) -> Column:
    return F.expr(
        f"array_distinct(regexp_extract_all(' ' || {col_name} || ' ', '(?=(...))'))"
    )


def _summarize_themes(members: DataFrame) -> DataFrame:
    theme_key = F.struct("theme", "has_near_rule").alias("of")
    frequency_window = Window.partitionBy("theme", "has_near_rule").orderBy(
        F.desc("entries"), "wording"
    )
    examples = (
        members.filter("wording != ''")
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= _EXAMPLES_PER_THEME)
        .groupBy(theme_key)
        .agg(
            F.expr(
                "listagg(wording, ' | ') WITHIN GROUP (ORDER BY place) AS typical_wording"
            )
        )
    )
    theme_stats = members.groupBy(theme_key).agg(
        F.sum("entries").alias("entry_count"),
        F.count("*").alias("wording_count"),
        F.expr("try_divide(sum(minutes), sum(timed_entries)) AS mean_minutes"),
        F.expr("sum(office_entries) / sum(entries) AS office_share"),
    )
    return theme_stats.join(examples, "of", "left").selectExpr("of.*", "* EXCEPT (of)")
