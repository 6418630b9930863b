"""Classify cancellation reasons, both predefined and free-text, into themes.

A small set of English keywords labels most reasons. A naive Bayes model is then trained on those
labels and classifies the remaining reasons. This also covers other languages, to the extent that
their words co-occur with a keyword in some reasons.
"""

from collections.abc import Mapping
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    exp,
    explode,
    greatest,
    isnotnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    struct,
    when,
)

from holdfast.functions.numbers import sum_columns
from holdfast.functions.pricing import is_cancellation, plan_revenue
from holdfast.operators.skew import salted_join
from holdfast.settings import DEFAULT_SETTINGS, Settings
from holdfast.sources.scratch import materialize

# Whole-word keyword regex for each theme. Only unambiguous stems use a wildcard suffix.
THEME_KEYWORDS = {
    "price": "costs?|costly|pric(e[sdy]?|ing)|fees?|expensive|budgets?|invoices?|quotes?|afford.*|seats",
    "competitor": "competit.*|rivals?|vendors?|switch(ed|ing)?",
    "missing_features": "features?|integrat.*|connectors?|import(s|ed|ing)?|sync(s|ed|ing)?|lack(s|ed|ing)?",
    "ease_of_use": "hard|harder|confus.*|complicat.*|setup|clicks?",
    "support": "support|tickets?|help|helpdesk|reply|replies",
    "reliability": "outages?|crash(es|ed|ing)?|downtime|bugs?|buggy|unreliab.*",
    "need_ended": "projects?|season(s|al)?|temporar.*",
    "business_closed": "closed|closing|bankrupt.*|funding|winding|sold",
}
THEME_NOT_GIVEN = "not_given"
THEME_OTHER = "other"

# Japanese has no spaces, so script changes are used to approximate word boundaries.
WORD_REGEX = r"\p{IsHan}+|\p{IsHiragana}+|\p{IsKatakana}+|\p{L}+"


def _match_keyword_theme(words: Column, keywords: Mapping[str, str]) -> Column:
    """Return the theme with the most keyword matches, or null if none match. Ties go to the first theme listed."""

    def count_matches(pattern: str) -> Column:
        return size(F.filter(words, lambda word: word.rlike(f"^(?:{pattern})$")))

    theme_scores = [
        struct(
            count_matches(pattern).alias("hits"),
            lit(-rank).alias("place"),
            lit(theme).alias("theme"),
        )
        for rank, (theme, pattern) in enumerate(keywords.items(), 1)
    ]
    no_match = struct(
        lit(0).alias("hits"),
        lit(0).alias("place"),
        lit(None).cast("string").alias("theme"),
    )
    return greatest(no_match, *theme_scores)["theme"]


def _infer_themes(
    reasons: DataFrame, min_confidence: float, smoothing: float = 0.1
) -> DataFrame:
    """Predict an ``inferred`` theme per unlabelled ``wording_no`` with naive Bayes, keeping confident predictions.

    Per-theme word counts are joined as a DataFrame rather than collected, so vocabulary size is not limited.
    """
    theme = col("keyword_theme")
    has_theme = isnotnull("keyword_theme")
    words = reasons.select(
        "wording_no", theme, explode(array_distinct("words")).alias("word")
    )
    theme_stats = (
        words.filter(has_theme)
        .groupBy(theme)
        .agg(count_distinct("wording_no"), count("*"))
        .collect()
    )
    if not theme_stats:
        return reasons.select("wording_no", theme.alias("inferred"))
    counts_by_theme = array(*(count_if(theme == label) for label, _, _ in theme_stats))
    word_counts = materialize(
        words.filter(has_theme).groupBy("word").agg(counts_by_theme.alias("uses"))
    )
    smoothing_mass = smoothing * word_counts.count()

    log_scores = [
        log(n_examples)
        + F.sum(F.log((col("uses")[i] + smoothing) / (n_words + smoothing_mass)))
        for i, (_, n_examples, n_words) in enumerate(theme_stats)
    ]
    known_words = salted_join(
        words.filter(~has_theme),
        word_counts,
        ["word"],
        spread_by=["wording_no"],
        lanes=64,
    )
    max_score = array_max("evidence")
    labels = lit([label for label, _, _ in theme_stats])
    posterior = 1 / sum_columns(
        exp(col("evidence")[i] - max_score) for i in range(len(theme_stats))
    )
    return (
        known_words.groupBy("wording_no")
        .agg(array(*log_scores).alias("evidence"))
        .filter(posterior >= min_confidence)
        .select(
            "wording_no",
            element_at(labels, array_position("evidence", max_score).cast("int")).alias(
                "inferred"
            ),
        )
    )


def classify_cancellation_reasons(
    events: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    keywords: Mapping[str, str] = THEME_KEYWORDS,
    min_confidence: float = 0.8,
) -> DataFrame:
    """Return one row per distinct cancellation reason in the staged events, with its totals and ``theme``.

    ``is_inferred`` flags themes predicted by the model. Predictions below ``min_confidence`` fall back to 'other'.
    """
    reasons = materialize(
        events.filter(is_cancellation())
        .groupBy(lower("cancellation_reason").alias("wording"))
        .agg(
            count("*").alias("n_cancellations"),
            F.sum(plan_revenue("plan_from", settings)).alias("lost_mrr"),
        )
        .withColumn("words", regexp_extract_all("wording", lit(WORD_REGEX), 0))
        .withColumn("keyword_theme", _match_keyword_theme(col("words"), keywords))
        .withColumn("wording_no", monotonically_increasing_id())
    )
    rule_theme = when(col("wording") == "unknown", THEME_NOT_GIVEN).otherwise(
        col("keyword_theme")
    )
    inferred_theme = col("inferred")
    return reasons.join(
        _infer_themes(reasons, min_confidence), "wording_no", "left"
    ).select(
        "wording",
        "n_cancellations",
        "lost_mrr",
        coalesce(rule_theme, inferred_theme, lit(THEME_OTHER)).alias("theme"),
        (rule_theme.isNull() & inferred_theme.isNotNull()).alias("is_inferred"),
    )


def summarize_themes(reasons: DataFrame) -> DataFrame:
    """Aggregate ``classify_cancellation_reasons`` output by theme: cancellations, share, lost MRR and top reason."""
    cancellations = col("n_cancellations")
    return reasons.groupBy("theme").agg(
        F.sum(cancellations).alias("n_cancellations"),
        (
            F.sum(cancellations)
            / F.sum(F.sum(cancellations)).over(Window.partitionBy())
        ).alias("share"),
        F.sum("lost_mrr").alias("lost_mrr"),
        count("*").alias("n_wordings"),
        F.sum(when(col("is_inferred"), cancellations).otherwise(0)).alias("n_inferred"),
        min_by("wording", struct(-cancellations, "wording")).alias("top_wording"),
    )
