"""Quality rules with a bounded false rejection rate, using only DataFrame operations.

A third of the labelled documents is used to select a candidate cutoff for each rule. The rest form
a holdout on which those cutoffs, and increasingly loose multiples of them, are tested per stratum.
The exact binomial test has the null hypothesis "more than `max_false_rejection` of the good
documents are rejected". Looser cutoffs never reject more, so the tests within a stratum form a
fixed sequence and need no correction; `risk` is Bonferroni-corrected across strata.
See Angelopoulos et al., "Learn then Test" (2021).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.frames import split_words, store, text_key
from shoppulse.operators.joins import lookup_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"
# Each rule limits the ratio of two counts, which lies between 0 and 1.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
# Candidate cutoffs are selected from bins of width 1 / GRID_SIZE and tested at each multiplier.
GRID_SIZE = 200
CUTOFF_MULTIPLIERS = (1.0, 1.1, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0)


@dataclass(frozen=True)
class FalseRejectionBound:
    """With probability `1 - risk`, the rules reject at most `max_false_rejection` of the good
    documents that pass the base checks, in all strata simultaneously."""

    max_false_rejection: float = 0.05
    risk: float = 0.05

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0 < self.risk < 0.5):
            raise ValueError(f"{self} cannot be tested")


def compute_text_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the per-row counts used by the quality rules. Words are split on ASCII whitespace.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts
    words covered by a repeated trigram. `base_failed` flags texts that are too short or too
    repetitive regardless of stratum; a text exactly at a threshold passes. Null or empty texts
    have all-zero counts and therefore fail. Long texts are not truncated. Duplicate rows and null
    ids get no special handling, empty input returns no rows, and extra columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = docs.select(
        "doc_id",
        text_key(),
        F.col(stratum).alias("stratum"),
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\p{Lu}")).alias("n_capitals"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_capitals": F.col("n_capitals"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.col("n_repeat_words"),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    metrics = store(
        _count_repeat_words(tokenized).select(
            "doc_id", "text_key", "stratum", *count_cols
        )
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return metrics.withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)


def _count_repeat_words(tokenized: DataFrame) -> DataFrame:
    """Add `n_repeat_words` by sorting each row's trigrams so that duplicates are adjacent.

    Sorting numbers is far cheaper than sorting strings, so trigrams are first sorted by a 32-bit
    hash packed with their position. Only those with matching hashes are then compared as strings.
    """
    n_trigrams = F.greatest(F.size("words") - 2, F.lit(0))
    trigrams = F.arrays_zip(
        *(F.slice("words", start, n_trigrams) for start in (1, 2, 3))
    )
    packed_keys = F.transform(
        trigrams, lambda t, pos: F.shiftleft(F.hash(t).cast("long"), 32) + pos
    )

    def find_duplicates(array_col: str, key_fn: Callable[[Column], Column]) -> Column:
        def matches_neighbour(element: Column, pos: Column) -> Column:
            prev_key, next_key = (
                key_fn(F.get(array_col, pos + offset)) for offset in (-1, 1)
            )
            return (key_fn(element) == prev_key) | (key_fn(element) == next_key)

        return F.filter(array_col, matches_neighbour)

    def resolve_trigram(packed_key: Column) -> Column:
        pos = packed_key.bitwiseAND((1 << 32) - 1).cast("int")
        trigram = F.concat_ws(
            " ", *(F.get("words", pos + offset) for offset in range(3))
        )
        return F.struct(trigram.alias("window"), pos.alias("at"))

    candidates = F.transform(
        find_duplicates("tagged", lambda key: F.shiftright(key, 32)), resolve_trigram
    )
    repeated = find_duplicates("suspects", lambda candidate: candidate.window)
    word_positions = F.flatten(
        F.transform(repeated, lambda t: F.array(t.at, t.at + 1, t.at + 2))
    )
    return (
        tokenized.withColumn("tagged", F.sort_array(packed_keys))
        .withColumn("suspects", F.sort_array(candidates))
        .withColumn("n_repeat_words", F.size(F.array_distinct(word_positions)))
    )


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    bound: FalseRejectionBound = FalseRejectionBound(),
) -> DataFrame:
    """Find the strictest cutoffs per stratum that satisfy `bound` on `(doc_id, quality)` labels.

    Returns `(stratum, cutoffs, n_good, n_rejected, p_value)`, where `cutoffs` maps each rule to its
    maximum accepted ratio. Null is treated as its own stratum. Strata with too few labels to
    certify any cutoff are omitted. Null labels are ignored. Duplicate texts are not independent
    trials, so they count once, and as good only if all their labels are 1.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.min(F.col("quality").cast("int")).alias("quality")
    )
    labelled = store(
        metrics.filter(~F.col("base_failed"))
        .join(doc_labels.filter(F.col("quality").isNotNull()), "doc_id")
        .groupBy("text_key", "stratum", *(_ratio(rule).alias(rule) for rule in RULES))
        .agg((F.min("quality") == 1).alias("is_good"))
    )
    is_train = F.pmod(F.col("text_key"), F.lit(3)) == 0
    proposed = _propose_cutoffs(labelled.filter(is_train)).items()
    entries = (
        entry
        for rule, cutoff in proposed
        for entry in (F.lit(rule), F.col("multiple") * cutoff)
    )
    cutoffs = F.create_map(*entries).cast("map<string, double>")

    is_rejected = F.size(_broken_rules(F.col, cutoffs)) > 0
    holdout = labelled.filter(~is_train & F.col("is_good"))
    trials = (
        holdout.withColumn("multiple", F.explode(F.lit(list(CUTOFF_MULTIPLIERS))))
        .groupBy("stratum", "multiple")
        .agg(F.count("*").alias("n_good"), F.count_if(is_rejected).alias("n_rejected"))
    )
    alpha = bound.risk / max(holdout.select("stratum").distinct().count(), 1)
    n_rejected = F.col("n_rejected")
    n_good = F.col("n_good")
    certified = (
        trials.filter(n_rejected < bound.max_false_rejection * n_good)
        .withColumn(
            "p_value", binomial_cdf(n_rejected, n_good, bound.max_false_rejection)
        )
        .filter(F.col("p_value") <= alpha)
    )
    strictest = F.min(F.struct("multiple", "n_good", "n_rejected", "p_value")).alias(
        "best"
    )
    best = certified.groupBy("stratum").agg(strictest).select("stratum", "best.*")
    return best.select(
        "stratum", cutoffs.alias("cutoffs"), "n_good", "n_rejected", "p_value"
    )


def apply_rules(metrics: DataFrame, calibration: DataFrame) -> DataFrame:
    """Add `broken_rules` and `kept`. A ratio equal to its cutoff passes, and only the base checks
    apply to strata without cutoffs."""
    joined = lookup_join(
        metrics, calibration.select("stratum", "cutoffs"), ["stratum"], "left"
    )
    evaluated = joined.withColumn(
        "broken_rules", _broken_rules(_ratio, F.col("cutoffs"))
    )
    is_kept = ~F.col("base_failed") & (F.size("broken_rules") == 0)
    return evaluated.withColumn("kept", is_kept).drop("cutoffs")


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Compute the exact binomial P(X <= `successes`), summing in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc.term + F.log((trials - k + 1) / k) + math.log(p / (1 - p))
        log_cdf = F.greatest(log_pmf, acc.total) + F.log1p(
            F.exp(-F.abs(log_pmf - acc.total))
        )
        return F.struct(log_pmf.alias("term"), log_cdf.alias("total"))

    log_pmf_zero = trials * math.log1p(-p)
    initial = F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    counts = F.array_remove(F.sequence(F.lit(0), successes), 0)
    return F.aggregate(counts, initial, add_term, lambda acc: F.exp(acc.total))


def _ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))


def _broken_rules(ratio_fn: Callable[[str], Column], cutoffs: Column) -> Column:
    names = (
        F.when(ratio_fn(rule) > F.try_element_at(cutoffs, F.lit(rule)), rule)
        for rule in RULES
    )
    return F.array_compact(F.array(*names))


def _propose_cutoffs(labelled: DataFrame) -> dict[str, float]:
    """Select the cutoff per rule that maximises rejected bad documents minus rejected good ones.

    Each cutoff lies halfway between the lowest rejected and highest accepted ratio bins. Rules
    with no net gain are omitted.
    """
    bins = (
        labelled.unpivot("is_good", list(RULES), "rule", "ratio")
        .groupBy("rule", F.floor(F.col("ratio") * GRID_SIZE).alias("step"))
        .agg(F.sum(F.when(F.col("is_good"), -1).otherwise(1)).alias("gain"))
    )
    desc_window = Window.partitionBy("rule").orderBy(F.desc("step"))
    candidates = bins.select(
        "rule",
        F.sum("gain").over(desc_window).alias("net"),
        (
            (F.col("step") + F.lead("step").over(desc_window) + 1) / (2 * GRID_SIZE)
        ).alias("cutoff"),
    ).filter("net > 0 AND cutoff IS NOT NULL")
    return dict(
        candidates.groupBy("rule")
        .agg(F.max(F.struct("net", "cutoff")).cutoff)
        .collect()
    )
