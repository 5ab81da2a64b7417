"""Rule-based quality filtering with a per-document ledger, using only Spark SQL functions.

Scanning the text is expensive, so it happens once: the ledger stores each document's text metrics and a bitmask of
the rules it fails. Policies and rule ablations (which documents would be recovered by removing a rule) are then
evaluated from the bitmask.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.functions.columns import sum_columns, zero_if_null
from farehouse.llm.frames import let
from farehouse.llm.words import WORD_PATTERN, text_or_empty, split_words
from farehouse.operators.combine import explode_variants
from farehouse.sources.scratch import materialize

WINDOW_WORDS = 8
MAX_RULES = 63
SENTENCE_ENDS = ".!?\"'”。！？"


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``fails_when`` is a SQL predicate on the text metrics that matches failing documents."""

    name: str
    fails_when: str


@dataclass(frozen=True)
class Policy:
    """A document is kept if it fails no ``fatal`` rule and at most ``tolerance`` of the ``advisory`` rules."""

    version: int
    fatal: Sequence[str]
    advisory: Sequence[str] = ()
    tolerance: int = 0


# A rule's index is its bit position in stored ledgers, so new rules must be appended.
RULES = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
    Rule("symbol_heavy", "100 * n_symbols > 25 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("odd_word_length", "word_chars < 3 * n_words OR word_chars > 12 * n_words"),
    Rule("few_letters", "100 * n_non_letters > 30 * word_chars"),
    Rule("shouting", "100 * n_capitals > 50 * (word_chars - n_non_letters)"),
    Rule("unfinished_lines", "100 * n_finished_lines < 10 * n_lines"),
)

BASE_POLICY = Policy(1, fatal=("too_few_words", "repeated_passages"))
CURRENT_POLICY = Policy(
    2,
    fatal=(*BASE_POLICY.fatal, "symbol_heavy"),
    advisory=(
        "repeated_lines",
        "odd_word_length",
        "few_letters",
        "shouting",
        "unfinished_lines",
    ),
    tolerance=1,
)


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of the text metrics available to rules.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those in ``#*$%&|<>``. Lines are split on line
    feeds and counted only if they contain a word; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts the words covered by repeated windows of ``WINDOW_WORDS`` words, including the first
    occurrence. Windows are compared by 64-bit hash.
    """

    def build_metrics_struct(full_text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(full_text, F.lit("[#*$%&|<>]")),
            "n_non_letters": F.regexp_count(full_text, F.lit(r"[^\p{L}\p{M}\s]")),
            "n_capitals": F.regexp_count(full_text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_finished_lines": F.size(F.filter(lines, _ends_sentence)),
            "n_repeat_words": let(_window_hashes(words), _count_repeated_window_words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def measure_text(full_text: Column) -> Column:
        lines_with_words = F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return let(
            split_words(full_text),
            lambda words: let(
                lines_with_words,
                lambda lines: build_metrics_struct(full_text, words, lines),
            ),
        )

    return let(text_or_empty(text), measure_text)


def build_ledger(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, :func:`compute_text_metrics` fields and ``failed_rules`` bitmask for each row of ``docs``.

    All metrics are 0 for null or empty text, and a rule passes if its predicate is null. Null ids and duplicate rows
    are preserved, other columns are dropped, and empty input produces empty output. No shuffle is required.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"A ledger holds 1 to {MAX_RULES} rules")
    # Use a generator so Spark does not duplicate the metric expressions in every rule and downstream filter.
    metrics_df = docs.select(id_col, F.inline(F.array(compute_text_metrics(text_col))))
    failure_bits = (
        F.when(F.expr(rule.fails_when), _long_literal(1 << i)).otherwise(0)
        for i, rule in enumerate(rules)
    )
    return metrics_df.withColumn("failed_rules", sum_columns(failure_bits))


def store_ledger(ledger: DataFrame, path: str | None = None) -> DataFrame:
    """Write a ledger to a new ``path`` (default: the application's shared scratch directory) and read it back."""
    if path is None:
        return materialize(ledger)
    ledger.write.parquet(path)
    return ledger.sparkSession.read.parquet(path)


def passes_policy(
    policy: Policy, rules: Sequence[Rule] = RULES, without: Sequence[str] = ()
) -> Column:
    """Check whether a ledger row passes ``policy``, ignoring rules in ``without``. Unknown names raise ``KeyError``."""
    rule_masks = {rule.name: 1 << i for i, rule in enumerate(rules)}

    def failure_mask(names: Sequence[str]) -> Column:
        return F.col("failed_rules").bitwiseAND(
            _long_literal(sum(rule_masks[name] for name in set(names) - set(without)))
        )

    return (failure_mask(policy.fatal) == 0) & (
        F.bit_count(failure_mask(policy.advisory)) <= policy.tolerance
    )


def apply_policy(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return ledger.withColumns(
        {"kept": passes_policy(policy, rules), "policy_version": F.lit(policy.version)}
    )


def ablate_rules(
    ledger: DataFrame,
    policies: Sequence[Policy] = (CURRENT_POLICY,),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """For each policy and rule, count the documents that fail the rule and those recovered by removing only that rule.

    All counts come from a single aggregation over the bitmasks. An empty ledger produces zero counts.
    """

    def sum_if(condition: Column, amount: Column) -> Column:
        return zero_if_null(F.sum(F.when(condition, amount)))

    def build_ablation_metrics(
        policy: Policy, rule_index: int, rule: Rule
    ) -> dict[str, Column]:
        is_recovered = passes_policy(
            policy, rules, without=[rule.name]
        ) & ~passes_policy(policy, rules)
        return {
            "policy_version": F.lit(policy.version),
            "rule": F.lit(rule.name),
            "failing_docs": sum_if(
                F.getbit("failed_rules", F.lit(rule_index)) == 1, F.col("docs")
            ),
            "rescued_docs": sum_if(is_recovered, F.col("docs")),
            "rescued_words": sum_if(is_recovered, F.col("words")),
        }

    counts_by_mask = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    return counts_by_mask.select(
        explode_variants(
            build_ablation_metrics(policy, *rule)
            for policy in policies
            for rule in enumerate(rules)
        )
    )


def deciding_rule(
    policy: Policy = CURRENT_POLICY, rules: Sequence[Rule] = RULES
) -> Column:
    """Return the first rule whose removal would let a rejected document pass the policy, or null if there is none."""
    candidates = (
        F.when(passes_policy(policy, rules, without=[rule.name]), rule.name)
        for rule in rules
    )
    return F.when(~passes_policy(policy, rules), F.coalesce(*candidates))


def _ends_sentence(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(whitespace))
    return F.right(trimmed, F.lit(1)).isin(*SENTENCE_ENDS)


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")


def _window_hashes(words: Column, size: int = WINDOW_WORDS) -> Column:
    """Compute a 64-bit hash of each sliding window of ``size`` words (a power of two) from the hashes of its halves."""
    if size == 1:
        return F.transform(words, lambda word: F.xxhash64(word))

    def combine_halves(half_hashes: Column) -> Column:
        right_hashes = F.slice(half_hashes, size // 2 + 1, F.size(half_hashes))
        return F.transform(
            right_hashes,
            lambda right_hash, start: F.xxhash64(half_hashes[start], right_hash),
        )

    return let(_window_hashes(words, size // 2), combine_halves)


def _count_repeated_window_words(windows: Column) -> Column:
    """Count the words covered by repeated windows. Windows are sorted so that duplicates are adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_entry = F.get(sorted_windows, index - 1)
            next_entry = F.get(sorted_windows, index + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("window"), start.alias("start")),
    )
    repeated_word_count = let(
        let(F.sort_array(indexed_windows), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), repeated_word_count
    ).otherwise(0)
