"""Tests for the rule ledger, policies and ablations, checked against per-document evaluation in Python."""

import random

import pytest

from farehouse.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    RULES,
    Policy,
    Rule,
    ablate_rules,
    apply_policy,
    build_ledger,
    deciding_rule,
    store_ledger,
)
from tests.llm.corpus import (
    collect_in_id_order,
    create_documents_df,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.llm.plain import BASE_FEATURES, measure
from tests.rows import values


def test_features_match_python_reference(spark):
    rng = random.Random(5)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "a\n",
        "\n",
        "\r\n",
        "\t\x0b\x0c",
        "\xa0\x1c",
        "😀#",
        "<é>",
    ]
    texts = [
        None,
        "",
        " \n \n",
        "a " * 8,
        "a " * 9,
        "x\nx \nx\n\n\nx",
        "ab c d e f g h i . a bc d e f g h i",
    ]
    texts += [
        "".join(rng.choices(fragments[: rng.randint(4, 11)], k=rng.randrange(90)))
        for _ in range(200)
    ]
    texts.append(generate_text(1, 40_000) + " " + generate_text(1, 40_000)[-3000:])
    ledger_df = build_ledger(add_conflicting_columns(create_documents_df(spark, texts)))
    assert values(ledger_df, "doc_id", *BASE_FEATURES) == [
        (doc_id, *measure(text)) for doc_id, text in enumerate(texts)
    ]


def test_each_rule_violation_sets_its_own_bit(spark):
    clean_text = generate_text(3, 80)
    # Synthetic texts that each violate exactly one rule.
    failing_texts = {
        "too_few_words": generate_text(3, 19),
        "repeated_passages": f"{clean_text} {clean_text}".replace("\n", " "),
        "symbol_heavy": clean_text.replace(" ", "# "),
        "repeated_lines": clean_text + "\nAgain." * 5,
        "odd_word_length": clean_text.replace(" ", "longerandlonger "),
        "few_letters": clean_text.replace(" ", "1234 "),
        "shouting": clean_text.upper(),
        "unfinished_lines": clean_text.replace(".", ""),
    }
    ledger_df = build_ledger(
        create_documents_df(
            spark,
            [
                clean_text,
                *(failing_texts[rule.name] for rule in RULES),
                clean_text.upper().replace(".", ""),
            ],
        )
    )
    assert collect_in_id_order(ledger_df, "failed_rules") == [
        0,
        *(1 << bit for bit in range(len(RULES))),
        0b11000000,
    ]
    assert collect_in_id_order(apply_policy(ledger_df), "kept") == [True] + [
        False
    ] * 3 + [True] * 5 + [False]
    assert (
        collect_in_id_order(apply_policy(ledger_df, BASE_POLICY), "kept")
        == [True] + [False] * 2 + [True] * 7
    )


def test_stored_ledger_ablations_match_policy_reevaluation(spark, tmp_path):
    masks = [*range(256), 1, 1, 24]
    rows = [(doc_id, 10, mask) for doc_id, mask in enumerate(masks)]
    ledger_df = store_ledger(
        table(spark, rows, "doc_id long, n_words long, failed_rules long"),
        str(tmp_path / "ledger"),
    )
    failures = [
        {rule.name for bit, rule in enumerate(RULES) if mask >> bit & 1}
        for mask in masks
    ]

    def passes_policy(policy: Policy, failed_rules: set[str]) -> bool:
        return (
            not failed_rules & set(policy.fatal)
            and len(failed_rules & set(policy.advisory)) <= policy.tolerance
        )

    def compute_ablation(policy: Policy, rule_name: str) -> tuple:
        recovered_count = sum(
            passes_policy(policy, failed_rules - {rule_name})
            and not passes_policy(policy, failed_rules)
            for failed_rules in failures
        )
        return (
            policy.version,
            rule_name,
            sum(rule_name in failed_rules for failed_rules in failures),
            recovered_count,
            10 * recovered_count,
        )

    policies = (BASE_POLICY, CURRENT_POLICY)
    assert values(ablate_rules(ledger_df, policies)) == sorted(
        compute_ablation(policy, rule.name) for policy in policies for rule in RULES
    )
    deciding_rules = collect_in_id_order(
        ledger_df.withColumn("rule", deciding_rule()), "rule"
    )
    assert [deciding_rules[mask] for mask in (0, 1, 3, 8, 24)] == [
        None,
        "too_few_words",
        None,
        None,
        "repeated_lines",
    ]


def test_handles_null_ids_duplicates_null_conditions_and_highest_bit(spark):
    rules = [Rule(f"unknown_{bit}", "CAST(NULL AS boolean)") for bit in range(62)] + [
        Rule("last", "n_words = 1")
    ]
    docs_df = table(
        spark, [(None, "a"), (1, "a b"), (1, "a b")], "doc_id long, text string"
    )
    result_df = apply_policy(build_ledger(docs_df, rules), Policy(7, ["last"]), rules)
    assert values(result_df, "doc_id", "failed_rules", "kept") == [
        (None, 2**62, False),
        (1, 0, True),
        (1, 0, True),
    ]
    with pytest.raises(KeyError):
        apply_policy(result_df, Policy(8, ["misspelt"]))


def test_empty_ledger_ablation_returns_zero_counts(spark):
    assert values(
        ablate_rules(build_ledger(create_documents_df(spark, []))), "failing_docs"
    ) == [0] * len(RULES)
