"""The rule cascade. The junk texts are deliberately corrupted for the tests."""

import re
from collections import Counter

import pytest

from careratio.llm import quality_rules, queries
from careratio.llm.quality_rules import (
    QualityRule,
    TextMetrics,
    RuleProfile,
    first_failed_rule,
    order_rules,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    split_words,
)

WORDS = prose("junk").split()

LOW_QUALITY_TEXTS = {
    "symbols": "### ".join(WORDS),
    "shouting": " ".join(WORDS).upper(),
    "exclamations": "!! ".join(WORDS),
    "few_letters": " ".join(str(i * 7919) for i in range(100)),
    "word_length": " ".join(word * 9 for word in WORDS),
    "repeated_lines": "\n".join(f"{word}\nRead more here" for word in WORDS),
    "dominant_word": " spam ".join(WORDS),
    "bullets": "".join(f"• {word}\n" for word in WORDS),
    "teasers": "".join(f"{word}...\n" for word in WORDS),
}


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [" ".join(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        sum(count - 1 for count in Counter(lines).values()),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark, run_query):
    at_threshold = "v w x y z v w x y z " + " ".join(f"word{i}" for i in range(40))
    texts = [
        "a " * 6,
        "a\n\n \n\na\na\r\n a",
        at_threshold,
        at_threshold[:-7],
        *LOW_QUALITY_TEXTS.values(),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = run_query(
        queries.quality_verdicts, documents=documents(spark, rows)
    ).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


@pytest.mark.parametrize("rule", quality_rules.STYLE_RULES, ids=lambda rule: rule.name)
def test_each_rule_rejects_low_quality_text_and_accepts_prose(rule):
    assert rule.rejects(TextMetrics(LOW_QUALITY_TEXTS[rule.name].encode()))
    assert not any(
        rule.rejects(TextMetrics(prose(size, size).encode())) for size in range(10, 200)
    )


def test_blocklist_allows_single_occurrence():
    rule = quality_rules.blocklist_rule(["Darn"])
    assert [
        rule.rejects(TextMetrics(text)) for text in (b"darn darning", b"DARN, darn!")
    ] == [False, True]


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [
        QualityRule(name, bool) for name in ("dear", "twin", "best", "idle", "rare")
    ]

    def make_profile(rejected_by, count):
        rejections = [rule.name in rejected_by for rule in rules]
        return RuleProfile(
            rejections, count, [cost * count for cost in (100, 2, 1, 1, 1)]
        )

    profiles = [
        make_profile("dear twin best", 40),
        make_profile("dear", 30),
        make_profile("rare", 5),
        make_profile("", 25),
    ]
    ordered = [rule.name for rule in order_rules(rules, profiles)]
    assert ordered == ["best", "rare", "dear", "idle", "twin"]
    assert [rule.name for rule in order_rules(rules, profiles, settled=1)][:2] == [
        "dear",
        "rare",
    ]


def test_rule_costs_are_profiled_and_evaluation_short_circuits(spark):
    slow = QualityRule("slow", lambda metrics: sum(range(300_000)) > 0)
    quick = QualityRule("quick", lambda metrics: True)
    docs = documents(spark, [(doc_id, "text") for doc_id in range(200)])
    profiles = quality_rules.profile_rules(docs, [slow, quick], sample_rows=50)
    assert 20 < sum(profile.documents for profile in profiles) < 100
    assert order_rules([slow, quick], profiles) == [quick, slow]
    assert (
        first_failed_rule(
            [quick, QualityRule("unreached", pytest.fail)], TextMetrics(b"")
        )
        == "quick"
    )


def test_filter_matches_rule_report_and_preserves_columns(spark):
    rows = [*enumerate([prose(1), *LOW_QUALITY_TEXTS.values()]), *make_edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows))
    passing_rows = quality_rules.filter_passing(docs, sample_rows=5).collect()
    assert Counter(passing_rows) <= Counter(docs.collect())
    reported_ids = [
        row.doc_id
        for row in quality_rules.evaluate_rules(docs).filter("kept").collect()
    ]
    expected = Counter([0, 9005, 9007, 9007, 9007, None, -(2**63)])
    assert (
        Counter(row.doc_id for row in passing_rows) == Counter(reported_ids) == expected
    )
