"""Tests for benchmark decontamination. All questions are synthetic."""

import random
import re
from collections import defaultdict

import pytest

from hemalake.llm import bloom, queries, templates
from hemalake.llm.benchmark_windows import MatchRules, build_windows, select_key_windows
from hemalake.llm.decontamination import flag_contamination
from hemalake.llm.staging import settle
from hemalake.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    collect_by_doc_id,
    generate_prose,
    stored,
    read_document_texts,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and {3} walks {4} {2} to the mill. "
    "If {5} rests for {6} minutes on the way, how many more steps does {5} take than {7} before noon?"
)
ITEM = QUESTION_TEMPLATE.format("Tom", 3, "miles", "Ann", 5, "Tom", 20, "Ann")
SHORT_ITEM = "Why do geese fly south?"
INSTRUCTION = "Read the following question with care and give the single best answer in a few words."


def create_benchmark_df(spark, texts, ids=None):
    return create_documents_df(spark, texts, ids).toDF("item_id", "text")


@pytest.mark.parametrize(
    "huge", [False, True], ids=["broadcast", "saturated filter and shuffled joins"]
)
def test_detects_question_variants_with_consistent_slots(spark, configure, huge):
    if huge:
        configure(BROADCAST_LIMIT_SETTING, "0")
        configure(bloom.MAX_BYTES_SETTING, "1")
    variant = QUESTION_TEMPLATE.format(
        "Mary Jane", "twenty five", "km", "Li", "1,200.5", "Mary Jane", 7, "Li"
    )
    other_variant = QUESTION_TEMPLATE.format(
        "Omar", 8, "feet", "Zoe", 9, "Omar", 2, "Zoe"
    )
    inconsistent_variant = QUESTION_TEMPLATE.format(
        "Omar", 8, "feet", "Zoe", 9, "Ivan", 2, "Kim"
    )
    expected = {
        ITEM: [(1.0, 1.0, 0, 0)],
        ITEM.upper().replace(" ", " \n "): [(1.0, 1.0, 0, 0)],
        variant: [(1.0, 1.0, 6, 0)],
        f"{variant} {other_variant}": [(1.0, 1.0, 6, 0)],
        f"why do geese fly south {ITEM}": [(1.0, 1.0, 0, 1), (1.0, 1.0, 0, 0)],
        inconsistent_variant: [],
        "Tom walks 3 miles to the market and buys bread.": [],
        "1 Ann 2 Bob 3 Cy 4 Di 5 Ed": [],
    }
    docs_df = create_documents_df(
        spark,
        [
            f"{generate_prose(n, 40)} {text} {generate_prose(-n, 40)}"
            for n, text in enumerate(expected)
        ],
    )
    benchmark_df = create_benchmark_df(
        spark,
        [ITEM, ITEM, SHORT_ITEM, None, "", "buys bread", "6 Al 7 Bo 8 Cy 9 Do"],
        [0, 0, 1, 2, 3, 4, 5],
    )
    actual = collect_by_doc_id(
        flag_contamination(docs_df, benchmark_df), "contaminated", "matches"
    )
    assert [(flag, list(map(tuple, matches))) for flag, matches in actual] == [
        (bool(m), m) for m in expected.values()
    ]


def test_detects_partial_and_edited_copies_but_not_across_documents(spark):
    item = generate_prose(7, 60)
    words = item.split()
    texts = [
        replace_random_words(item, 1, 2),
        " ".join(words[20:33]),
        " ".join(words[:7]),
        " ".join(words[7:19]),
    ]
    flagged_df = flag_contamination(
        create_documents_df(spark, texts).coalesce(1),
        create_benchmark_df(spark, [item], [None]),
    )
    assert collect_by_doc_id(flagged_df, "contaminated") == [True, True, False, False]


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_by_doc_id(
        flag_contamination(
            create_documents_df(spark, [ITEM]), create_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == [False]


def test_query_flags_only_documents_containing_benchmark_items(spark, medium_dir):
    items = stored(medium_dir, "benchmark", "item_id", "text").values()
    expected = [
        sum(item in text for item in items) for text in read_document_texts(medium_dir)
    ]
    assert collect_by_doc_id(
        queries.benchmark_contamination(spark, medium_dir), "n_items"
    ) == expected and any(expected)


def test_detects_items_with_shared_instruction_without_false_positives_or_join_fanout(
    spark,
):
    distinct_items = [
        f"{INSTRUCTION} {generate_prose(seed, 9)}?" for seed in range(500)
    ]
    templated_items = [
        f"{INSTRUCTION} {QUESTION_TEMPLATE.format('Al', n, 'km', 'Bo', n + 600, 'Al', 1 / 8, 'Bo')}"
        for n in range(500)
    ]
    benchmark_df = create_benchmark_df(spark, distinct_items + templated_items)
    variant = QUESTION_TEMPLATE.format("Omar", 8, "feet", "Zoe", 9, "Omar", 2, "Zoe")
    expected_matches = {
        distinct_items[7]: [7],
        generate_prose(8, 9): [8],
        templated_items[30]: [530, 500],
        variant: [500],
    }
    clean_texts = [
        f"{generate_prose(-seed, 20)} {INSTRUCTION} {generate_prose(seed, 2)} {generate_prose(seed + 900, 20)}"
        for seed in range(600, 700)
    ]
    clean_texts.append(f"{INSTRUCTION} {generate_prose(7, 2)} and nothing more")
    actual = collect_by_doc_id(
        flag_contamination(
            create_documents_df(spark, [*expected_matches, *clean_texts]), benchmark_df
        ),
        "matches.item_id",
    )
    assert actual == [*expected_matches.values(), *[[]] * len(clean_texts)]
    windows_df = select_key_windows(
        settle(build_windows(benchmark_df, MatchRules())), MatchRules()
    )
    assert (
        windows_df.groupBy("reading", "hash")
        .count()
        .filter(f"count > {MatchRules.max_sharing}")
        .isEmpty()
    )


def test_short_items_and_items_with_only_common_ngrams_require_full_match(
    spark, caplog
):
    composite_items = [
        f"{generate_prose(head, 9)} {generate_prose(0, 9)} {generate_prose(tail, 9)}"
        for head in range(1, 6)
        for tail in range(6, 11)
    ]
    benchmark_df = create_benchmark_df(
        spark, [*composite_items, "Who wrote Hamlet?", "Yes", None]
    )
    texts = [
        f"So {composite_items[12]}",
        f"{generate_prose(3, 9)} {generate_prose(0, 9)} else",
        "Say: who wrote Hamlet!",
        "Who wrote Emma? Yes",
    ]
    assert collect_by_doc_id(
        flag_contamination(create_documents_df(spark, texts), benchmark_df),
        "matches.item_id",
    ) == [[12], [], [25], []]
    assert "2 benchmark items have under 3 words" in caplog.text


def reference_template(text: str) -> list[tuple[str, str]]:
    """Return (template token, lowercase word) pairs. Assumes slots of the same type are never adjacent."""
    tokens = []
    for word in re.findall(r"\w+", text):
        is_unit = (
            word.removesuffix("s") in templates.UNIT_WORDS
            and tokens
            and tokens[-1][0] == "<number>"
        )
        is_name = word.istitle() and word.lower() not in templates.FUNCTION_WORDS
        kind = (
            "<number>"
            if word.isdigit()
            else "<unit>" if is_unit else "<name>" if is_name else word.lower()
        )
        tokens.append((kind, word.lower()))
    return tokens


def reference_match(
    doc_tokens: list[tuple], item_tokens: list[tuple], rules: MatchRules
) -> tuple | None:
    """Compare all window pairs and return (coverage, consistency, changed value count), or None if unmatched."""
    bindings = defaultdict(lambda: defaultdict(set))
    for item_start in range(len(item_tokens) - rules.window + 1):
        pattern = [
            kind for kind, _ in item_tokens[item_start : item_start + rules.window]
        ]
        for doc_start in range(len(doc_tokens)):
            doc_window = doc_tokens[doc_start : doc_start + rules.window]
            if [kind for kind, _ in doc_window] == pattern and sum(
                kind[0] != "<" for kind in pattern
            ) >= rules.min_literals:
                for position, (_, value) in enumerate(doc_window, item_start):
                    bindings[item_tokens[position]][value].add(position)
    position_counts = {
        token: len(set().union(*values.values())) for token, values in bindings.items()
    }
    slots = [token for token in bindings if token[0][0] == "<"]
    n_repeats = sum(position_counts[token] - 1 for token in slots)
    consistency = (
        sum(max(map(len, bindings[token].values())) - 1 for token in slots) / n_repeats
        if n_repeats
        else 1.0
    )
    n_covered = sum(position_counts.values())
    n_changed = sum(token[1] not in bindings[token] for token in bindings)
    is_match = (
        n_covered >= min(rules.min_tokens, rules.min_coverage * len(item_tokens))
        and consistency >= rules.min_consistency
    )
    return (n_covered / len(item_tokens), consistency, n_changed) if is_match else None


def test_matches_agree_with_reference_template_matcher(spark):
    rng = random.Random(2)

    def generate_variant() -> str:
        names = rng.choices(["Tom", "Ann", "Li"], k=4)
        numbers = rng.choices([3, 5, 20], k=3)
        unit = rng.choice(["miles", "km"])
        values = (
            names[0],
            numbers[0],
            unit,
            names[1],
            numbers[1],
            names[2],
            numbers[2],
            names[3],
        )
        words = replace_random_words(
            QUESTION_TEMPLATE.format(*values), rng.random(), rng.randint(0, 3)
        ).split()
        return " ".join(words[rng.randint(0, 12) :])

    def find_best_match(text: str) -> list[tuple]:
        templated = reference_template(text), reference_template(ITEM)
        verbatim = ([(value, value) for _, value in tokens] for tokens in templated)
        candidates = filter(
            None,
            [
                reference_match(*templated, MatchRules()),
                reference_match(*verbatim, MatchRules()),
            ],
        )
        return [
            (*match, 0)
            for match in sorted(
                candidates, key=lambda match: (-match[0], -match[1], match[2])
            )[:1]
        ]

    texts = [
        f"{generate_prose(i, 9)} {generate_variant()} {generate_prose(-i, 9)} {generate_variant() * (i % 5 == 0)}"
        for i in range(200)
    ]
    actual = collect_by_doc_id(
        flag_contamination(
            create_documents_df(spark, texts), create_benchmark_df(spark, [ITEM])
        ),
        "matches",
    )
    assert [list(map(tuple, matches)) for matches in actual] == list(
        map(find_best_match, texts)
    )
    assert 40 < sum(map(bool, actual)) < 160
