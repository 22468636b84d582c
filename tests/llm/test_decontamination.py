import re
from itertools import groupby
from random import Random

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, prose
from tillwise.llm import decontamination
from tillwise.llm.decontamination import find_benchmark_matches, flag_contamination
from tillwise.llm.queries import benchmark_contamination, read_input
from tillwise.operators.rows import create_literal_table

# Synthetic test questions.
DISTANCE_TEMPLATE = "{} rides {} to school, and {} rides {} to the park. How much farther does {} ride than {} on the way home?"
BAKERY_TEMPLATE = "A baker sells bread for {} a loaf and keeps {} of the money. What does she keep after selling all her loaves?"
BENCHMARK_ITEMS = [
    (1, DISTANCE_TEMPLATE.format("Ana", "3 miles", "Ben", "5 miles", "Ben", "Ana")),
    (2, BAKERY_TEMPLATE.format("$2.50", "40%")),
    (3, "Which planet has the largest moon?"),
    (4, "1 2 3 4 5 6 7 8 9 10 11 12 13 14"),
    (5, None),
    (6, ""),
    (None, prose(1, 30)),
]


def make_benchmark_df(session, items=BENCHMARK_ITEMS):
    return create_literal_table(session, items, "item_id long, text string")


def test_flags_exactly_the_documents_containing_benchmark_items(
    session, corpus_dir, corpus
):
    def normalize(text: str) -> str:
        return f" {' '.join(re.findall(r'\w+', text.casefold()))} "

    items = {
        row.item_id: normalize(row.text)
        for row in read_input(session, corpus_dir, "benchmark").collect()
    }
    texts = {key: normalize(text) for key, text in corpus.items()}
    expected = {
        key: sorted(item_id for item_id, item in items.items() if item in text)
        for key, text in texts.items()
    }
    assert any(expected.values())
    assert {
        key: row.item_ids
        for key, row in collect_by_id(
            benchmark_contamination(session, corpus_dir)
        ).items()
    } == expected


def test_reparameterised_items_match_only_with_consistent_substitutions(session):
    corpus = EDGE_CASE_TEXTS | {
        1: f"{prose(3, 20_000)} {BENCHMARK_ITEMS[0][1].upper()} {prose(4, 9)}",
        2: DISTANCE_TEMPLATE.format(
            "Chloé", "12.5km", "Dev", "seven km", "Dev", "Chloé"
        ),
        3: DISTANCE_TEMPLATE.format("Chloé", "2 km", "Dev", "4 km", "Eli", "Fay"),
        4: "“"
        + BAKERY_TEMPLATE.format("3 €", "15 percent")
        .replace("she", "he")
        .replace("her", "his")
        + "”",
        5: "Quiz: which planet\nhas the largest moon",
        6: "Which planet has the largest ring? 9 8 7 6 5 4 3 2 1 0 9 8 7 6",
        7: "A baker sells bread for $3 a loaf and is happy.",
        8: BENCHMARK_ITEMS[0][1].lower(),
        9: DISTANCE_TEMPLATE.format("Dev", "2 km", "Dev", "4 km", "Dev", "Dev"),
    }
    docs = make_documents_df(
        session, [*corpus.items(), (2, corpus[2]), (None, corpus[2])]
    )
    actual = collect_by_id(
        flag_contamination(
            docs, make_benchmark_df(session, BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1])
        )
    )
    assert actual.keys() == corpus.keys()
    flagged = {
        key: (row.item_ids, row.reparameterised)
        for key, row in actual.items()
        if row.contaminated
    }
    assert flagged == {
        1: ([1], False),
        2: ([1], True),
        4: ([2], True),
        5: ([3], False),
        8: ([1], False),
    }


def test_number_heavy_items_fully_match_verbatim_and_reparameterised(session):
    # Synthetic test questions. The last two have no window containing four ordinary words.
    questions = [
        "What is the median of 12, 15, 17, 21, 23, 28, 31, 35, 40, 44?",
        "Find the next number in the sequence 2, 3, 5, 8, 13, 21, 34.",
        "Add 3 hours 25 minutes and 2 hours 50 minutes and give the total.",
        "take 1 2 3 4 plus 5 6 7 8 minus 9 10 11 12 times 13 14 15 16",
        f"sort these {' '.join(map(str, range(100, 400)))} by size",
    ]
    verbatim = {
        key: f"{prose(key, 9)} {text} {prose(key, 5)}"
        for key, text in enumerate(questions)
    }
    reparameterised = {
        10 + key: re.sub(r"\d+", lambda match: f"90{match[0]}", text)
        for key, text in verbatim.items()
    }
    actual = collect_by_id(
        find_benchmark_matches(
            make_documents_df(session, verbatim | reparameterised),
            make_benchmark_df(session, [*enumerate(questions)]),
        )
    )
    expected = {key: (key % 10, key >= 10, 9) for key in verbatim | reparameterised}
    assert {
        key: (row.item_id, row.reparameterised, row.first_token)
        for key, row in actual.items()
    } == expected
    assert all(row.n_matched == row.n_tokens for row in actual.values())


def test_numbers_match_only_verbatim_or_with_context_and_consistent_substitutions(
    session,
):
    # Synthetic test questions and documents.
    items = [
        BENCHMARK_ITEMS[3],
        (5, "What is the mode of 7, 7, 9, 7, 9, 4, 7, 9, 4, 7?"),
        (6, "What is the sum of" + " 0" * 20),
        (7, "What is 12 + 30?"),
        (8, "12"),
        (9, "Who of Ana, Ben, Cy, Dev, Eli, Fay, Gus, Hal, Ida, Jo is oldest?"),
    ]
    corpus = {
        1: f"count along {BENCHMARK_ITEMS[3][1]} again",
        2: " ".join(map(str, range(50, 90))),
        3: "What is the mode of 1, 2, 3, 5, 8, 13, 21, 34, 55, 89?",
        4: "What is the mode of 1, 1, 2, 1, 2, 3, 1, 2, 3, 1?",
        5: "padding" + " 0" * 8,
        6: "so what is 12 + 30 then",
        7: "so what is 12 + 31 then",
        8: "Who of Kim, Lou, Max, Ned, Oli, Pat, Quin, Ray, Sam, Tam is oldest?",
    }
    actual = collect_by_id(
        find_benchmark_matches(
            make_documents_df(session, corpus), make_benchmark_df(session, items)
        )
    )
    assert {key: row.item_id for key, row in actual.items()} == {1: 4, 4: 5, 6: 7, 8: 9}


def test_handles_non_broadcast_and_empty_benchmarks(session, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_WINDOWS", 0)
    docs = make_documents_df(
        session,
        {1: BENCHMARK_ITEMS[1][1], 2: "Which planet has", 3: "the largest moon?"},
    ).coalesce(1)
    assert [
        row.doc_id
        for row in flag_contamination(docs, make_benchmark_df(session)).collect()
        if row.contaminated
    ] == [1]
    assert not any(
        row.contaminated
        for row in flag_contamination(docs, make_benchmark_df(session, [])).collect()
    )


def find_contaminated_docs(session, corpus, items) -> dict[int, list[int]]:
    rows_by_id = collect_by_id(
        flag_contamination(
            make_documents_df(session, corpus),
            make_benchmark_df(session, list(items.items())),
        )
    )
    return {key: row.item_ids for key, row in rows_by_id.items() if row.contaminated}


def test_matches_short_items_and_scripts_without_spaces(session):
    # Synthetic test questions and documents.
    items = {
        1: "Name three primes",
        2: "小明有5个苹果，给了小红2个，还剩几个苹果？",
        3: "Why not?",
        4: "Yes",
    }
    corpus = items | {
        5: "Exercise: name three primes, please.",
        6: "练习题小明有9个苹果，给了小红4个，还剩几个苹果？请回答",
        7: "Name four primes. Yes, and why not five?",
    }
    assert find_contaminated_docs(session, corpus, items) == {
        1: [1],
        2: [2],
        3: [3],
        4: [4],
        5: [1],
        6: [2],
    }


def test_names_and_numbers_in_any_format_match_a_single_placeholder(session):
    # Synthetic test questions and documents.
    format_question = "{} has {} apples and gives {} apples to {}. How many apples does {} have left?".format
    items = {
        1: format_question("Tom", 5, 2, "Mary", "Tom"),
        2: "What is the capital of France?",
    }
    corpus = {
        1: format_question("Mary Ann", 7, 3, "Sue Lee", "Mary Ann"),
        2: "Homework Problem: " + format_question("McCoy", 7, 3, "DeShawn", "McCoy"),
        3: format_question(
            "Tom", "twenty-five", "one hundred twenty-one", "Mary", "Tom"
        ),
        4: f"{prose(1, 20)} {format_question('jim', 7, 3, 'sue', 'jim').lower()}",
        5: format_question("Jim", 7, 3, "Sue", "Bob"),
        6: "What is the capital of New Zealand?",
        7: "what is the capital of corporations made of",
    }
    assert find_contaminated_docs(session, corpus, items) == {
        1: [1],
        2: [1],
        3: [1],
        4: [1],
        6: [2],
    }


def test_large_numeric_document_is_fully_scanned_and_matches_only_with_item_words(
    session,
):
    # Synthetic test question and documents.
    question = "What is the sum of" + " 0" * 200
    zeros = " 0" * 500_000
    corpus = {1: f"table{zeros}", 2: f"table of{zeros}", 3: f"{zeros} {question}"}
    assert find_contaminated_docs(session, corpus, {1: question}) == {3: [1]}
    assert find_contaminated_docs(session, {}, {1: question}) == {}


def reference_tokenize(text: str, masks: str) -> list[tuple[str, tuple]]:
    """Tokenize words, numbers and capitalized names into symbols, each paired with its (index, token) tuples."""

    def get_group_key(indexed: tuple[int, str]) -> tuple[str, int | None]:
        kind = "#" if indexed[1].isdigit() else "@" if indexed[1].istitle() else " "
        return (
            (kind, None if kind == "@" else indexed[0])
            if kind in masks
            else (indexed[1].lower(), indexed[0])
        )

    return [
        (symbol, tuple(tokens))
        for (symbol, _), tokens in groupby(enumerate(text.split()), get_group_key)
    ]


def reference_is_consistent(item_span: list, doc_span: list) -> bool:
    slots = [
        (pos, symbol, [token for _, token in old], [token for _, token in new])
        for pos, ((symbol, old), (_, new)) in enumerate(zip(item_span, doc_span))
        if symbol in "#@"
    ]
    for _, kind, old, new in (
        slot for slot in slots if 0 < slot[0] < len(item_span) - 1
    ):
        for pos, _, other_old, other_new in slots:
            boundary_tokens = {
                0: other_new[-len(new) :],
                len(item_span) - 1: other_new[: len(new)],
            }.get(pos)
            if old == other_old and new != (boundary_tokens or other_new):
                return False
            if (
                kind == "@"
                and not boundary_tokens
                and old != other_old
                and new == other_new
            ):
                return False
    return True


def reference_matched_tokens(text: str, item: str) -> set[int]:
    matched_indices = set()
    for masks in ("", "#", "#@"):
        doc_tokens, item_tokens = reference_tokenize(text, masks), reference_tokenize(
            item, masks
        )
        symbols, pattern = (
            [symbol for symbol, _ in tokenized]
            for tokenized in (doc_tokens, item_tokens)
        )
        matches = {
            (start, start + size): offsets
            for size in range(min(8, len(pattern)), len(pattern) + 1)
            for start in range(len(symbols) - size + 1)
            if (
                offsets := [
                    i
                    for i in range(len(pattern))
                    if pattern[i : i + size] == symbols[start : start + size]
                ]
            )
        }
        for (start, end), offsets in matches.items():
            is_maximal = sum(low <= start and end <= high for low, high in matches) == 1
            if is_maximal and (
                not masks
                or sum(symbol not in "#@" for symbol in symbols[start:end]) >= 4
            ):
                candidates = (item_tokens[i : i + end - start] for i in offsets)
                item_span = next(
                    (
                        span
                        for span in candidates
                        if reference_is_consistent(span, doc_tokens[start:end])
                    ),
                    [],
                )
                matched_indices |= {
                    index for _, tokens in item_span for index, _ in tokens
                }
    return matched_indices


def test_randomly_perturbed_items_match_reference_implementation(session):
    rng = Random(3)
    words = "buys sells more than".split()
    names = "Ana Ben Cy Dev".split()
    digits = list("12345")
    items = {
        key: " ".join(rng.choices(words * 4 + names + digits, k=rng.randint(9, 24)))
        for key in range(8)
    }

    def perturb_item(item: str) -> str:
        mapping = dict(
            zip(
                names + digits,
                rng.sample([*names, "Eli Fay"], 4) + rng.choices(digits, k=5),
            )
        )
        mapping = mapping if rng.random() < 0.7 else {}
        tokens = [
            mapping.get(token, token) if rng.random() < 0.95 else rng.choice(names)
            for token in item.split()
        ]
        return " ".join(
            [
                *rng.choices(words + names, k=3),
                *tokens[rng.choice([0, 0, 3]) :],
                rng.choice(digits),
            ]
        )

    corpus = {key: perturb_item(items[key % 8]) for key in range(120)}
    match_counts = {
        (doc, key): len(reference_matched_tokens(corpus[doc], items[key]))
        for doc in corpus
        for key in items
    }
    expected = {
        pair: count
        for pair, count in match_counts.items()
        if count >= min(13, len(items[pair[1]].split()))
    }
    actual = find_benchmark_matches(
        make_documents_df(session, corpus),
        make_benchmark_df(session, list(items.items())),
    ).collect()
    assert {(row.doc_id, row.item_id): row.n_matched for row in actual} == expected
    assert 30 < len(expected) < 100
