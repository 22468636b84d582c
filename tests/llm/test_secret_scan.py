import re
from hashlib import sha256
from itertools import product
from random import Random

from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from tillwise.llm.queries import secret_spans
from tillwise.llm.secret_scan import BASE_RULES, FORMAT_RULES, SecretRule, find_secrets
from tillwise.llm.trigram_index import AllOf, build_index, search, build_trigram_query

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def base_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(query, text: bytes) -> bool:
    if query is None or isinstance(query, bytes):
        return query is None or query in text
    return (all if isinstance(query, AllOf) else any)(
        matches_query(part, text) for part in query.parts
    )


def test_corpus_spans_match_full_scan(session, corpus_dir, corpus):
    actual = collect_by_id(secret_spans(session, corpus_dir))
    expected_spans = {
        doc_id: ",".join(":".join(map(str, span)) for span in base_spans(text))
        for doc_id, text in corpus.items()
    }
    expected_digests = {
        doc_id: sha256(spans.encode()).hexdigest()
        for doc_id, spans in expected_spans.items()
    }
    assert {
        doc_id: row.base_sha256 for doc_id, row in actual.items()
    } == expected_digests
    assert (
        sum(row.n_assign for row in actual.values())
        == sum(spans.count("assign") for spans in expected_spans.values())
        > 0
    )


def test_spans_use_code_point_offsets_and_respect_minimum_lengths(session):
    # All credentials in this test are fake.
    corpus = EDGE_CASE_TEXTS | {
        1: "😀 API_Key': '0123456789abcdef'",
        2: "passwd=elevenchars paſſword=twelve_chars AKIA0000000000000",
        3: "xAKIA00000000000000 apikey = twelve_chars",
        4: f"see db://user:hunter2@host and ghp_{'Z' * 36}",
        5: "word " * 50_000 + "secret:twelve_chars",
        None: "token=twelve_chars",
    }
    rows = find_secrets(
        make_documents_df(session, [*corpus.items(), (3, corpus[3]), (3, "clean")])
    ).collect()
    assert len(rows) == len(corpus) + 2 and sum(bool(row.spans) for row in rows) == 6
    assert {row.doc_id: list(map(tuple, row.spans)) for row in rows if row.spans} == {
        1: [("assign", 2, 29), ("hex", 13, 29)],
        3: [("access", 1, 19), ("assign", 20, 41)],
        4: [("url_password", 14, 21), ("github_token", 31, 71)],
        5: [("assign", 250_000, 250_019)],
        None: [("assign", 0, 18)],
    }
    assert find_secrets(make_documents_df(session, {})).count() == 0


def test_assignment_span_includes_name_but_minimum_length_applies_to_value(
    session, tmp_path
):
    # All credentials in this test are fake.
    texts = {1: "a token = 0123456789abcdef", 2: "password = elevenchars"}
    make_documents_df(session, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(secret_spans(session, str(tmp_path)))
    expected_spans = "assign:2:26,hex:10:26"
    assert (actual[1].spans, actual[1].base_sha256) == (
        expected_spans,
        sha256(expected_spans.encode()).hexdigest(),
    )
    assert (actual[2].n_assign, actual[2].spans) == (0, "")


def test_prebuilt_index_prefilters_for_new_rules_and_candidates_are_verified(session):
    docs_df = make_documents_df(
        session, {1: "KEY-7", 2: "key and hey-", 3: "nothing", 4: "ke", 5: "y-1"}
    )
    index = build_index(docs_df)
    rule = SecretRule("own", r"KEY-\d")
    assert collect_by_id(
        search(index, {"own": build_trigram_query(rule.pattern)})
    ).keys() == {1, 2}
    assert [
        row.doc_id
        for row in find_secrets(docs_df, [rule], index).collect()
        if row.spans
    ] == [1]
    assert {
        row.doc_id
        for row in find_secrets(docs_df, [SecretRule("digit", r"\d")]).collect()
        if row.spans
    } == {1, 5}


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind
        for rule in BASE_RULES + FORMAT_RULES
        if build_trigram_query(rule.pattern) is None
    ] == ["hex"]


def test_trigram_query_has_no_false_negatives():
    rng = Random(0)
    atoms = [
        "a",
        "b",
        "ab",
        "B",
        "é",
        "[ab]",
        "[^a]",
        ".",
        "(ab|B)",
        "(a|)",
        "(?i:b)",
        "(?:bé)",
        "(?=a)a",
        r"\bb",
    ]
    quantifiers = ["", "", "", "?", "*", "+", "{2}", "{1,2}", "{4}"]
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("abBé", repeat=length)
    ]
    for _ in range(200):
        pattern = "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 4))
        )
        query, regex = build_trigram_query(pattern), re.compile(pattern, re.ASCII)
        assert all(
            matches_query(query, text.encode().lower())
            for text in filter(regex.search, texts)
        ), pattern


def test_each_format_rule_detects_its_credential_type(session):
    # Fake credentials as (prefix, secret) pairs, keyed by rule kind.
    credentials = {
        "private_key": (
            "",
            "-----BEGIN RSA PRIVATE KEY-----\nXXXX\n-----END RSA PRIVATE KEY-----",
        ),
        "github_token": ("", "ghp_" + "X" * 36),
        "slack_token": ("", "xoxb-" + "X" * 10),
        "google_key": ("", "AIza" + "X" * 35),
        "stripe_key": ("", "sk_live_" + "X" * 16),
        "web_token": ("", ".".join(["eyJ" + "X" * 8] * 3)),
        "bearer": ("Bearer ", "X" * 20),
        "url_password": ("https://user:", "XXXX"),
    }
    assert credentials.keys() == {rule.kind for rule in FORMAT_RULES}
    texts = dict(
        enumerate(
            f"see {prefix}{secret}@ now" for prefix, secret in credentials.values()
        )
    )
    actual = collect_by_id(find_secrets(make_documents_df(session, texts)))
    for doc_id, (kind, (_, secret)) in enumerate(credentials.items()):
        assert [
            (span.kind, texts[doc_id][span.start : span.end])
            for span in actual[doc_id].spans
        ] == [(kind, secret)]
