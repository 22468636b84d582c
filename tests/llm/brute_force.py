"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations, groupby
from math import log2
from operator import eq

Corpus = Mapping[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def shingles(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    tokens = words(lowercase_ascii(text or ""))
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def links(
    corpus: Corpus, width: int = 5, percent: int = 80
) -> set[tuple[int, int, int, int]]:
    shingle_sets = {
        doc_id: shingles(text, width) for doc_id, text in sorted(corpus.items())
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    pairs = (
        (a, b, shared, len(shingle_sets[a]) + len(shingle_sets[b]) - shared)
        for a, b, shared in overlaps
        if shared
    )
    return {pair for pair in pairs if 100 * pair[2] >= percent * pair[3]}


def components(nodes: Iterable[int], edges: Iterable[tuple]) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def deduplicate_lines(corpus: Corpus, min_docs: int = 3) -> dict[int, list[str]]:
    doc_lines = {doc_id: (text or "").split("\n") for doc_id, text in corpus.items()}
    keys = {
        line: lowercase_ascii(line.strip(" \t\n\x0b\x0c\r"))
        for lines in doc_lines.values()
        for line in lines
    }
    doc_ids_by_key = defaultdict(set)
    for doc_id, lines in doc_lines.items():
        for line in lines:
            doc_ids_by_key[keys[line]].add(doc_id)
    owner_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 20 and len(ids) >= min_docs
    }
    return {
        doc: [line for line in lines if owner_ids.get(keys[line], doc) == doc]
        for doc, lines in doc_lines.items()
    }


def quality_rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def ppm_code_length(training_texts: list[str], text: str, order: int) -> float:
    """Return the byte-level PPM code length in bits, using escape method C and an explicit exclusion set."""
    context_counts = defaultdict(Counter)
    for data in map(str.encode, training_texts):
        for i, byte in enumerate(data):
            for size in range(min(i, order) + 1):
                context_counts[data[i - size : i]][byte] += 1
    data, bits = text.encode(), 0.0
    for i, byte in enumerate(data):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts.get(data[i - size : i])
                for size in range(min(i, order), -1, -1)
            ),
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits += log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded |= counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


def find_periodic_runs(
    tokens: list, min_words: int = 6, min_repeats: int = 4
) -> list[tuple[int, int, int]]:
    """Find runs by trying every period at every position. Each span is reported once, with its smallest period."""
    period_by_span = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(eq, tokens, tokens[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_words, min_repeats * period):
                period_by_span.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapsed(tokens: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(tokens) if i not in dropped_positions)
