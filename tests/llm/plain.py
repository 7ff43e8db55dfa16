"""Brute-force reference implementations of the operators, and synthetic test data."""

import re
from collections import Counter
from itertools import combinations
from random import Random

# Synthetic texts that tend to break tokenizers, offsets and word splitting.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's  they'll 'tis DON'T a''s\n\n  indented\ttab \n",
    "a  <|endoftext|> b<|endoftext|><|startoftext|>c <|endof text|>",
    "Ünïcödé é İstanbul ΟΔΟΣ 😀 日本語、テキスト。 x  y\u3000 z\u0085 w \n",
    "1234567 12.5% x=1;y=2 (a)[b]{c} a_b-c \x00\x1c\x1f\x7f end",
    "line\nline\n\n \n \nline\r\nline",
    "x" * 30_000,
    "la " * 5_000,
]
# Includes a duplicate row, an id shared by two different texts, and null ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (3, "two words"),
    (None, "one"),
    (None, None),
]


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = Random(seed)
    syllables = "ka lo mi nu pe ra so ti vu we".split()
    tokens = [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocabulary)))
        for _ in range(n_words)
    ]
    return " ".join(token + "." * (i % 11 == 10) for i, token in enumerate(tokens))


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def contamination(text: str | None, benchmark: list[tuple], window: int = 10) -> tuple:
    """Return the word count, contaminated word count and ids of the matched benchmark items."""
    doc_words = alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark:
        item_words = alphanumeric_words(item_text)
        if width := min(window, len(item_words)):
            item_ngrams = set(sliding_windows(item_words, width))
            for start, ngram in enumerate(sliding_windows(doc_words, width)):
                if ngram in item_ngrams:
                    matched_positions.update(range(start, start + width))
                    matched_ids.add("" if item_id is None else str(item_id))
    return len(doc_words), len(matched_positions), sorted(matched_ids)


def quality_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(trigrams := sliding_windows(tokens, 3))
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def near_duplicate_classes(rows: list[tuple], percent: int) -> list[tuple]:
    """Cluster rows by all-pairs Jaccard similarity.

    Return each row's id, its shingle count, the smallest id in its cluster, and whether the two
    ids are equal.
    """
    tokenized = [words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        set(sliding_windows(tokens, min(5, len(tokens)))) if tokens else set()
        for tokens in tokenized
    ]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if clusters[a] is not clusters[b]
            else 0
        )
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    min_ids = [
        min({rows[i][0] for i in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (n, len(shingles), min_id, n == min_id)
        for (n, _), shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def find_pii_spans(text: str | None) -> list[tuple]:
    """Return (kind, start, end) for each valid PII match, using unoptimised regexes."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        weighted = [
            digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
        ]
        return (
            12 <= len(weighted) <= 19
            and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
        )

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
        ("card", r"[0-9]([ -]?[0-9])+", passes_luhn),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda number: 9 <= len(extract_digits(number)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors[0 if "@" in (text or "") else 1 :]
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
