"""Brute-force reference implementations that compute each operator's expected output."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(ASCII_LOWERCASE_TABLE),
    )


def ngrams(tokens, n):
    return [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]


def repeated_ngram_positions(tokens, n, counts):
    """Return the token positions covered by n-grams whose count is greater than one."""
    starts = [i for i, ngram in enumerate(ngrams(tokens, n)) if counts[ngram] > 1]
    return {start + offset for start in starts for offset in range(n)}


def remove_repeated_ngrams(texts, n):
    token_lists = [words(text) for text in texts]
    counts = Counter(ngram for tokens in token_lists for ngram in ngrams(tokens, n))
    repeated_positions = [
        repeated_ngram_positions(tokens, n, counts) for tokens in token_lists
    ]
    return [
        [word for i, word in enumerate(tokens) if i not in positions]
        for tokens, positions in zip(token_lists, repeated_positions, strict=True)
    ]


def shingles(text, n):
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(ngrams(tokens, min(n, len(tokens))) if tokens else [])


def similar_pairs(texts, n, threshold_percent):
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by index pair."""
    shingle_sets = [shingles(text, n) for text in texts]
    similarities = {}
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if 100 * min(len(left), len(right)) >= threshold_percent * max(
            len(left), len(right), 1
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (
                union_size := len(left) + len(right) - overlap
            ):
                similarities[i, j] = overlap / union_size
    return similarities


def connected_components(texts, n, threshold_percent):
    labels = list(range(len(texts)))
    for i, j in similar_pairs(texts, n, threshold_percent):
        low, high = sorted((labels[i], labels[j]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def quality_measures(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    num_repeated = len(repeated_ngram_positions(tokens, 5, Counter(ngrams(tokens, 5))))
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated,
        "base_failed": len(tokens) < 10 or 100 * num_repeated > 20 * len(tokens),
    }


def contamination(texts, items, n):
    """Yield each text's word count, matched word count and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        if tokens := tokenize_words(item_text):
            for ngram in ngrams(tokens, min(n, len(tokens))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}
    for text in texts:
        tokens = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for i, ngram in enumerate(ngrams(tokens, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(i, i + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield len(tokens), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def _digits(match):
    return [int(character) for character in match[0] if character.isdigit()]


def _passes_luhn(digits):
    doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
    return (sum(doubled) + sum(digits[::-2])) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: all(int(octet) <= 255 for octet in match[0].split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(_digits(match)) <= 19 and _passes_luhn(_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(_digits(match)) <= 15,
    ),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}


def find_rule_spans(text, rules):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])
