"""Pure-Python reference implementations of the operators, for ``doc_id, text`` rows."""

import re
from collections import Counter
from fractions import Fraction


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def jaccard(left: set, right: set) -> Fraction:
    return Fraction(len(left & right), len(left | right) or 1)


def sliding_windows(tokens, width: int) -> list[tuple]:
    return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]


def without_repeated_phrases(rows, width: int):
    counts = Counter(
        ngram for _, text in rows for ngram in sliding_windows(split_words(text), width)
    )
    for doc_id, text in rows:
        words, removed = split_words(text), set()
        for i, ngram in enumerate(sliding_windows(words, width)):
            if counts[ngram] > 1:
                removed.update(range(i, i + width))
        cleaned = " ".join(word for i, word in enumerate(words) if i not in removed)
        yield doc_id, len(words), len(removed), cleaned


def without_repeated_bytes(rows, width: int):
    seen = set()
    for doc_id, text in sorted(rows):
        content, removed = (text or "").encode(), set()
        for i in range(len(content) - width + 1):
            if content[i : i + width] in seen:
                removed.update(range(i, i + width))
            seen.add(content[i : i + width])
        cleaned = bytes(byte for i, byte in enumerate(content) if i not in removed)
        yield doc_id, len(content), len(removed), sum(
            i - 1 not in removed for i in removed
        ), cleaned


def without_similar_lines(rows, threshold: Fraction):
    seen_token_sets = []
    for doc_id, text in sorted(rows):
        lines, unique_lines = (text or "").split("\n"), []
        for line in lines:
            tokens = set(split_words(lower_ascii(line)))
            if not any(
                jaccard(tokens, other) >= threshold for other in seen_token_sets
            ):
                unique_lines.append(line)
            seen_token_sets.append(tokens)
        yield doc_id, len(lines), len(lines) - len(unique_lines), text and "\n".join(
            unique_lines
        )


def near_duplicate_groups(rows, width: int, threshold: Fraction):
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words(lower_ascii(text))
        shingle_sets[doc_id] = (
            set(sliding_windows(words, min(width, len(words)))) if words else set()
        )
    labels = {doc_id: doc_id for doc_id in shingle_sets}
    for a in shingle_sets:
        for b in shingle_sets:
            if (
                labels[a] != labels[b]
                and jaccard(shingle_sets[a], shingle_sets[b]) >= threshold
            ):
                min_id, max_id = sorted((labels[a], labels[b]))
                labels = {
                    doc: min_id if label == max_id else label
                    for doc, label in labels.items()
                }
    for doc_id, shingles in shingle_sets.items():
        yield doc_id, len(shingles), labels[doc_id], labels[doc_id] == doc_id


def base_counts(text: str | None) -> tuple:
    """Return ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(sliding_windows(words, 3))
    repeated_positions = set()
    for i, trigram in enumerate(sliding_windows(words, 3)):
        if trigram_counts[trigram] > 1:
            repeated_positions.update(range(i, i + 3))
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def substring_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)
