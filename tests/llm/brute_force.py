"""Brute-force reference implementations of the corpus operators on plain Python strings."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations, cycle

import numpy as np
import tokenizers

_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
_BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def quality_counts(text):
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingles(text):
    tokens = lower_words(text)
    return frozenset(
        " ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def find_similar_pairs(sets):
    """Return all pairwise Jaccard similarities of at least 0.75, keyed by index pair."""
    inverted_index = defaultdict(list)
    for i, shingle_set in enumerate(sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    overlaps = Counter()
    for postings, count in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(postings, 2):
            overlaps[pair] += count
    union_sizes = {
        (a, b): len(sets[a]) + len(sets[b]) - overlap
        for (a, b), overlap in overlaps.items()
    }
    return {
        pair: overlap / union_sizes[pair]
        for pair, overlap in overlaps.items()
        if 4 * overlap >= 3 * union_sizes[pair]
    }


def components(docs):
    """Return (doc_id, shingle count, minimum ID in its connected component) per (ID, text) pair."""
    sets = [shingles(text) for _, text in docs]
    groups = [{i} for i in range(len(docs))]
    for left, right in find_similar_pairs(sets):
        if groups[left] is not groups[right]:
            groups[left] |= groups[right]
            for i in list(groups[right]):
                groups[i] = groups[left]
    min_ids = [
        min({docs[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(docs, sets, min_ids)
    ]


def find_base_pii_spans(text):
    """Return (kind, start, end) for each well-formed PII match."""

    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return {
            "email": True,
            "ip": kind == "ip" and max(map(int, value.split("."))) <= 255,
            "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    spans = [
        (kind, *match.span())
        for kind, pattern in _BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def score_by_token_counts(training_texts, texts):
    """Score texts with a smoothed unigram model.

    Return (token count, count of tokens seen in training, total training tokens,
    log10 likelihood) for each text.
    """
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    freqs_per_text = [
        [counts[token] for token in [*lower_words(text), None]] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((c + 0.5) / smoothed_total) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def find_nearest_neighbours(ids, vectors, query_ids, k=5):
    """Return (query ID, rank, neighbour ID, cosine similarity) for each query's top k neighbours.

    `ids` must be unique and sorted in ascending order.
    """
    unit_vectors = (
        np.array(vectors, float)
        / np.linalg.norm(np.array(vectors, float), axis=1)[:, None]
    )
    neighbours = []
    for query_id in query_ids:
        similarities = (unit_vectors * unit_vectors[ids.index(query_id)]).sum(axis=1)
        top_indices = [
            i
            for i in np.argsort(-similarities, kind="stable")[: k + 1]
            if ids[i] != query_id
        ]
        neighbours += [
            (query_id, rank + 1, ids[i], similarities[i])
            for rank, i in enumerate(top_indices[:k])
        ]
    return neighbours


def pieces(docs, tokenizer_json, capacity):
    """Tokenize (ID, text, ...) rows into (doc_id, chunk index, start offset, token IDs) chunks."""
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    chunks = []
    for doc_id, text, *_ in docs:
        token_ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        bounds = [0, *reversed(range(len(token_ids), 0, -capacity))]
        chunks += [
            (doc_id, n, a, token_ids[a:b])
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]
    return chunks


def mix_targets(sizes, weight_pattern=(5, 2, 1)):
    """Allocate 1.5x the total word count across sources by weight, capping each at 2x its size."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle(weight_pattern)))
    targets = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        for source in capped or list(weights):
            targets[source] = min(scale * weights.pop(source), 2 * sizes[source])
    return targets


def sequence_lengths(packed_chunks, capacity):
    """Return sequence lengths, asserting that chunks are contiguous from 0 and within capacity."""
    lengths = Counter()
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id] <= capacity - chunk.length
        lengths[chunk.sequence_id] += chunk.length
    return lengths
