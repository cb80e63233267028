"""Brute-force reference implementations of the corpus operators for small inputs."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import xxhash

from softbins.llm.credentials import SECRET_PATTERNS

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)


def find_connected_components(adjacency):
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        neighbour_roots = np.where(adjacency, roots, roots[:, None]).min(
            axis=1, initial=len(roots)
        )
        if (np.minimum(neighbour_roots, roots) == roots).all():
            return roots
        roots = np.minimum(neighbour_roots, roots)


def get_component_min_ids(ids, adjacency):
    """Return the smallest non-null id in each node's connected component."""
    roots = find_connected_components(adjacency).tolist()
    min_ids = {}
    for root, node_id in zip(roots, ids):
        if node_id is not None:
            min_ids[root] = min(node_id, min_ids.get(root, node_id))
    return [min_ids.get(root) for root in roots]


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def simhash(text, shingle_words=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64(
            " ".join(words[i : i + shingle_words]).encode(), seed=42
        ).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def hamming_matrix(fingerprints):
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return np.bitwise_count(values[:, None] ^ values)


def jump_hash(key, n_shards):
    key, shard, next_shard = key % 2**64, -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def find_strong_spans(text, group=2):
    """Return ``(kind, start, end)`` ordered by start, then kind. Assignments use the span of capture ``group``."""
    text = text or ""
    spans = [
        ("assign", *match.span(group))
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def find_linked_spans(text):
    """Return ``(kind, start, end, linked_to)`` for every finding by comparing credential parts pairwise."""
    matches = (
        (kind, match)
        for kind in SECRET_PATTERNS
        for match in re.finditer(kind.pattern, text or "", re.A)
    )
    parts = [
        (kind, *match.span(1))
        for kind, match in matches
        if len(match[1]) >= kind.min_length
    ]
    boundaries = [start for kind, start, _ in parts if kind.role == "boundary"]
    parts = [
        (*part, sum(offset <= part[1] for offset in boundaries))
        for part in parts
        if part[0].role != "boundary"
    ]
    spans = []
    for kind, start, end, scope in parts:
        in_scope = [part[:3] for part in parts if part[3] == scope]
        candidate_links = [
            (max(start - stop, begin - end), begin)
            for other, begin, stop in in_scope
            if (other.role == "secret") != (kind.role == "secret")
            and (stop <= start or end <= begin)
        ]
        if kind.is_strong:
            spans.append((kind.name, start, end, None))
        elif candidate_links and not any(
            other.is_strong and begin <= start and end <= stop
            for other, begin, stop in in_scope
        ):
            spans.append((kind.name, start, end, min(candidate_links)[1]))
    return sorted(spans, key=lambda span: span[1])


def sample_documents(documents, quota, n_blocks, epoch_seeds):
    """Sample ``(doc_id, epoch)`` from one source's ``doc_id, ticket, n_tokens``; each epoch's seed sets block order."""
    sampled = []
    for epoch, seed in enumerate(epoch_seeds):
        block_ranks = [
            (block * (seed | 1) + (seed % 2**64 >> 32)) % n_blocks
            for block in range(n_blocks)
        ]
        assert sorted(block_ranks) == list(range(n_blocks))
        for doc_id, _, n_tokens in sorted(
            documents, key=lambda row: (block_ranks[row[1] % n_blocks], row[1])
        ):
            if n_tokens / 2 > quota:
                return sampled
            sampled.append((doc_id, epoch))
            quota -= n_tokens
    raise ValueError("too few passes for the quota")


def is_usable(vector):
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def top_inner_products(queries, candidates, k):
    def quantize(rows):
        return [
            (n, [math.floor(1024 * x) for x in v])
            for n, v in rows
            if n is not None and is_usable(v)
        ]

    top_matches = []
    quantized_candidates = quantize(candidates)
    for query_id, query in dict(sorted(quantize(queries), reverse=True)).items():
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), n)
            for n, v in quantized_candidates
            if n != query_id
        )
        top_matches += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(scored[:k], 1)
        ]
    return top_matches


def group_similar_embeddings(rows, threshold=0.9):
    """Group embeddings by cosine similarity and return ``vec_id, n_links, component_id, kept`` for each row."""
    unit_vectors = np.zeros((len(rows), max(len(vector or ()) for _, vector in rows)))
    for unit_vector, (_, vector) in zip(unit_vectors, rows):
        if is_usable(vector) and any(vector):
            unit_vector[: len(vector)] = np.array(vector) / math.hypot(*vector)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(rows), dtype=bool
    )
    ids = [vec_id for vec_id, _ in rows]
    groups = zip(
        ids, adjacency.sum(axis=1).tolist(), get_component_min_ids(ids, adjacency)
    )
    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, n_links, component_id in groups
    ]


def count_phrases(rows, max_words):
    """Count phrases in ``text, lang`` rows by language and word tuple. The empty tuple holds the total word count."""
    counts = Counter()
    for text, lang in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower_ascii(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                stops = range(start, min(start + max_words, len(words)) + 1)
                counts.update(
                    ("und" if lang is None else lang, words[start:stop])
                    for stop in stops
                )
    return counts


def collocations(rows, max_words=5, min_count=100, absorb_percent=100, top=2000):
    counts = count_phrases(rows, max_words)
    subsumed = set()
    scored_by_lang = defaultdict(list)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) >= 2 and count >= min_count
    }
    for (lang, words), count in candidates.items():
        subphrases = {
            words[start:stop] for stop in range(len(words) + 1) for start in range(stop)
        } - {words}
        subsumed |= {
            (lang, phrase)
            for phrase in subphrases
            if 100 * count >= absorb_percent * counts[lang, phrase]
        }
    for lang, words in candidates.keys() - subsumed:
        count, total = counts[lang, words], counts[lang, ()]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (1000 * count * total // math.prod(pair), k, *pair)
            for k, pair in enumerate(split_counts)
        )
        scored_by_lang[lang].append((" ".join(words), count, left, right, total, score))
    return [
        (lang, rank, *row)
        for lang, scored in scored_by_lang.items()
        for rank, row in enumerate(
            sorted(scored, key=lambda row: (-row[5], -row[1], row[0].encode()))[:top], 1
        )
    ]


def predict_naive_bayes(rows, texts, max_order, n_buckets, smoothing):
    """Return each text's most likely language and its posterior, assuming no n-gram hash collisions."""

    def extract_ngrams(text):
        letters = "".join(
            c if unicodedata.category(c)[0] in "LM" else " "
            for c in (text or "").lower()
        )
        padded = f" {' '.join(letters.split())} " if letters.strip() else ""
        return [
            padded[i : i + n]
            for n in range(1, max_order + 1)
            for i in range(len(padded) - n + 1)
        ]

    doc_counts = Counter(lang for _, lang in rows if lang is not None)
    results = []
    ngram_counts = {
        lang: Counter(
            ngram
            for text, label in rows
            if label == lang
            for ngram in extract_ngrams(text)
        )
        for lang in doc_counts
    }
    for text in texts:
        log_scores = {
            lang: math.log(doc_counts[lang])
            + sum(
                math.log(
                    (counts[ngram] + smoothing)
                    / (counts.total() + smoothing * n_buckets)
                )
                for ngram in extract_ngrams(text)
            )
            for lang, counts in sorted(ngram_counts.items())
            if counts
        }
        best_lang = max(log_scores, key=log_scores.get)
        results.append(
            (
                best_lang,
                1
                / sum(
                    math.exp(score - log_scores[best_lang])
                    for score in log_scores.values()
                ),
            )
        )
    return results


def find_spelling_variants(words, min_length=7, min_count=2, min_ratio=10):
    """Return ``word, form, root, n, n_near, form_n`` rows by trying every single-character edit of every word."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = {"", *"".join(counts)}
    neighbours = {}
    forms = {}
    for word, n in counts.items():
        edits = (
            word[:i] + char + word[i + skip :]
            for i in range(len(word) + 1)
            for skip in (0, 1)
            for char in alphabet
        )
        neighbours[word] = set(filter(counts.__contains__, edits)) - {word}
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        forms[word] = (
            best if best is not None and counts[best] >= min_ratio * n else None
        )

    def find_root(word):
        return word if forms[word] is None else find_root(forms[word])

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]
