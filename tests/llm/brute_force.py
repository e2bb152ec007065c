"""Brute-force reference implementations of the operators. Rows are (doc_id, text, ...) tuples."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from html import unescape
from itertools import combinations


def lowered(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def sliding_windows(sequence, length):
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def quality(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(sliding_windows(tokens, 8))
    repeated = {
        i + offset
        for i, window in enumerate(sliding_windows(tokens, 8))
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def secrets(text):
    rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(kind for _, _, kind, _ in spans)
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return counts["assign"], counts["access"], counts["hex"], sha256(serialized_spans)


def license_names(text):
    tokens = alphanumeric_words(text)
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    matches = [
        (i, label)
        for i in range(len(tokens))
        for label, p in phrases.items()
        if tokens[i : i + len(p)] == p
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def contamination(text, items, window_words):
    """Return the contaminated word positions and the IDs of the matching benchmark items."""
    tokens = alphanumeric_words(text)
    matched_positions = set()
    item_ids = set()
    starts_by_window = defaultdict(list)
    for length in {
        min(len(alphanumeric_words(item)), window_words) for _, item in items
    } - {0}:
        for start, window in enumerate(sliding_windows(tokens, length)):
            starts_by_window[window].append(start)
    for item_id, item in items:
        item_tokens = alphanumeric_words(item)
        for window in sliding_windows(item_tokens, min(len(item_tokens), window_words)):
            for start in starts_by_window.get(window, ()):
                matched_positions.update(range(start, start + len(window)))
                item_ids.add(item_id)
    return matched_positions, item_ids - {None}


def find_duplicate_word_positions(rows, min_words):
    """Return each row's word positions covered by a window that also occurs in a row with a lower ID."""
    doc_ids = [math.inf if row[0] is None else row[0] for row in rows]
    doc_windows = [sliding_windows(words(row[1]), min_words) for row in rows]
    min_doc_ids = {}
    for doc_id, windows in zip(doc_ids, doc_windows):
        for window in windows:
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    return [
        {
            i + offset
            for i, window in enumerate(windows)
            if min_doc_ids[window] < doc_id
            for offset in range(min_words)
        }
        for doc_id, windows in zip(doc_ids, doc_windows)
    ]


def find_similarity_components(rows, shingle_words, threshold_percent):
    """Cluster by Jaccard similarity and return (doc_id, n_shingles, component_id, n_links) per row."""
    doc_tokens = [words(lowered(row[1])) for row in rows]
    shingles = [
        (
            set(sliding_windows(tokens, min(len(tokens), shingle_words)))
            if tokens
            else set()
        )
        for tokens in doc_tokens
    ]
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            n_links.update((i, j))
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles[i]), component_ids[i], n_links[i])
        for i, row in enumerate(rows)
    ]


def mix_targets(rows):
    """Return each source's size and target, with weights cycling through 1, 2, 3 and a 3x upsampling cap."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            w for s, w in weights.items() if s not in capped
        )
        targets = {
            source: capped.get(source, scale * weight)
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in sizes
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return {source: (sizes[source], targets[source]) for source in sizes}
        capped |= newly_capped


def article_text(html):
    """Extract the text of a page whose main content is exactly its single ``article`` element."""
    article = (html or "").partition("<article>")[2].partition("</article>")[0]
    blocks = (
        unescape(re.sub("<.*?>", "", block)).split()
        for block in re.split("</?(?:p|h1)>", article)
    )
    return "\n\n".join(" ".join(block) for block in blocks if block)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


class KneserNey:
    """Dictionary-based n-gram model with interpolated modified Kneser-Ney smoothing."""

    START, END = " start", " end"

    def __init__(self, texts, order):
        self.order = order
        self.unigrams = Counter(token for text in texts for token in self.tokens(text))
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.discounts = {
            length: self._discounts(counts) for length, counts in self.counts.items()
        }
        self.totals = Counter()
        self.discounted = Counter()
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.discounted[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def tokens(self, text):
        return [*words(lowered(text)), self.END]

    def grams(self, text):
        return sliding_windows(
            [self.START] * (self.order - 1) + self.tokens(text), self.order
        )

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.unigrams) + 1)
        backoff_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.totals[context]:
            return backoff_prob
        discounted_count = count - self.discounts[len(ngram)][min(count, 3)]
        return (
            discounted_count + self.discounted[context] * backoff_prob
        ) / self.totals[context]

    def score(self, text):
        return sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))

    def unigram_score(self, text):
        denominator = self.unigrams.total() + len(self.unigrams) + 1
        return sum(
            math.log10((self.unigrams[token] + 1) / denominator)
            for token in self.tokens(text)
        )

    @staticmethod
    def _discounts(counts):
        n = Counter(counts.values())
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]
