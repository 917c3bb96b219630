"""Results of the corpus operators, worked out one document at a time."""

import hashlib
import re
from collections import Counter, defaultdict

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def least_reachable(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def near_classes(texts, size, percent):
    """Per id, its number of shingles and the least id reachable over links."""
    sets, holders = {}, defaultdict(list)
    for i, text in texts.items():
        words = WORDS.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[at : at + size]) for at in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
        for shingle in sets[i]:
            holders[shingle].append(i)
    links = []
    for a, shingles in sets.items():
        common = Counter(b for shingle in shingles for b in holders[shingle] if b > a)
        links += [(a, b) for b, n in common.items() if 100 * n >= percent * (len(shingles) + len(sets[b]) - n)]
    return {i: (len(sets[i]), least) for i, least in least_reachable(sets, links).items()}


def without_repeats(texts, window):
    """Per id, its number of words and those left after removal of windows that a smaller id has."""
    first, words = {}, {i: WORDS.findall(text or "") for i, text in texts.items()}
    for i in sorted(words):
        for at in range(len(words[i]) - window + 1):
            first.setdefault(hash(tuple(words[i][at : at + window])), i)
    out = {}
    for i, found in words.items():
        gone = set()
        for at in range(len(found) - window + 1):
            if first[hash(tuple(found[at : at + window]))] < i:
                gone.update(range(at, at + window))
        out[i] = (len(found), [word for at, word in enumerate(found) if at not in gone])
    return out


def quality(text):
    """Words, characters in words, symbols, repeated lines, words in repeated windows, and lines with a word."""
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = [tuple(words[at : at + 5]) for at in range(len(words) - 4)]
    often = Counter(windows)
    covered = {at + j for at, w in enumerate(windows) if often[w] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), len(lines)


def base_failed(measures):
    return measures[0] < 10 or 100 * measures[4] > 20 * measures[0]


def junk(measures):
    return base_failed(measures) or 100 * measures[2] > 5 * measures[1] or 100 * measures[3] > 40 * measures[5]


def basic_secrets(text):
    """Spans of the basic kinds by start."""
    text, spans = text or "", []
    for match in re.finditer(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        spans += [(match.start(), 0, "assign", match.end())] * (len(match[2]) >= 12)
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]
