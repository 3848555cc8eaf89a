"""Made-up documents with near copies, and their groups by brute force over all pairs."""

import random
import re


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(docs, size, similarity):
    """(doc_id, n_shingles, component_id) of every row."""
    sets = [(i, shingles(t, size)) for i, t in docs]
    parent = {i: i for i, _ in docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= similarity * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return sorted((i, len(s), root(i)) for i, s in sets)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(seed, families, size, passages, most_edits=20):
    """Families of near copies with up to one edit in ``most_edits`` words, and texts that
    share passages."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    shared = [[rng.choice(vocabulary) for _ in range(55)] for _ in range(3)]
    texts = []
    for _ in range(families):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 6, 60, 200]))]
        texts += [edited(rng, base, rng.randint(0, len(base) // most_edits)) for _ in range(size)]
    for _ in range(passages):
        texts.append(" ".join([*rng.choice(shared), *(rng.choice(vocabulary) for _ in range(rng.randint(0, 60)))]))
    texts += [None, "", " \n\t", "one", "ONE ", "one two", "a b c d e", "A\tb c\n\nd e", texts[0], texts[0]]
    rng.shuffle(texts)
    return list(enumerate(texts))
