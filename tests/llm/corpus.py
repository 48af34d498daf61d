"""Synthetic text generators and reference implementations for testing the corpus operators."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

_SYLLABLES = "ba de fi go hu ka lé mö nu pa qui ro su ta vi wo xe yo zu 漢".split()
_WORDS = [
    "".join(reversed(parts))
    for parts in product(("", "n", "ng", "stration"), *[_SYLLABLES] * 3)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(_WORDS) + 1)))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00",
    "a\u00a0b\u2003c\x1cd\x85e",
    "🙂" * 40,
    "x" * 5000,
    "so " * 400,
]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate text with Zipf-distributed words, mostly separated by single spaces."""
    separators = rng.choices([" ", "\n", "\t", "  "], [40, 2, 1, 1], k=n_words)
    words = rng.choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).rstrip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` after ``n_edits`` random word replacements."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_corpus_with_duplicates(seed: int) -> list[tuple[int, str | None]]:
    """Generate original texts, exact and near-duplicates, shared passages and edge cases with random signed ids."""
    rng = random.Random(seed)
    originals = [prose(rng, rng.randint(1, 200)) for _ in range(40)]
    passages = [prose(rng, n_words) for n_words in (6, 9, 12, 34, 35, 36, 80)]
    texts = [
        *originals,
        *rng.choices(originals, k=10),
        *(
            replace_random_words(rng, rng.choice(originals[:8]), rng.randint(1, 5))
            for _ in range(30)
        ),
        *(
            f"{prose(rng, 20)} {rng.choice(passages)} {prose(rng, 20)}"
            for _ in range(30)
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    return list(
        zip(
            rng.sample(range(-50, 10**12), len(texts) - 2) + [-(2**63), 2**63 - 1],
            texts,
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return (id, degree, root, is_root) per node, where root is the lowest id in its connected component."""
    neighbours = {node: set() for node in ids}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    root = {}
    for start in sorted(ids):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in root:
                root[node] = start
                frontier.extend(neighbours[node])
    return [
        (node, len(neighbours[node]), root[node], root[node] == node)
        for node in sorted(ids)
    ]
