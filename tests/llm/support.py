"""Small made-up document tables with odd rows, and plain restatements of what the operators compute."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
from xxhash import xxh64_intdigest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, shard string, score string, kept string, contamination string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdé") for _ in range(rng.randint(2, 7))) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Invented texts: nulls, empty, blank and very long ones, ties, repeated rows and ids, null ids."""
    rng = random.Random(7)
    base = [sentence(rng, 60) for _ in range(12)]
    texts = [
        *base,
        None,
        "",
        "   \n\t ",
        base[0],
        base[0].upper(),
        base[1] + " more",
        "x" * 200_000,
        sentence(rng, 40_000),
        "one",
        "two words",
        "É é   　 <|endoftext|> it's  two  spaces \n",
    ]
    rows = [(i, text) for i, text in enumerate(texts)]
    rows += [rows[3], rows[3], (4, "another text under a used id"), (None, base[5]), (None, None)]
    return [(i, text, "a", None, "b", "c") for i, text in rows]


def documents(spark, rows: list[tuple] | None = None):
    """Documents with extra columns named like those the operators return."""
    rows = odd_rows() if rows is None else [(*r, "a", None, "b", "c") for r in rows]
    return spark.createDataFrame(rows, SCHEMA)


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes: list[int], linked) -> dict[int, int]:
    """Each node's smallest connected node, by spreading labels until nothing changes."""
    label, changed = {n: n for n in nodes}, True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def contamination(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").translate(LOWER))
    windows = defaultdict(set)
    for item, passage in items:
        w = words(passage)
        for i in range(max(len(w) - 12, 1) if w else 0):
            windows[tuple(w[i : i + 13])].add(str(item))
    own, hit, found = words(text), set(), set()
    for size in {len(w) for w in windows}:
        for i in range(len(own) - size + 1):
            if items_here := windows.get(tuple(own[i : i + size])):
                hit.update(range(i, i + size))
                found |= items_here
    return len(own), len(hit), sorted(found)


def crc_ids(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()
