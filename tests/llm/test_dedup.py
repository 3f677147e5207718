"""Exact copies, repeated passages and near-duplicates against plain restatements."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from metroflow.llm import common, exact_dedup, line_dedup, simhash
from metroflow.llm.common import word_blocks
from metroflow.llm.components import connected_components
from tests.llm import support


def stored(docs, tmp_dir: str, files: int = 3) -> str:
    path = f"{tmp_dir}/documents.parquet"
    docs.repartition(files).write.parquet(path)
    return path


@pytest.mark.parametrize("weak", [False, True])
def test_exact_copies_on_odd_rows(spark, tmp_dir, weak):
    """Also with a digest of four bits, under which most hits are no copies."""
    path = stored(support.documents(spark), tmp_dir)
    digest = (lambda text: F.substring(F.sha2(text, 256), 1, 1)) if weak else exact_dedup.sha256_digest
    got = exact_dedup.mark_duplicates(spark, path, digest=digest, files_per_batch=1).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in support.odd_rows():
        groups[(text or "").translate(support.LOWER)].append(doc_id)
    want = Counter()
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids)) for i in ids)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_exact_copies_across_runs_and_empty_table(spark, tmp_dir):
    path, state = f"{tmp_dir}/docs", f"{tmp_dir}/state"
    support.documents(spark, [(1, "same"), (2, "other")]).write.parquet(path)
    exact_dedup.mark_duplicates(spark, path, state).collect()
    support.documents(spark, [(3, "SAME")]).write.mode("append").parquet(path)
    got = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.mark_duplicates(spark, path, state).collect()}
    assert got == {1: (3, 2), 2: (2, 1), 3: (3, 2)}
    empty = f"{tmp_dir}/empty"
    support.documents(spark, []).write.parquet(empty)
    assert exact_dedup.mark_duplicates(spark, empty).count() == 0


def without_repeats(docs: list[tuple[int, str]], least: int) -> dict[int, str]:
    """Delete every run of ``least`` words or more that an earlier place has too, trying all runs."""
    words = {i: t.split() for i, t in docs}
    runs = defaultdict(list)
    for i, own in sorted(words.items()):
        for a in range(len(own)):
            for b in range(a + least, len(own) + 1):
                runs[tuple(own[a:b])].append((i, a))
    gone = defaultdict(set)
    for run, places in runs.items():
        first_doc, first_word = min(places)
        for i, a in places:
            if (i, a) != (first_doc, first_word):
                begin = max(a, first_word + len(run)) if i == first_doc else a
                gone[i].update(range(begin, a + len(run)))
    texts = {}
    for i, text in docs:
        spaces, kept = [c for c in text if c in " \n"], [n for n in range(len(words[i])) if n not in gone[i]]
        texts[i] = words[i][kept[0]] if kept else ""
        for before, n in zip(kept, kept[1:]):
            texts[i] += max(spaces[before], spaces[n - 1], key="\n".__eq__) + words[i][n]
    return texts


def test_repeated_passages_against_all_runs(spark):
    rng = np.random.default_rng(5)
    pool = [" ".join(f"w{n}{i}" for i in range(n % 5 + 1)) for n in range(14)]
    shared = [pool[i] for i in rng.integers(0, 14, 20)]
    docs = []
    for i in range(25):
        own = [pool[n] for n in rng.integers(0, 14, rng.integers(1, 12))]
        if i % 3 == 0:
            a, b = sorted(rng.integers(0, 20, 2))
            own[1:1] = shared[a:b]
        docs.append((i, "\n".join(own)))
    got = line_dedup.drop_repeated_passages(support.documents(spark, docs), least=8)
    assert {r.doc_id: r.text for r in got.collect()} == without_repeats(docs, 8)


def test_repeated_passages_inside_lines(spark):
    """A passage set into running text goes with its later copy, and the words around it stay."""
    passage = " ".join(f"p{i}" for i in range(54))
    docs = [(1, f"one line {passage} goes on"), (2, f"title\nother words {passage}\nlast line"), (3, "x " * 120 + "end")]
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_passages(support.documents(spark, docs)).collect()}
    assert got == {1: docs[0][1], 2: "title\nother words\nlast line", 3: "x " * 50 + "end"}


def test_only_documents_with_keys_have_to_move(spark):
    docs = support.documents(spark, [(n, f"text {n}") for n in range(2000)] + [(None, "no id"), (5, "text 5"), (7, None)])
    keyed = docs.where("doc_id is null or doc_id % 100 = 5")
    touched, others = common.split_by_key(docs, keyed.select(F.struct(*common.document_key()).alias("doc")))
    assert touched.unionByName(others).exceptAll(docs).isEmpty() and docs.exceptAll(touched.unionByName(others)).isEmpty()
    assert keyed.exceptAll(touched).isEmpty()
    assert touched.count() < 300


def test_repeated_passages_on_odd_rows(spark):
    docs = support.documents(spark)
    got = line_dedup.drop_repeated_passages(docs)
    assert got.columns == docs.columns and got.count() == docs.count()
    texts = Counter(r.text for r in got.collect())
    first = support.odd_rows()[0][1]
    assert texts[first] == 1  # the later copy went
    assert texts[None] == 2 and texts["one"] == 1
    assert line_dedup.drop_repeated_passages(support.documents(spark, [])).count() == 0


def test_near_duplicates_on_odd_rows(spark):
    rows = support.odd_rows()
    got = simhash.near_duplicates(support.documents(spark)).collect()
    prints = {text: support.simhash(text) for _, text, *_ in rows}
    assert Counter((r.doc_id, r.print % (1 << 64)) for r in got) == Counter((i, prints[t]) for i, t, *_ in rows)
    roots = support.smallest_reachable(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    smallest = defaultdict(list)
    for i, text, *_ in rows:
        if i is not None:
            smallest[roots[prints[text]]].append(i)
    assert all(r.component_id == min(smallest[roots[r.print % (1 << 64)]]) for r in got)
    assert simhash.near_duplicates(support.documents(spark, [])).count() == 0


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    """Fingerprints made up around a few centres, so that some grid cells are large and split into blocks."""
    monkeypatch.setattr(simhash, "BLOCK", 40)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 4, dtype=np.uint64)
    prints = {int(np.uint64(centres[i % 4]) ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 5), False)))) for i in range(600)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), 3)
    found = {r.node: r.root for r in connected_components(links).collect()}
    ordered = np.array(sorted(signed), dtype=np.int64)
    near = np.bitwise_count(ordered.view(np.uint64)[:, None] ^ ordered.view(np.uint64)[None, :]) <= 3
    label = np.arange(len(ordered))
    while True:
        least = np.where(near, label[None, :], len(label)).min(axis=1)
        if (least == label).all():
            break
        label = least
    assert {int(p): found.get(int(p), int(p)) for p in ordered} == {int(p): int(ordered[r]) for p, r in zip(ordered, label)}


@pytest.mark.parametrize("overlap", [0, 1, 4])
def test_word_blocks_repeat_only_the_overlap(overlap):
    words = [b"w%d" % i for i in range(50)]
    seen = {}
    for first, block in word_blocks(b" ".join(words), overlap, size=20):
        assert words[first : first + len(block)] == block
        assert not seen or first == max(seen) + 1 - min(overlap, len(seen))
        seen |= dict.fromkeys(range(first, first + len(block)))
    assert len(seen) == len(words)
