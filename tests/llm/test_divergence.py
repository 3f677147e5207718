"""Quality rules against plain restatements, on small invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from metroflow.llm.divergence import COUNTS, jensen_shannon, judge_documents, plain_counts
from tests.llm.support import documents, odd_rows


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


# Invented texts: two languages of made-up words with their own common ones, and junk in the first.
def _corpus() -> list[tuple]:
    rng = random.Random(3)
    common = {"en": "the of and to in".split(), "de": "der die und das von".split()}

    def text(lang: str) -> str:
        pick = lambda: rng.choice(common[lang]) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh", k=rng.randint(3, 8)))
        return " ".join(pick() for _ in range(rng.randint(80, 300))) + "."

    rows = [(i, text("en" if i % 2 else "de"), "en" if i % 2 else "de") for i in range(200)]
    shouted = " ".join("".join(rng.choices("ABCDEFGH", k=6)) + "!!" for _ in range(200))
    wrapped = " ".join(f"{word}$$$" for word in rows[1][1].split())
    return rows + [(900, shouted, "en"), (901, wrapped, "en"), (902, rows[1][1], "de"), (903, "of the " * 60, "en")]


def test_plain_counts_of_odd_and_random_texts():
    rng = random.Random(5)
    texts = [row[1] for row in odd_rows()] + ["".join(rng.choices("ab \n\t#|é한\x0b\x85", k=rng.randint(0, 90))) for _ in range(500)]
    for text in texts:
        assert plain_counts((text or "").encode()) == counted(text), text


def test_jensen_shannon_distance():
    counts = np.array([[1.0, 0.0], [0.0, 2.0], [1.0, 1.0]])
    assert jensen_shannon(counts, np.array([5.0, 0.0])) == pytest.approx([0, 1, np.sqrt(1 - 0.75 * np.log2(3) + 0.5)])


def test_texts_unlike_their_language_go_and_the_others_stay(spark):
    docs = spark.createDataFrame(_corpus(), "doc_id long, text string, lang string")
    judged = {row["doc_id"]: row for row in judge_documents(docs).collect()}
    assert {i for i, row in judged.items() if not row["kept"]} == {900, 901, 902, 903}
    assert {i for i, row in judged.items() if row["base_failed"]} == {903}
    split = {row["doc_id"]: row for row in judge_documents(docs.repartition(7)).collect()}
    assert split == judged


def test_rare_languages_are_judged_as_if_alone(spark):
    # Invented texts: two languages with under a hundredth of all words, one of them with a shouted text.
    rare = [(1000 + i, " ".join(f"sana{i + j}" for j in range(60)), "fi") for i in range(4)]
    rare += [(1010, " ".join(f"HUUTO{j}!" for j in range(60)), "fi"), (1020, " ".join(f"slovo{j}" for j in range(60)), "cs")]
    schema = "doc_id long, text string, lang string"
    judged = {row["doc_id"]: row for row in judge_documents(spark.createDataFrame(_corpus() + rare, schema)).collect()}
    assert {i: judged[i]["kept"] for i in judged if i >= 1000} == {1000: True, 1001: True, 1002: True, 1003: True, 1010: False, 1020: True}
    for lang in ("fi", "cs"):
        alone = judge_documents(spark.createDataFrame([row for row in rare if row[2] == lang], schema)).collect()
        for row in alone:
            assert judged[row["doc_id"]].asDict() == pytest.approx(row.asDict(), rel=1e-12)


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark).selectExpr("*", "if(doc_id % 3 = 0, null, 'xx') as lang", "1 as n_words", "'a' as common")
    rows = judge_documents(docs).collect()
    want = Counter((row[0], *counted(row[1])) for row in odd_rows())
    assert Counter((row["doc_id"], *[row[c] for c in COUNTS]) for row in rows) == want
    assert all(row["kept"] is not None and (row["base_failed"] or row["n_words"] >= 50) for row in rows)
    assert judge_documents(docs.limit(0)).collect() == []
