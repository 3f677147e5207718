"""Tokenizer alignment against whole-text encodings by both libraries."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from metroflow.llm.alignment import align_tokenizers, byte_level_alphabet
from metroflow.llm.tokenizing import tokenizer_file
from tests.llm.support import documents, odd_rows

FIRST, SECOND = "byte_bpe_50k.json", "piece_bpe_32k.model"


def expected(texts: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(tokenizer_file(FIRST)), SentencePieceProcessor(model_file=tokenizer_file(SECOND))
    first.encode_special_tokens = True
    alphabet, documents_links, counts = byte_level_alphabet(), [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            documents_links.append((0, 0, [], ""))
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        both, groups, links, at = sorted({*a_ends} & {*b_ends}), [], [], (0, 0)
        for end in both:
            to = a_ends.index(end, at[0]) + 1, b_ends.index(end, at[1]) + 1
            groups.append(",".join(map(str, a[at[0] : to[0]])) + "|" + ",".join(map(str, b[at[1] : to[1]])))
            links.append((a[to[0] - 1], b[to[1] - 1]))
            at = to
        counts.update(links)
        documents_links.append((len(a), len(b), links, sha256(";".join(groups).encode()).hexdigest()))
    highest: dict[int, int] = defaultdict(int)
    for (_, b), times in counts.items():
        highest[b] = max(highest[b], times)
    return [
        (n_a, n_b, len(links), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), digest)
        for n_a, n_b, links, digest in documents_links
    ]


@pytest.mark.parametrize("links", [8_000_000, 300])
def test_alignment_equals_whole_text_encodings(spark, monkeypatch, links):
    """Odd and random invented texts, in one batch or in many."""
    import metroflow.llm.alignment as alignment

    monkeypatch.setattr(alignment, "BATCH_LINKS", links)
    rng = random.Random(11)
    alphabet = ["the ", "token", "izer", " ", "  ", "\n", "\t", "İ", "é", "　", "한국", "▁", "<|endoftext|>", "<s>", "<0x41>", "'s", ",", "42", " ", "🙂", "\x00"]
    texts = [row[1] for row in odd_rows() if len(row[1] or "") < 50_000]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(1, 30))) for _ in range(400)]
    docs = documents(spark, list(enumerate(texts)))
    got = sorted(map(tuple, align_tokenizers(docs, tokenizer_file(FIRST), tokenizer_file(SECOND)).collect()))
    assert got == [(i, *row) for i, row in enumerate(expected(texts))]


def test_very_long_texts_repeated_rows_and_empty_tables(spark):
    docs = documents(spark)
    paths = tokenizer_file(FIRST), tokenizer_file(SECOND)
    rows = align_tokenizers(docs, *paths).collect()
    assert Counter(row["doc_id"] for row in rows) == Counter(row[0] for row in odd_rows())
    assert align_tokenizers(docs.limit(0), *paths).collect() == []
