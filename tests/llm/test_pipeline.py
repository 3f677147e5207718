"""The corpus pipeline keeps clean documents and removes what each stage is for."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm import support


def test_pipeline_runs_on_stored_tables(spark, data_root):
    folder = str(data_root / "sf0.001")
    packed = corpus_pipeline.run(spark, folder)
    ids = [r[0] for r in packed.select("doc_id").distinct().collect()]
    assert len(ids) > 100


def test_stages_take_odd_and_empty_tables(spark, data_root):
    folder = str(data_root / "sf0.001")
    for docs in (support.documents(spark), support.documents(spark, [])):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, folder).columns == docs.columns
            stage(spark, docs, folder).count()
        corpus_pipeline.STAGES[-1][1](spark, docs, folder).count()


def test_near_copies_with_null_and_reused_ids(spark):
    """Invented texts: each keeps one row, whatever ids its copies share with other texts."""
    rng = random.Random(2)
    a, b, c, d = (support.sentence(rng, 80) for _ in range(4))
    rows = [(1, a), (None, a + " "), (None, b), (2, c), (3, c + " "), (3, d), (3, d), (None, b)]
    kept = corpus_pipeline.drop_near_copies(spark, support.documents(spark, rows), "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(1, a), (0, b), (2, c), (3, d)])


def test_every_kind_of_unwanted_text_goes_and_clean_texts_stay(spark, tmp_dir):
    """Invented corpus: bad texts have marks after every word; copies, near copies and benchmark texts are planted."""
    rng = random.Random(11)
    clean = {i: support.sentence(rng, rng.randint(60, 300)) for i in range(400)}
    bad = {i: support.sentence(rng, rng.randint(60, 200)).replace(" ", "%%% ") for i in range(1000, 1150)}
    copies = {2000 + i: clean[i] for i in range(20)}
    near = {}
    for i in range(30, 90):  # one word changed; only those whose fingerprint stays in reach count
        words = clean[i].split()
        changed = " ".join("changed" if n == len(words) // 2 else word for n, word in enumerate(words))
        if (support.simhash(changed) ^ support.simhash(clean[i])).bit_count() <= 3:
            near[3000 + i] = changed
    items = [support.sentence(rng, 60) for _ in range(5)]
    tests = {4000 + i: f"{support.sentence(rng, 20)} {item} {support.sentence(rng, 20)}" for i, item in enumerate(items)}
    texts = clean | bad | copies | near | tests
    rows = [(i, text, "en", "web", len(text)) for i, text in texts.items()]
    for name, table in {
        "documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, int(i not in bad), 0) for i in clean | bad], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(list(enumerate(items)), "item_id long, text string"),
    }.items():
        table.write.parquet(f"{tmp_dir}/{name}.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, tmp_dir).select("doc_id").distinct().collect()}
    assert len(near) > 5 and left == set(clean)
