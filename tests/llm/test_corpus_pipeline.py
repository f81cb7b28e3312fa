"""The corpus pipeline, stage by stage and as a whole, on small made-up documents."""

import random

import pytest

import corpus_pipeline

GOOD, COPIES, NEAR = 200, 30, 10


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Good documents 0 to 199, poor ones from 1000, and from 2000 copies of document 0, then near copies of document 1."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioklmnst") for _ in range(rng.randrange(2, 8))) for _ in range(500)]
    texts = {i: " ".join(rng.choices(words, k=rng.randrange(40, 120))) for i in range(GOOD)}
    texts[1] = " ".join(rng.choices(words, k=4000))
    texts |= {1000 + i: " ".join(f"{w}$$#" for w in rng.choices(words, k=60)) for i in range(100)}
    texts |= {2000 + i: texts[0].replace(" ", "\n" if i % 2 else "  ", 1) for i in range(COPIES)}
    texts |= {3000 + i: f"{texts[1]} {words[i]}" for i in range(NEAR)}
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t)) for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 1000 or i >= 2000), 0) for i in texts]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_filtering_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good_quality(spark, docs, folder)
    assert _ids(good) == [i for i in _ids(docs) if not 1000 <= i < 2000]
    once = corpus_pipeline.drop_exact_copies(spark, docs, folder)
    left = _ids(once)
    assert len(left) == docs.count() - COPIES and sum(i == 0 or 2000 <= i < 3000 for i in left) == 1
    apart = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert set(_ids(apart)) >= set(range(GOOD)) and sum(i >= 3000 for i in _ids(apart)) < NEAR
    assert good.columns == once.columns == apart.columns == docs.columns
    none = docs.limit(0)
    assert all(stage(spark, none, folder).count() == 0 for _, stage in corpus_pipeline.STAGES[1:])


def test_whole_pipeline(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    found = {r.doc_id for r in packed}
    assert not any(1000 <= i < 2000 for i in found) and sum(i == 0 or 2000 <= i < 3000 for i in found) <= 1
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert filled and max(filled.values()) <= 2048
