"""The corpus pipeline keeps every column, does what its stages say, and goes on after a stop."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus import prose

EXTRA = ["score", "shard", "slot", "of", "check", "doc", "id", "a.b"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: 200 clean ones, toxic ones, copies, a benchmark passage and odd rows."""
    rnd = random.Random(8)
    rows = [prose(rnd, rnd.randint(30, 90)) for _ in range(200)]
    rows += [f"{prose(rnd, 20)} you moron {prose(rnd, 10)}" for _ in range(100)]
    passage = prose(rnd, 30)
    rows += [rows[0], rows[0], f"{prose(rnd, 20)} {passage} {prose(rnd, 20)}", None, ""]
    docs = spark.createDataFrame([(i, t, "en", ["a", "b"][i % 2], len(t or "")) for i, t in enumerate(rows)] + [(None, rows[1], None, None, 1)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.select("*", *(F.lit(42).alias(c) for c in EXTRA), F.create_map(F.lit("k"), F.lit(1)).alias("tags"))
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.unionByName(docs.where("doc_id = 5")).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(200 <= i < 300)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_keep_columns_and_do_their_work(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")

    def ids(frame):
        assert frame.select("tags", *(f"`{c}`" for c in EXTRA)).where("score <> 42 or tags['k'] <> 1").isEmpty()
        return sorted(r.doc_id for r in frame.where("doc_id is not null").select("doc_id").collect())

    every = ids(docs)
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns and ids(clean) == [i for i in every if not 200 <= i < 300]
    unique = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert unique.columns == docs.columns
    assert ids(unique) == sorted(set(every) - {300, 301, 304})  # copies of 0, and the second text without words
    assert unique.where("doc_id is null").isEmpty()
    kept = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == [i for i in every if i != 302]
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(every)
    dealt = corpus_pipeline.shuffle_shards(spark, docs, folder)
    assert dealt.columns == [c for c in docs.columns if c not in ("shard", "slot")] + ["shard", "slot"]
    assert dealt.count() == docs.count() and dealt.where("score <> 42 or shard not between 0 and 23").isEmpty()


def test_a_stopped_run_goes_on_after_its_last_stage(spark, folder, tmp_path, monkeypatch):
    ran = []

    def stage(name, fails=False):
        def apply(spark, docs, data_dir):
            ran.append(name)
            return docs.where(F.raise_error(F.lit("stopped")).isNull()) if fails else docs.where("doc_id > 3")
        return name, apply

    with monkeypatch.context() as patched:
        patched.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two", fails=True)])
        with pytest.raises(Exception, match="stopped"):
            corpus_pipeline.run(spark, folder, str(tmp_path))
        patched.setattr(corpus_pipeline, "STAGES", [stage("one"), stage("two")])
        found = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert ran == ["one", "two", "two"] and found.where("doc_id <= 3").isEmpty() and found.count() > 0


def test_whole_run(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    rows = found.select("doc_id", "shard", "slot").collect()
    assert rows and {r.doc_id for r in rows}.isdisjoint({*range(200, 303)})
    assert len({(r.shard, r.slot) for r in rows}) == len(rows)
