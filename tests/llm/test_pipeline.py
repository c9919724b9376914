"""The corpus pipeline on small made-up tables with odd rows, and on empty ones."""

import random

import corpus_pipeline

# The last three clash with names used inside the stages.
DOCS = "doc_id long, text string, n_chars long, kept_text string, secret_spans int, carried string"


def save(spark, root, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")


def test_each_stage_takes_effect_and_keeps_the_columns(spark, tmp_path):
    rng, words = random.Random(9), [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    texts = ["Shared banner\n" * (i < 12) + " ".join(rng.choices(words, k=80)) for i in range(40)]
    texts[22] += " password=hunter2hunter2"  # a made-up credential
    texts += [texts[20] + " end", "new " + texts[21], None, ""]
    texts += ["#### $$$$ " * 30 + str(i) for i in range(10)]
    docs = [(i, t, None if t is None else len(t), "k", 7, None) for i, t in enumerate(texts)]
    save(spark, tmp_path, docs + docs[5:6] + [(None, texts[30] + " x", 1, None, None, None)], [(i, int(i < 44)) for i in range(54)])
    held, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    columns = held.columns
    for name, stage in corpus_pipeline.STAGES:
        held = corpus_pipeline.written(stage(spark, held, str(tmp_path)), "stage")
        seen[name] = held.collect()
        assert name == "packing" or held.columns == columns
    assert not {r.doc_id for r in seen["quality"]} & set(range(44, 54))
    assert set(range(40)) <= {r.doc_id for r in seen["quality"]}
    assert not any("banner" in (r.text or "") for r in seen["shared lines"])
    assert {20, 21} <= {r.doc_id for r in seen["near copies"]} and not {40, 41} & {r.doc_id for r in seen["near copies"]}
    assert all((r.kept_text, r.secret_spans) == ("k", 7) for r in seen["secrets"] if r.doc_id is not None)
    assert [r.text.endswith(" [secret]") for r in seen["secrets"] if r.doc_id == 22] == [True]
    assert all(r.n_chars == len(r.text) for r in seen["secrets"] if r.text is not None)
    assert {r.doc_id for r in seen["packing"]} == {r.doc_id for r in seen["secrets"]}


def test_empty_tables(spark, tmp_path):
    save(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
