"""The corpus pipeline on invented documents."""

import random
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from newsframe.session import checkpoint_root


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8))) for _ in range(800)]
    rows = [(i, " ".join(rng.choices(vocabulary, k=120)), "en", "s", 1) for i in range(400)]
    rows += [(1000 + i, rows[i][1] + " end", "en", "s", 1) for i in range(20)]
    rows += [(2000 + i, "spam " * 200 + str(i), "en", "s", 1) for i in range(40)]
    rows += [(3000, None, None, None, None), (None, "", "en", "s", 0), rows[0]]
    docs = "doc_id long, text string, lang string, source string, n_chars long"
    clashing = {"score": F.lit("own"), "N_WORDS": F.lit(-1), "a.b": F.lit(2), "kept": F.lit(False)}
    spark.createDataFrame(rows, docs).withColumns(clashing).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 400, 2)] + [(2000 + i, 0, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    folder = Path(checkpoint_root(spark), "newsframe", "llm")
    before = set(folder.glob("*/*"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert [p.parent.name for p in set(folder.glob("*/*")) - before] == ["packing"]
    left = set(pieces.doc_id)
    assert not {d for d in left if d >= 2000}
    assert sum((i in left) + (1000 + i in left) for i in range(20)) >= 19
    assert all(not (i in left and 1000 + i in left) for i in range(20))
    assert len(left & set(range(20, 400))) >= 370


def test_stages_keep_other_columns(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, " ".join(f"word{rng.randrange(300)}" for _ in range(90)), "en", f"own {i}", i, -i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, `a.b` int, Predicted int")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(60)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.collect()} <= set(rows)


def test_empty_tables_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
