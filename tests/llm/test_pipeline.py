"""The whole corpus pipeline on a small folder."""

import corpus_pipeline
from moneytrail.llm.tables import written


def test_stages_keep_clean_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        new = written(stage(spark, docs, odd_dir), "test")
        if name != "packing":
            assert new.columns == docs.columns
        docs = new
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > 0.8 * sizes[0] and sizes[1] > sizes[2] > 0.7 * sizes[1] and sizes[3] > 0.95 * sizes[2]
    per_sequence = docs.groupBy("sequence_id").sum("length").collect()
    assert max(r[1] for r in per_sequence) <= 2048


def test_one_row_of_each_group_of_copies_stays(spark):
    long, other, third = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, long), (1, long), (2, long + " more"), (None, long), (None, other), (None, other), (7, third), (8, long), (8, "a text of its own"), (9, None), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [(1, long), (None, other), (7, third), (8, "a text of its own"), (9, None), (9, None)]))


def test_further_columns_pass_through_and_tables_may_be_empty(spark, odd_dir):
    names = ["shard", "slot", "target", "size", "draw", "draws", "source_size", "toxicity", "_row", "node", "start", "a.b"]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(60)
    docs = docs.selectExpr("*", *[f"concat('{c}', doc_id) as `{c}`" for c in names])
    for table in (docs, docs.limit(0)):
        table = written(table, "test")
        for name, stage in corpus_pipeline.STAGES[:-1]:
            new = written(stage(spark, table, odd_dir), "test")
            assert new.columns == docs.columns, name
            table = new
        rows = table.select("doc_id", *[f"`{c}`" for c in names]).collect()
        assert all(r[c] == (None if r.doc_id is None else f"{c}{r.doc_id}") for r in rows for c in names)
        assert corpus_pipeline.pack(spark, table, odd_dir).count() >= len(rows)
