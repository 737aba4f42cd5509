"""The corpus pipeline on small tables: every stage acts on what the one before kept."""

import corpus_pipeline


def test_stages_reject_copies_and_benchmark_texts(spark, tmp_path):
    # Made-up texts: numbers written as words keep them all different.
    text = lambda start: " ".join(f"word{n}x" for n in range(start, start + 60))
    rows = [
        (1, text(0), "en", "a", 1),
        (2, text(0).upper(), None, "a", 1),
        (3, text(0) + " more", "en", None, 1),
        (4, text(100), "en", "b", None),
        (5, text(200), "en", "b", 1),
        (6, "12 34", None, "b", 1),
        (7, None, None, None, None),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, text(100))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # 2 stays of the exact copies, and then, having the smallest id, of the near copies.
    assert sorted(r.doc_id for r in found) == [2, 5]
    assert all(r.n_tokens == len(r.ids) > 0 for r in found)
