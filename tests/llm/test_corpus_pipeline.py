"""The whole corpus pipeline on documents with nulls, empty texts, repeated rows and no rows at all."""

import corpus_pipeline


def tables(spark, folder, texts):
    """Made-up documents, some repeated, and labels that call every text with the invented insult toxic."""
    rows = [(i, t, "en", f"s{i % 2}", 5) for i, t in texts]
    (spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
     .write.parquet(f"{folder}/documents.parquet"))
    (spark.createDataFrame([(i, int("grumpfish" in (t or ""))) for i, t in texts], "doc_id long, toxic int")
     .write.parquet(f"{folder}/labels.parquet"))
    return str(folder)


def test_odd_documents(spark, tmp_path):
    plain = [(i, " ".join(f"w{i}x{k}" for k in range(40))) for i in range(60)]
    toxic = [(i, f"{i} you grumpfish and grumpfish again") for i in range(100, 140)]
    copies = [(200, plain[0][1] + "\n"), (201, plain[1][1] + " more"), plain[2]]
    root = tables(spark, tmp_path, plain + toxic + copies + [(300, None), (301, ""), (302, "long " * 50_000)])
    rows = corpus_pipeline.run(spark, root).collect()
    left = {r.doc_id for r in rows}
    assert not left & {i for i, _ in toxic}
    assert len(left & {0, 200}) <= 1 and len(left & {1, 201}) <= 1
    assert left <= {i for i, _ in plain} | {200, 201, 300, 301, 302}
    assert len(left) > 30 and all(len(r.pieces) > 0 for r in rows if r.text)


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [])).collect() == []
