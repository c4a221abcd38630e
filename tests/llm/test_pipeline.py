import corpus_pipeline as P


def test_stages_follow_each_other(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for name, stage in P.STAGES[:-1]:
        kept = P.stored(stage(spark, docs, sf0001), "test")
        assert kept.schema.simpleString() == docs.schema.simpleString()
        if name in ("quality rules", "near duplicates"):
            assert 0.5 * before < kept.count() < before
            before = kept.count()
        docs = kept
    packed = P.pack_sequences(spark, docs, sf0001)
    assert set(packed.columns) >= {"doc_id", "token_ids", "sequence_id", "offset"}


def test_odd_documents_pass_all_stages(spark, table, odd_texts, sf0001, tmp_path):
    table(odd_texts * 2).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf0001}/labels.parquet").where("false").write.parquet(f"{tmp_path}/labels.parquet")
    assert P.run(spark, str(tmp_path)).count() > 0
    table([]).write.parquet(f"{tmp_path}/empty/documents.parquet")
    spark.read.parquet(f"{tmp_path}/labels.parquet").write.parquet(f"{tmp_path}/empty/labels.parquet")
    assert P.run(spark, f"{tmp_path}/empty").count() == 0
