from pyspark.sql import functions as F

import corpus_pipeline as P
from claimguard.llm.common import written


def test_each_stage_takes_effect_and_keeps_the_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("size", F.lit("x"))
    rows = [docs]
    for name, stage in P.STAGES:
        rows.append(written(stage(spark, rows[-1], odd_dir), name))
    raw, good, single, mixed, packed = rows
    assert good.columns == single.columns == mixed.columns == docs.columns
    assert good.subtract(raw).isEmpty() and single.subtract(good).isEmpty() and mixed.subtract(single).isEmpty()
    assert raw.count() > good.count() > single.count()
    assert single.groupBy("text").count().filter("count > 1").isEmpty()
    assert mixed.groupBy(*mixed.columns).count().filter("count > 3").isEmpty()
    assert packed.filter("piece = 0").count() == mixed.count()


def test_no_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for name, stage in P.STAGES:
        docs = written(stage(spark, docs, odd_dir), name)
        assert docs.isEmpty()
