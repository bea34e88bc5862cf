"""Texts reach Python in small batches, whatever their length."""

import pyarrow as pa
from pyspark.sql import functions as F

from tracksift.llm import near_duplicates, text


def _bytes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])


def test_large_texts_come_in_small_batches(spark):
    before = spark.conf.get(text.BATCH_BYTES)
    try:
        spark.conf.unset(text.BATCH_BYTES)
        near_duplicates.near_duplicates(spark.createDataFrame([(1, "a b")], "doc_id long, text string")).collect()
        texts = spark.range(4000).coalesce(1).select(F.repeat(F.lit("x"), 5000).alias("text"))
        sizes = [r.n for r in texts.mapInArrow(_bytes, "n long").collect()]
        assert len(sizes) > 3 and max(sizes) < 5 << 20
        spark.conf.set(text.BATCH_BYTES, "9m")
        text.pass_few_texts(spark)
        assert spark.conf.get(text.BATCH_BYTES) == "9m"
    finally:
        spark.conf.set(text.BATCH_BYTES, before)
