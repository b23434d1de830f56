"""Which rows the stages keep when ids are missing or repeat, on texts made up for the test."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"
LONG = " ".join(f"word{i}" for i in range(60))
OTHER = " ".join(f"other{i}" for i in range(60))
THIRD = " ".join(f"third{i}" for i in range(60))


def test_one_row_of_each_group_stays(spark):
    rows = [
        (1, LONG, "a"), (1, LONG, "a"), (1, LONG, "b"), (2, LONG + " end", "a"), (None, LONG, "a"),  # one group
        (2, OTHER, "a"),  # shares its id with a copy
        (None, THIRD, "a"), (None, THIRD, "a"), (None, THIRD + " end", "a"),  # a group without ids
        (3, "", "a"), (3, "", "a"), (None, None, "a"), (None, None, "a"),
    ]
    found = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), "").collect()
    texts = Counter((r.doc_id, r.text) for r in found if r.text and not r.text.startswith("third"))
    assert texts == {(1, LONG): 1, (2, OTHER): 1}
    assert len([r for r in found if r.text and r.text.startswith("third")]) == 1
    assert Counter((r.doc_id, r.text) for r in found if not r.text) == {(3, ""): 2, (None, None): 2}


def test_only_contaminated_rows_go(spark, scratch):
    spark.createDataFrame([(1, LONG)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(1, "so " + LONG, "a"), (1, OTHER, "a"), (None, LONG, "a"), (None, OTHER, "a"), (2, None, "a"), (None, None, "a")]
    found = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, SCHEMA), scratch).collect()
    assert Counter(map(tuple, found)) == Counter([rows[1], *rows[3:]])


def test_documents_that_stand_alone_are_not_shuffled(spark):
    words = [F.concat(F.lit(f"w{i}x"), F.col("doc_id")) for i in range(20)]
    docs = spark.range(0, 40, 1, 4).select(F.col("id").alias("doc_id"), F.spark_partition_id().alias("part"))
    docs = docs.withColumn("text", F.concat_ws(" ", *words))
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert Counter(r[0] == r[1] for r in found.select("part", F.spark_partition_id()).collect()) == {True: 40}
