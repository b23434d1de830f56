"""From raw documents to token ids: what a language model is trained on.

Each stage takes (spark, docs, tables_dir), works on all that the one before it kept, and is written
as Parquet before the next begins.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebars.llm.benchmarks import contaminated_words
from pricebars.llm.bpe import encode_texts, load_tokenizer
from pricebars.llm.graph import key_filter, may_hold
from pricebars.llm.near_text import near_text_classes
from pricebars.llm.private_data import private_spans, redacted
from pricebars.llm.toxicity import fit_toxicity, toxicity_scores

TOXIC_FROM = 0.7
#: What tells rows apart: ids can be missing, or stand on several texts.
ROW_KEY = ["id_key", "text_key"]


def with_id_key(rows: DataFrame) -> DataFrame:
    """`rows` with a number for each doc_id, a missing one included."""
    return rows.withColumn("id_key", F.xxhash64(F.col("doc_id").isNull(), F.col("doc_id").cast("long")))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity_scores(docs, model, score="toxicity_score").where(F.col("toxicity_score") < TOXIC_FROM).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near-equal documents, one with the smallest id; texts without words all stay.

    What stays is decided on keys.  Only rows that go, or that repeat, are then shuffled with their texts.
    """
    rows = with_id_key(near_text_classes(docs)).where("class is not null")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY)).alias("first")
    stay = rows.groupBy("class").agg(first).select(*(f"first.{key}" for key in ROW_KEY), F.lit(True).alias("stays"))
    unsettled = (
        rows.groupBy(*ROW_KEY).agg(F.count("*").alias("rows")).join(stay, ROW_KEY, "left")
        .where("stays is null or rows > 1").select(*ROW_KEY, F.coalesce("stays", F.lit(False)).alias("stays")).checkpoint()
    )
    listed = spark.sparkContext.broadcast(key_filter(unsettled.select(F.xxhash64(*ROW_KEY).alias("key")), "key"))

    @F.arrow_udf("boolean")
    def may_be_listed(keys: pa.Array) -> pa.Array:
        return pa.array(may_hold(listed.value, keys.to_numpy()))

    keyed = with_id_key(docs.withColumn("text_key", F.xxhash64("text"))).withColumn("listed", may_be_listed(F.xxhash64(*ROW_KEY)))
    # rows can repeat whole: one of them stays, whichever order they come in
    copies = Window.partitionBy(*ROW_KEY).orderBy(F.xxhash64(*docs.columns))
    judged = (
        keyed.where("listed").join(unsettled, ROW_KEY, "left").where("stays is null or stays")
        .withColumn("number", F.row_number().over(copies)).where("stays is null or number = 1")
    )
    return keyed.where("not listed").select(*docs.columns).unionByName(judged.select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = contaminated_words(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    hit = with_id_key(found.where("n_hit > 0")).select(*ROW_KEY)
    return with_id_key(docs.withColumn("text_key", F.xxhash64("text"))).join(hit, ROW_KEY, "left_anti").select(*docs.columns)


def redact_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the kind of data in place of personal data."""
    text = redacted(F.col("text"), F.col("private_spans"))
    found = private_spans(docs, spans="private_spans").withColumn("text", text)
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids."""
    return encode_texts(docs, load_tokenizer(), keep=["doc_id", "lang", "source"]).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_private_data),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over `documents`; their tables go to a new folder under spark.checkpoint.dir."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
