"""The operations applied to a folder of tables: documents, embeddings, pages, benchmark and labels."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.benchmarks import contaminated_words
from pricebars.llm.bpe import encode_texts, load_tokenizer
from pricebars.llm.hard_negatives import hard_negatives
from pricebars.llm.main_text import extract_main_text
from pricebars.llm.manifest import folded_root, merkle_manifest, proof_digest, row_digest
from pricebars.llm.near_text import near_text_groups
from pricebars.llm.near_vectors import near_vector_groups
from pricebars.llm.private_data import BASE, PATTERNS, private_spans
from pricebars.llm.quality import text_quality
from pricebars.llm.shards import mixed_shards
from pricebars.llm.toxicity import fit_toxicity, toxicity_scores
from pricebars.llm.url_rules import judge_urls

#: Labels of these documents are never learnt from, so scores on them are honest.
HELD_OUT = "crc32(cast(doc_id as string)) % 3 = 1"
TOXIC_FROM = 0.7
#: (host, path, verdict)
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of BPE tokens, with digests of the ids and of the text they decode to."""
    docs = encode_texts(table(spark, tables_dir, "documents"), load_tokenizer(), decoded="decoded", keep=["doc_id"])
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"), _sha256(F.col("decoded")).alias("decoded_sha256"))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links to near-equal vectors of its label, and the group they make."""
    return near_vector_groups(table(spark, tables_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document come from benchmark items, with a digest of the items' ids."""
    found = contaminated_words(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.col("n_hit").cast("long").alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        _sha256(F.array_join("item_ids", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labels that aren't held out."""
    docs = table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, table(spark, tables_dir, "labels"), ~F.expr(HELD_OUT))
    return toxicity_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 8 equally long shards that all have the whole's mixture of sources."""
    return mixed_shards(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near-equal documents: 75 % of 5-word shingles in common."""
    return near_text_groups(table(spark, tables_dir, "documents"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text."""
    pages = extract_main_text(table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule of the url list fits every page, and whether the page is allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(table(spark, tables_dir, "pages"), rules)


def private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document: counts, a digest of the spans certain by form, and all spans."""
    found = private_spans(table(spark, tables_dir, "documents"), keep=["doc_id"])
    of_kind = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == F.lit(kind))
    ordered = F.flatten(F.array(*(of_kind("spans", kind) for kind in PATTERNS)))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter(ordered, lambda s: s["certain"])
    return found.select(
        "doc_id", *(F.size(of_kind(base, kind)).cast("long").alias(f"n_{kind}") for kind in BASE),
        _sha256(named(base)).alias("base_sha256"), named(ordered).alias("spans"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document, and whether it is kept: long enough, not repetitive, and probably good by the rules' votes."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return text_quality(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("probability") > 0.5)).alias("kept"), "probability")


def document_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's proof in the manifest, tried on texts of which a fifth were lower-cased since."""
    values = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = row_digest(*values, F.translate("text", ascii_uppercase, ascii_lowercase))
    presented = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, changed)
    proofs = merkle_manifest(table(spark, tables_dir, "documents"), carry={"presented": presented})
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"),
        folded_root(F.coalesce("presented", "leaf"), F.col("path")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh one counts under the next label, as a mislabelled one would."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    found = hard_negatives(table(spark, tables_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
