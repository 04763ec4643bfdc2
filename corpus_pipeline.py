"""From raw documents to training shards, one operator of the corpus package after another.

Every stage takes all documents that the one before it kept, and its result is written as
Parquet and read again, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinpulse.llm.decontamination import find_passages
from coinpulse.llm.mixing import interleave, tempered_weights
from coinpulse.llm.near_duplicates import near_duplicates
from coinpulse.llm.quality import learn_quality, quality_score
from coinpulse.llm.sharding import shard_documents
from coinpulse.llm.storage import corpus_table, free_name
from coinpulse.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, taught by the labelled ones, does not reject."""
    model = learn_quality(docs, corpus_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(spark, model)("text") >= 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; of repeated rows, one too."""
    name, digest = free_name(docs, "name"), free_name(docs, "digest")
    named = F.coalesce(F.concat(F.lit("="), F.col("doc_id").cast("string")), F.lit("")).alias(name)
    dropped = near_duplicates(docs).filter("not chosen").select(named, F.col("text_hash").alias(digest)).distinct()
    # Both steps use the same keys, so the texts are shuffled once.
    return (docs.select("*", named, F.xxhash64("text").alias(digest)).join(dropped, [name, digest], "left_anti")
            .dropDuplicates([name, digest]).select(*(F.col(f"`{c}`") for c in docs.columns)))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark; others with the same id, or none, stay."""
    hit = (find_passages(docs, corpus_table(spark, sf_dir, "benchmark")).filter("size(hit_words) > 0")
           .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["_id"]) & (F.xxhash64(docs["text"]) == hit["_hash"]), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents in the order of the mix, which the written files keep."""
    mix = free_name(docs, "mix")
    return interleave(docs, tempered_weights(docs), into=mix).orderBy(F.col(mix)["position"]).drop(mix)


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard of every document.  Shards are cut from the mix in its order, which the
    names of its files and the rows' places in them give, so each has the mix's proportions."""
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long")
    return shard_documents(docs, key=file * F.lit(1 << 40) + F.col("_metadata.row_index"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents; returns the last one's result."""
    folder = new_work_dir(spark, "corpus")
    docs = corpus_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
