"""From raw documents to packed training sequences, in five stages.

Every stage takes the documents that its predecessor kept and returns what stays of them; the last
returns the packed pieces.  ``run`` writes each stage's result as Parquet before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import decontamination, ngram_join, packing, quality_model, suffix_dedup
from barlake.llm.queries import read_table, training_labels
from barlake.llm.tokens import tokenizer_path
from barlake.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model takes for bad."""
    model = quality_model.fit_quality_model(docs, training_labels(spark, folder))
    return quality_model.score_quality(docs, model).where("predicted = 1").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return ngram_join.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that repeat byte for byte; a document of nothing else goes."""
    cut = suffix_dedup.remove_repeated_bytes(docs, as_text=True)
    left = cut.where((F.col("n_removed") == 0) | (F.btrim("kept", F.lit(" \t\r\n")) != ""))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    changed = left.withColumns({"text": text, "n_chars": F.when(F.col("n_removed") > 0, F.length("kept")).otherwise(F.col("n_chars"))})
    return changed.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise and pack what is left."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    result = read_table(spark, sf_dir, "documents")
    folder = new_work_dir(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, result, sf_dir).write.parquet(f"{folder}/{number}")
        result = spark.read.parquet(f"{folder}/{number}")
    return result
