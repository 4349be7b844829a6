"""From raw documents to packed training sequences.

Each stage takes (spark, docs, table_dir) and returns a DataFrame. All but the
last return the columns of ``documents``. ``run`` writes each stage's result and
reads it back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, toxicity
from tessera.llm.jobs import PACKING_END_ID, SOURCE_WEIGHTS, id_remainder, tokenizer_file
from tessera.llm.mixing import mix_sources, word_count
from tessera.llm.packing import pack_documents
from tessera.llm.simhash import near_duplicates, simhash
from tessera.operators.common import materialize
from tessera.session import new_run_dir
from tessera.sources.tables import read_table

LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops documents without a letter and those of no clear language."""
    model = language.fit_language_model(docs.where(id_remainder(3) != 1))
    found = language.identify_language("text", model, spark)
    return (docs.select(F.struct("*").alias("document"), found.alias("found"))
            .where((F.col("found.lang") != language.UNKNOWN)
                   & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)).select("document.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drops documents that the toxicity model, learned from ``labels``, rejects."""
    model = toxicity.fit_toxicity_model(docs.where(id_remainder(5) != 0),
                                        read_table(spark, table_dir, "labels"))
    return (docs.select(F.struct("*").alias("document"),
                        toxicity.toxicity("text", model, spark).alias("found"))
            .where(F.col("found.score") < toxicity.TOXIC).select("document.*"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates(docs, simhash("text"), new_run_dir(spark, "simhash")
                           ).where("kept").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that the sources meet their targets."""
    mixed = mix_sources(docs, word_count("text"), new_run_dir(spark, "mixed"), SOURCE_WEIGHTS)
    return (mixed.where("copies > 0")
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("document.*"))


def pack(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Packs the documents into training sequences of 4096 tokens."""
    return pack_documents(docs, new_run_dir(spark, "packed"),
                          tokenizer_file("word_bpe_49k.json"), PACKING_END_ID)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the packed pieces."""
    path = new_run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, table_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, table_dir), f"{path}/stage-{number}")
    return docs
