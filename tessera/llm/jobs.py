"""Jobs over the corpus tables: each takes (spark, table_dir).

``documents`` has doc_id, text, lang and source, ``labels`` doc_id and toxic,
``embeddings`` vec_id, embedding and label, ``conversations`` conv_id, turn,
role and text, ``pages`` page_id, url and html. The environment variable
TOKENIZER_DIR names the folder of the tokenizer files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import language, toxicity
from tessera.llm.alignment import align_tokenizers
from tessera.llm.collocations import collocations
from tessera.llm.conversations import render_conversations
from tessera.llm.host_quality import judge_by_host
from tessera.llm.html_text import html_text
from tessera.llm.mixing import mix_sources, word_count
from tessera.llm.packing import pack_documents
from tessera.llm.sharding import text_bytes, write_shards
from tessera.llm.simhash import near_duplicates, simhash
from tessera.llm.token_files import token_file_index, write_token_files
from tessera.llm.vectors import near_duplicate_vectors
from tessera.session import new_run_dir
from tessera.sources.tables import read_table

SOURCE_WEIGHTS = [3, 1, 2]
PACKING_END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int) -> Column:
    """A fixed draw per document: crc32 of its doc_id's digits modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def documents_to_token_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes the corpus as files of token ids and lists what they hold."""
    path = new_run_dir(spark, "token_files")
    write_token_files(read_table(spark, table_dir, "documents"), path,
                      tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_file_index(spark, path)


def embeddings_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups vectors of one label with a cosine of at least 0.98."""
    return near_duplicate_vectors(read_table(spark, table_dir, "embeddings"),
                                  new_run_dir(spark, "near_duplicate_vectors"), cosine=0.98)


def documents_mixed(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    docs = read_table(spark, table_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("words"))
    mixed = mix_sources(docs, F.col("words"), new_run_dir(spark, "mixed"), SOURCE_WEIGHTS)
    return mixed.select("document.doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))


def conversations_rendered(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training texts of the conversations that no longer one continues."""
    return render_conversations(read_table(spark, table_dir, "conversations"),
                                new_run_dir(spark, "conversations"))


def documents_language(spark: SparkSession, table_dir: str) -> DataFrame:
    """Predicts every document's language; a third of the documents is held out."""
    docs = read_table(spark, table_dir, "documents").withColumn(
        "held_out", F.coalesce(id_remainder(3) == 1, F.lit(False)))
    model = language.fit_language_model(docs.where("not held_out"))
    found = language.identify_language("text", model, spark)
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def documents_host_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quality verdicts on documents from their own text and their source's record."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "source", "text")
    return judge_by_host(docs, new_run_dir(spark, "host_quality")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "failure_rate")


def pages_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """The visible text of every page."""
    return read_table(spark, table_dir, "pages").select(
        "page_id", "url", html_text("html").alias("text"))


def documents_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scores every document for toxicity; a fifth of the labels is held out."""
    docs = read_table(spark, table_dir, "documents").select(
        "doc_id", "text", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"))
    model = toxicity.fit_toxicity_model(docs.where("not held_out"),
                                        read_table(spark, table_dir, "labels"))
    return docs.select("doc_id", "held_out", toxicity.toxicity("text", model, spark).alias("found")
                       ).select("doc_id", "held_out", "found.score",
                                (F.col("found.score") >= toxicity.TOXIC).cast("int")
                                .alias("predicted"), "found.sentences")


def documents_simhash_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Groups documents whose fingerprints differ in four bits or fewer."""
    docs = read_table(spark, table_dir, "documents").select(
        "doc_id", simhash("text").alias("fingerprint"))
    grouped = near_duplicates(docs, F.col("fingerprint"), new_run_dir(spark, "simhash"))
    return grouped.select("document.doc_id",
                          F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                          "component_id", "kept")


def documents_packed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Packs the corpus into training sequences and lists their pieces."""
    packed = pack_documents(read_table(spark, table_dir, "documents"),
                            new_run_dir(spark, "packed"), tokenizer_file("word_bpe_49k.json"),
                            PACKING_END_ID)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "source")


def documents_sharded(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes the corpus as 24 shards of nearly equal size and lists what they hold."""
    sharded = write_shards(read_table(spark, table_dir, "documents"), text_bytes("text") + 8,
                           new_run_dir(spark, "shards"), shards=24)
    text = F.coalesce("document.text", F.lit("")).cast("binary")
    return sharded.select("document.doc_id", "size", F.crc32(text).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def documents_token_alignment(spark: SparkSession, table_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer line up on every document."""
    aligned = align_tokenizers(read_table(spark, table_dir, "documents"),
                               new_run_dir(spark, "token_alignment"),
                               tokenizer_file("byte_bpe_50k.json"),
                               tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("token_groups") == "", "").otherwise(F.sha2("token_groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"))


def documents_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to five words in each language."""
    return collocations(read_table(spark, table_dir, "documents"), new_run_dir(spark, "collocations"))
