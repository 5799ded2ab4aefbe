"""Jobs over a folder of corpus tables: ``(spark, folder) -> DataFrame``.

Each job runs one operator with its production settings over a whole table and returns one
row per input row (or per piece, or per search result).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import boilerplate, byte_bpe, metric_tree, mixing, packing, quality, repeats, rules, simhash, token_store, warc
from tierline.llm.common import SPACES


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    """The vocabulary file for token counts, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their sequence of at most 4096 tokens and place there."""
    return packing.pack(packing.token_pieces(_table(spark, folder, "documents"), vocabulary()))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words in passages of 35 words or more that also occur elsewhere."""
    kept = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives and read the archives back, a row per record."""
    archives = warc.write_archives(_table(spark, folder, "pages"))
    return warc.read_archives(archives, payloads=False).drop("payload", "url")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to compressed shards and read them back."""
    return token_store.read_shards(token_store.write_shards(_table(spark, folder, "documents"), vocabulary()))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with ranked byte merges, decode it again, and digest both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(encoded.drop("text"), ranks).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document and say which rules, if any, rule it out."""
    return rules.apply_rules(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, without menus, adverts, footers and the host's boilerplate."""
    return boilerplate.extract_text(_table(spark, folder, "pages"))


#: Documents scoring less are rejected.
LEAST_QUALITY = 0.3


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.RuleEnsemble:
    """Learned from four fifths of the labels; the rest stays unseen, to measure the model."""
    return quality.learn_quality(documents, labels.where(~_held_out()))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, from 0 to 1, and whether it passes."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, quality_model(documents, _table(spark, folder, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


#: Languages and their shares of all tokens in the mix.
LANGUAGE_WEIGHTS = {"en": 0.55, "fr": 0.16, "de": 0.15, "es": 0.14}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use each document, so that languages have their target shares of all tokens."""
    documents = _table(spark, folder, "documents")
    model = mixing.fit_rates(documents, documents, LANGUAGE_WEIGHTS, domain="lang")
    return mixing.with_rates(documents.select("doc_id", "text"), model).drop("text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    return metric_tree.top_k(_table(spark, folder, "embeddings"))
