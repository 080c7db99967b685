"""The corpus operators applied to a folder of tables.

Each function takes a session and a folder with the Parquet tables ``documents`` (doc_id, text, lang,
source, n_chars), ``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text), and
returns the result over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (
    best_fit, byte_bpe, code_search, collocations, exact_search, html_text, language, packing, passages, ranked_search,
    scoring, simhash, token_counts,
)
from reviewlake.session import shared_dir
from reviewlake.sources import read_table


def tokenizer(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def remainder_of(key: str, modulus: int) -> F.Column:
    """The CRC-32 of the key's decimal text modulo ``modulus``: a fixed split into folds."""
    return F.crc32(F.col(key).cast("string")) % modulus


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = remainder_of("doc_id", 4) == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    return (language.identify_languages(docs.select("doc_id", "text"), profiles)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id of its near-duplicate group."""
    shared_dir(spark)
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too, exactly or nearly."""
    shared_dir(spark)
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens, with a checksum of each piece."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def byte_bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of what they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    coded = byte_bpe.encode_and_decode(docs, tokenizer("byte_bpe_multi_50k.tiktoken"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    vocabulary = token_counts.read_vocabulary(tokenizer("piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, vocabulary).select("doc_id", "n_words", "n_tokens")


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector the ten others with the highest integer inner product."""
    return exact_search.nearest_by_product(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector about the twenty nearest others, by inner product."""
    return code_search.nearest_by_codes(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = html_text.extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a language model learned from nine tenths of them."""
    shared_dir(spark)
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scoring.score_documents(docs.withColumn("held_out", remainder_of("doc_id", 10) == 0), "held_out")


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 phrases whose words attract each other most."""
    shared_dir(spark)
    return collocations.collocations(read_table(spark, folder, "documents"))


def whole_document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed whole into few sequences of at most 2048 tokens, with a checksum of each piece."""
    pieces = best_fit.pack_whole_documents(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """For every benchmark item the ten documents that match its words best."""
    shared_dir(spark)
    return ranked_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
