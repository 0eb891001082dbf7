"""Jobs that apply the corpus operators to whole landing tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm import (boilerplate, byte_pairs, fill_in_middle, hidden_markov, packing, quality, sharding, simhash,
                           token_files, toxicity, vector_graph, whitening)
from lakeforge.session import new_work_path, read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(id_col: str, folds: int) -> Column:
    """A fixed fold of a document by its id, 0 to ``folds - 1``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def toxicity_lexicon(spark: SparkSession, sf_dir: str) -> toxicity.Lexicon:
    """The lexicon learned from the labels outside fold 0 of five."""
    docs = read_table(spark, sf_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = (read_table(spark, sf_dir, "labels").where(_fold("doc_id", 5) != 0)
              .select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")))
    return toxicity.learn_lexicon(docs, labels)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a lexicon that never saw fold 0."""
    scored = toxicity.score_toxicity(read_table(spark, sf_dir, "documents"), toxicity_lexicon(spark, sf_dir))
    return scored.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "density")


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_graph.link_vectors(read_table(spark, sf_dir, "embeddings"))


def document_simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that their source repeats."""
    return boilerplate.drop_boilerplate(read_table(spark, sf_dir, "documents"))


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under models that never saw fold 2
    of seven."""
    held_out = _fold("doc_id", 7) == 2
    scored = hidden_markov.score_texts(read_table(spark, sf_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place and checksum of every document piece in sequences of 1024."""
    packed = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("long").alias("offset"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    folder = new_work_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_byte_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Checksums of every document's byte-pair ids and of their decoding."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = byte_pairs.decode_ids(byte_pairs.encode_texts(read_table(spark, sf_dir, "documents"), ranks), ranks)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts, distances and verdict of every document."""
    judged = quality.judge_quality(read_table(spark, sf_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "char_distance", "word_distance")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    dealt = sharding.balance_shards(read_table(spark, sf_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    whitened = whitening.whiten(read_table(spark, sf_dir, "embeddings"), components=4)
    return whitened.select("vec_id", "component", "n", F.expr("try_cast(deviation as long)").alias("deviation"),
                           "whitened", "explained", "identity_error")


def fill_in_middle_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cuts and checksums of every document's fill-in-middle text, and of the
    text restored from it."""
    changed = fill_in_middle.fill_in_middle(read_table(spark, sf_dir, "documents"))
    restored = fill_in_middle.restore(F.col("output"), F.col("form"))
    return changed.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                          F.sha2(restored, 256).alias("restored_sha256"))
