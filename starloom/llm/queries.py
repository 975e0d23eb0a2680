"""Queries that run each operator on a full table of a corpus directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from starloom.llm.chat_trees import build_trees, read_conversations
from starloom.llm.corpus import read_table, text_or_empty
from starloom.llm.kneser_ney import KneserNey
from starloom.llm.language_id import LanguageIdentifier
from starloom.llm.mixing import MixConfig, plan_mix, cyclic_weights
from starloom.llm.packing import pack_documents
from starloom.llm.perplexity import classify_by_perplexity, filter_trusted_documents
from starloom.llm.quality_rules import evaluate_document_quality
from starloom.llm.sharding import assign_shards, write_shards
from starloom.llm.simhash import group_near_duplicates
from starloom.llm.surrogates import replace_personal_data
from starloom.llm.top_k import quantize, top_inner_products
from starloom.scratch import new_scratch_path

END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 24
SOURCE_MIX = MixConfig(
    cyclic_weights([5, 2, 1]), volume=1.0, max_repeats=3, unbiased=False
)
SECRET_CONFIG_KEY = "spark.starloom.surrogate.secret"


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's surrogate secret. The default is public, so use it only for testing."""
    return spark.conf.get(SECRET_CONFIG_KEY, "trial run")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Build the prefix trees, reconstruct each conversation from them, and compute its digests."""
    conversations = read_conversations(build_trees(turns))
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    loss_text = array_join("loss_texts", "")
    return conversations.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "tree_id",
        "n_tokens",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shards of nearly equal byte size and return a manifest."""
    sharded_docs = assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS)
    return write_shards(sharded_docs, new_scratch_path(spark, "shards")).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's signals and filter result, using cutoffs certified per language."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_document_quality(docs, labels).select(
        "doc_id",
        *signal_columns,
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by quantized inner product for each id divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, including repeats."""
    mix_plan = plan_mix(read_table(spark, data_dir, "documents"), SOURCE_MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on good documents; flag the worst 10% as not kept."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_by_perplexity(
        docs, KneserNey.train(filter_trusted_documents(docs, labels))
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pseudonymized text with the number and kinds of mentions replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kinds = array_sort(array_distinct(col("replaced.kind")))
    return replace_personal_data(
        docs, get_surrogate_secret(spark), report_as="replaced"
    ).select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        array_join(kinds, ",").alias("kinds"),
    )
