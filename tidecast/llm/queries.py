"""Queries that run each operator with its production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, lit, lower, lpad, octet_length, sha2

from tidecast.llm import embedding_dedup, line_dedup, mixing, sharding, simhash
from tidecast.llm.katz import KatzModel
from tidecast.llm.neighbours import NeighbourIndex
from tidecast.llm.packing import HarmonicSequencePacker
from tidecast.llm.resampling import HashedNgrams, ImportanceModel
from tidecast.llm.sentence_pieces import read_piece_model
from tidecast.llm.text import fold_id
from tidecast.llm.tokens import read_tokenizer
from tidecast.llm.toxicity import THRESHOLD, ToxicityModel

LANGUAGE_MODEL_ORDER = 2
SOURCE_WEIGHTS = (3, 1, 2)
TOKEN_BUDGET_RATIO = 1.5
MAX_COPIES = 2
QUERY_ID_MODULUS = 20
NUM_NEIGHBOURS = 20
TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 24
PIECE_MODEL_FILE = "piece_bpe_32k.model"
RESAMPLING_FEATURES = HashedNgrams(longest_run=1, buckets=10_000)
RESAMPLING_PERCENT = 10
RESAMPLING_MIN_WORDS = 20
RESAMPLING_SEED = 2024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return fold_id(num_folds).eqNullSafe(fold).alias("held_out")


def fit_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, training on four of the five folds of the ``labels`` table."""
    return ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~_is_in_fold(0, 5))
    )


def build_sequence_packer(tokenizer_dir: str | None = None) -> HarmonicSequencePacker:
    """Build a packer for sequences of 1,024 byte-level tokens, with token id 0 after each document."""
    return HarmonicSequencePacker(read_tokenizer(TOKENIZER_FILE, tokenizer_dir))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, its component, and whether it is kept."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz model fit on six of seven folds; one is ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, 7)
    model = KatzModel.fit(docs.filter(~is_held_out), LANGUAGE_MODEL_ORDER)
    train_tokens = lit(model.levels[0].tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus with at most two copies per document; ``taken`` is the sampled word count."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.round_robin_weights(SOURCE_WEIGHTS), TOKEN_BUDGET_RATIO, MAX_COPIES
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0), NUM_NEIGHBOURS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_sequence_packer().layout(read_table(spark, data_dir, "documents"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash over three-word shingles and its component at Hamming distance <= 3."""
    components = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard after scaling out to 25.

    The placement policy (``law``) is ``key``: the shard depends only on the id and the number of shards.
    """
    manifest = sharding.assign_shards(
        read_table(spark, data_dir, "documents"),
        sharding.build_balanced_tree(NUM_SHARDS),
    )
    grown_shard = sharding.shard_for_key(
        col("doc_id"), sharding.build_balanced_tree(NUM_SHARDS + 1)
    ).alias("grown_shard")
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return (
        fit_toxicity_model(spark, docs, data_dir)
        .scores(docs)
        .select("doc_id", _is_in_fold(0, 5), "score", predicted)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits or 5% of an earlier line, and report each document's text and removals."""
    report = line_dedup.line_report(read_table(spark, data_dir, "documents"))
    return report.select(
        "doc_id",
        array_size("removed").cast("bigint").alias("n_removed"),
        "text",
        "removed",
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and SHA-256 digests of its token ids and decoded text."""
    return (
        read_piece_model(PIECE_MODEL_FILE)
        .round_trip(read_table(spark, data_dir, "documents"))
        .select(
            "doc_id",
            (octet_length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
            sha2("packed_ids", 256).alias("ids_sha256"),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def importance_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against ``benchmark``, and its rank if it is in the 10% sample."""
    docs = read_table(spark, data_dir, "documents")
    model = ImportanceModel.fit(
        docs, read_table(spark, data_dir, "benchmark"), RESAMPLING_FEATURES
    )
    resampled = model.resample(
        docs, RESAMPLING_PERCENT, RESAMPLING_MIN_WORDS, RESAMPLING_SEED
    )
    return resampled.select("doc_id", "n_features", "weight", "score", "rank")
