"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output
of the previous stage. All stages except the last preserve their input columns, regardless of column names.
Empty input produces empty output. Texts are never truncated.

Run it with ``spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tidecast.llm import line_dedup, mixing, queries, simhash
from tidecast.session import build_session
from tidecast.workspace import create_scratch_dir, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose restored text scores at least 0.5 under a model trained on the labels in ``sf_dir``.

    Null and empty texts are scored at the model's base rate. Duplicate rows are kept or dropped together.
    """
    return queries.fit_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within an edit distance of two, or 5%, of an earlier line, and recompute ``n_chars``.

    Documents that lose all their words are dropped. Null texts, empty texts and duplicate rows are preserved.
    """
    deduped_df = line_dedup.drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster linked by a SimHash Hamming distance of at most 3.

    Texts with no words, including nulls, form one cluster. At most one copy of a duplicate row is kept.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document to zero, one or two copies so that the sources reach their target weights.

    Upsampled copies share the same ID. Texts with no words are dropped. Null is treated as a separate source.
    """
    return mixing.mix_corpus(
        docs,
        mixing.round_robin_weights(queries.SOURCE_WEIGHTS),
        queries.TOKEN_BUDGET_RATIO,
        queries.MAX_COPIES,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row into 1,024-token sequences. A null text yields only the end token.

    Each output row is a chunk with its token ``ids``, ``sequence_id`` and ``offset``. Padding is not stored.
    """
    return queries.build_sequence_packer().filled_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under the stage name and read back as input to the next stage.
    ``output_dir`` must be a new directory. If omitted, the outputs persist only until the application exits.
    """
    base_dir = output_dir or create_scratch_dir(spark, "pipeline")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    parser.add_argument(
        "--local-cores", type=int, help="run on so many cores of this machine"
    )
    options = parser.parse_args()
    run_pipeline(build_session(options.local_cores), options.data, options.output)
