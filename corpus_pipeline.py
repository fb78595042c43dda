"""Pipeline that turns raw documents into the token IDs of a training mixture.

Each stage takes the session, the previous stage's output and the data directory. All but the last preserve
their input columns. See the individual operators for how null, empty and duplicate rows are handled.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cashloom.llm.jaccard import drop_near_duplicates
from cashloom.llm.mixing import keep_mixture
from cashloom.llm.piece_codec import encode_documents
from cashloom.llm.quality import drop_low_quality
from cashloom.llm.queries import (
    HOST_RULES,
    OWNERSHIP,
    RECIPE,
    load_piece_model,
    read_table,
)
from cashloom.llm.secret_scans import redact_secrets
from cashloom.sources.outputs import write_table
from cashloom.sources.scratch import scratch_folder

# The corpus has just been deduplicated, so approximate the target weights by downsampling, not upsampling.
SINGLE_EPOCH_RECIPE = replace(RECIPE, corpus_share=0.75, max_epochs=1)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, taking source reputation into account."""
    return drop_low_quality(docs, HOST_RULES)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that have few distinct owners, and update ``n_chars``."""
    return redact_secrets(docs, OWNERSHIP, length_column="n_chars")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to 75% of the tokens, matching the recipe's weights as closely as the corpus allows."""
    return keep_mixture(docs, SINGLE_EPOCH_RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and check the encode/decode round trip."""
    return encode_documents(docs, load_piece_model())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("secret_scans", mask_secrets),
    ("source_mixture", mix_to_weights),
    ("sentencepiece_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each result to ``output/<stage>`` for the next stage to read."""
    folder = output or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
