"""Predefined corpus jobs. Each takes a SparkSession and a data directory, and processes its entire input table."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cashloom.functions.expressions import literal, named_columns
from cashloom.llm.embeddings import link_embeddings
from cashloom.llm.jaccard import jaccard_join
from cashloom.llm.language import identify_languages, learn_languages
from cashloom.llm.mixing import Level, Recipe, mix_sources
from cashloom.llm.piece_codec import encode_documents
from cashloom.llm.piece_model import PieceModel
from cashloom.llm.quality import HostRules, evaluate_documents
from cashloom.llm.secret_scans import BASE_DETECTORS, Ownership, scan_documents
from cashloom.llm.substrings import remove_repeated_substrings
from cashloom.llm.toxicity import train_toxicity_model, score_toxicity
from cashloom.llm.warc import (
    assign_revisits,
    read_archives,
    resolve_revisits,
    write_archives,
)
from cashloom.sources.scratch import save, scratch_folder

# Documents only record a source, so it serves as both host and owner, with one repository per language.
HOST_RULES = HostRules(host="source")
OWNERSHIP = Ownership(owner="source", repository="lang")

# Long documents form a separate domain that gets 40% of the tokens. Within a domain, English has twice the weight
# of any other language. Within a language, all sources are weighted equally.
RECIPE = Recipe(
    [
        Level(
            "domain",
            "if(length(text) >= 8000, 'long_form', 'general')",
            {"general": 3, "long_form": 2},
        ),
        Level("lang", "lang", {"en": 2}),
        Level("source", "source"),
    ],
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``path``, which defaults to ``$TOKENIZER_DIR/piece_bpe_32k.model``."""
    return PieceModel.load(
        path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def _in_fold(num_folds: int, fold: int) -> str:
    return f"crc32(binary(string(doc_id))) % {num_folds} <=> {fold}"


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts per base detector, with the spans and ownership-based verdicts."""

    def spans_expr(findings: str) -> str:
        return f"array_join(transform({findings}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    def count_expr(field: str, value: str) -> str:
        return (
            f"bigint(size(filter(findings, found -> found.{field} = {literal(value)})))"
        )

    return scan_documents(read_table(spark, data_dir, "documents"), OWNERSHIP).select(
        "doc_id",
        *named_columns(
            **{
                f"n_{detector.kind}": count_expr("kind", detector.kind)
                for detector in BASE_DETECTORS
            },
            base_sha256=f"sha2({spans_expr(f'filter(findings, found -> found.rank < {len(BASE_DETECTORS)})')}, 256)",
            spans=spans_expr("findings"),
            verdicts="array_join(findings.verdict, ',')",
            n_live=count_expr("verdict", "live"),
            n_example=count_expr("verdict", "example"),
        ),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% of documents that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = identify_languages(
        docs, learn_languages(docs.filter(f"NOT {held_out}"))
    )
    return predictions.select(
        "doc_id",
        *named_columns(held_out=held_out),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count, using a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, source-level verdict and ``kept`` flag."""
    return evaluate_documents(
        read_table(spark, data_dir, "documents"), HOST_RULES
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *named_columns(failed_rules="array_join(failed_rules, ',')"),
        *("host", "host_failure_rate", "host_verdict"),
    )


def warc_revisits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``output``, deduplicating payloads, then read back each record's metadata."""
    captures = assign_revisits(read_table(spark, data_dir, "pages"))
    manifest = write_archives(captures, output or scratch_folder(spark, "archives"))
    records = resolve_revisits(save(read_archives(manifest, payloads=False)))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, using a cosine threshold of 0.93."""
    return link_embeddings(read_table(spark, data_dir, "embeddings"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier documents, and hash the remainder."""
    whitespace_pattern = literal(r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+")
    normalized_text = (
        f"trim(regexp_replace(coalesce(text, ''), {whitespace_pattern}, ' '))"
    )
    deduplicated = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        *named_columns(kept_sha256=f"sha2({normalized_text}, 256)"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the 80% of labels that are not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {held_out}")
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        *named_columns(held_out=held_out),
        "score",
        *named_columns(predicted="int(score >= 0.5)"),
        "margin",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents to the proportions in ``RECIPE``, with a token budget equal to the corpus size."""
    return mix_sources(read_table(spark, data_dir, "documents"), RECIPE)


def sentencepiece_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, with the results of the parity and round-trip decoding checks."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), load_piece_model(model_path)
    )
