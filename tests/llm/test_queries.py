"""Tests for the built-in jobs, run against the sample corpus."""

from hashlib import sha256

import duckdb
import pyarrow as pa
import pytest

from cashloom.llm import queries
from cashloom.llm.__main__ import main
from cashloom.llm.specs import load_sql
from tests.comparing import assert_same_rows, rows
from tests.concurrency import prefetch_results
from tests.llm.corpus import make_df

QUERIES_WITH_SPECS = {
    "secret_counts": queries.secret_scans,
    "ngram_jaccard_join": queries.ngram_jaccard_join,
    "quality_measures": queries.quality_rules,
    "warc_revisits": queries.warc_revisits,
    "embedding_near_dedup": queries.embedding_near_dedup,
    "substring_dedup": queries.substring_dedup,
}
TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
EMPTY_SHA256 = sha256().hexdigest()
EXPECTED_FOR_NULL_ROW = {
    "secret_scans": [(1, 0, 0, 0, EMPTY_SHA256, "", "", 0, 0)],
    "language_id": [(1, False, "und", 0, None)],
    "ngram_jaccard_join": [(1, 1, 0, True)],
    "quality_rules": [
        (1, 0, 0, 0, 0, 0, True, False, "too_few_words", None, None, "ordinary")
    ],
    "warc_revisits": [(1, 0, EMPTY_SHA256, "response", None)],
    "sentencepiece_tokens": [(1, [], 0, True, True)],
    "embedding_near_dedup": [(1, 0, 1, True)],
    "substring_dedup": [(1, 0, 0, EMPTY_SHA256)],
    "toxicity_scores": [(1, False, 0, 0, None)],
    "source_mixture": [],
}


@pytest.fixture(scope="module")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def outcomes(request, spark, corpus_dir):
    def run_job_and_reference(name: str) -> tuple[pa.Table, pa.Table]:
        with duckdb.connect() as connection:
            for table in TABLE_SCHEMAS:
                connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(
                    table
                )
            expected = pa.table(connection.sql(load_sql(name)))
        return (
            QUERIES_WITH_SPECS[name](spark, corpus_dir)
            .select(expected.column_names)
            .toArrow(),
            expected,
        )

    yield from prefetch_results(request, run_job_and_reference)


@pytest.mark.parametrize("name", QUERIES_WITH_SPECS)
def test_job_matches_reference_sql(outcomes, name):
    assert_same_rows(*outcomes[name].result())


@pytest.fixture(scope="module")
def of_nothing(request, spark, tmp_path_factory):
    """Run each job on single-row tables in which every column except the ID is null."""
    data_dir = tmp_path_factory.mktemp("nulls")
    for table, schema_ddl in TABLE_SCHEMAS.items():
        make_df(spark, schema_ddl, [(1,)]).write.parquet(f"{data_dir}/{table}.parquet")
    yield from prefetch_results(
        request, lambda name: rows(getattr(queries, name)(spark, str(data_dir)))
    )


@pytest.mark.parametrize("name", EXPECTED_FOR_NULL_ROW)
def test_job_handles_null_values(of_nothing, name):
    assert of_nothing[name].result() == EXPECTED_FOR_NULL_ROW[name]


def test_language_id_accuracy_on_held_out_documents(spark, corpus_dir):
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    held_out_df = (
        queries.language_id(spark, corpus_dir)
        .filter("held_out")
        .join(docs_df, "doc_id")
    )
    assert rows(
        held_out_df, "count(*) > 200", "avg(int(lang_pred = lang)) >= 0.98"
    ) == [(True, True)]


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, corpus_dir
):
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(rows(held_out_df.groupBy("toxic").avg("predicted")))
    assert positive_rate_by_label[1] >= 0.8 and positive_rate_by_label[0] <= 0.05


def test_cli_writes_result_and_archives(spark, small_dir, tmp_path):
    main(["warc_revisits", "--data", small_dir, "--output", str(tmp_path)])
    pages_df = queries.read_table(spark, small_dir, "pages")
    assert rows(spark.read.parquet(f"{tmp_path}/warc_revisits"), "page_id") == rows(
        pages_df, "page_id"
    )
    assert list(tmp_path.glob("archives/*.warc.gz"))


def test_mixture_token_count_matches_corpus(spark, corpus_dir):
    word_count = rows(
        queries.read_table(spark, corpus_dir, "documents"),
        r"sum(size(regexp_extract_all(text, '\\S+', 0)))",
    )
    assert (
        rows(queries.source_mixture(spark, corpus_dir), "sum(tokens_used)")
        == word_count
    )
