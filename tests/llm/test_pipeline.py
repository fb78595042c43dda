import corpus_pipeline
from cashloom.llm.piece_codec import decode_documents
from cashloom.llm.queries import load_piece_model
from tests.comparing import rows
from tests.llm.corpus import documents, random_text
from tests.plans import UNSCALABLE_OPERATORS, recorded_plans


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean_records = [
        (doc_id, random_text(doc_id, 100), "hot", "en") for doc_id in range(10, 50)
    ]
    # The password is a fake test value.
    edge_cases = [
        (1, f"{random_text(1)} password=hunter22", "rare", "en"),
        (2, random_text(2), None, None),
        (2, random_text(2), None, None),
    ]
    edge_cases += [
        (3, None),
        (4, "too short"),
        (60, f"{random_text(10, 100)} more", "hot", "en"),
        (None, random_text(5)),
    ]
    docs_df = documents(spark, clean_records + edge_cases)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    with recorded_plans() as plans:
        encoded_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/stages")
    *stage_dfs, _ = (
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs)
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in "".join(plans)
    ]

    filtered, deduped, masked, mixed = (
        rows(stage_df, "doc_id", "text") for stage_df in stage_dfs
    )
    assert [doc_id for doc_id, _ in filtered] == [None, 1, 2, 2, *range(10, 50), 60]
    assert [doc_id for doc_id, _ in deduped] == [None, 1, 2, *range(10, 50)]
    assert dict(masked) == dict(deduped) | {1: f"{random_text(1)} password=[SECRET]"}
    assert set(masked[1:3]) < set(mixed) < set(masked) and len(mixed) == 2 + 30
    assert (
        rows(
            decode_documents(
                encoded_df.filter("parity AND round_trip"), load_piece_model()
            )
        )
        == mixed
    )


def test_empty_corpus(spark, tmp_path):
    documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
