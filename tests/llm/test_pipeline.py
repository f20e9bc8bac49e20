import corpus_pipeline
from stayscope.llm.tables import DOCUMENTS, LABELS
from stayscope.sources.storage import stage
from tests.helpers import collect_rows, write_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
)
from tests.llm.test_packing import assert_contiguous_packing


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id + 1000, 80), "en") for doc_id in range(1, 41)
    ]
    # "snarfwit" is a synthetic toxic term.
    toxic_rows = [
        (doc_id, f"{generate_text(doc_id, 30)} snarfwit, snarfwit!", "en")
        for doc_id in range(100, 120)
    ]
    long_text = generate_text(7, 3000)
    injected_rows = [
        (200, "1 2 3 !!!"),
        (201, clean_rows[0][1].upper(), "en"),
        (202, long_text, "en"),
        (203, long_text + " more", "en"),
    ]
    labels = [
        (doc_id, 1, int(doc_id >= 100)) for doc_id in [*range(1, 30), *range(100, 115)]
    ]
    write_rows(tmp_path / "labels.parquet", LABELS.schema, labels)
    docs_df = create_documents_df(
        spark, [*clean_rows, *toxic_rows, *injected_rows, *EDGE_CASE_ROWS]
    )
    expected_ids = sorted(
        row["doc_id"] or -1 for row in collect_rows(docs_df.select("doc_id"))
    )
    removed_ids_by_stage = {
        "language_id": [200, 901, 902, 903],
        "toxicity": range(100, 120),
        "exact_dedup": [1, 904],
        "near_dedup": [203],
    }
    for stage_name, apply_stage in corpus_pipeline.STAGES[:-1]:
        input_columns, docs_df = docs_df.columns, stage(
            apply_stage(spark, docs_df, str(tmp_path)), stage_name
        )
        rows = collect_rows(docs_df)
        for doc_id in removed_ids_by_stage[stage_name]:
            expected_ids.remove(doc_id)
        assert (
            sorted(row["doc_id"] or -1 for row in rows) == expected_ids
            and docs_df.columns == input_columns
        ), stage_name
        assert_extra_columns_preserved(rows)
    pieces = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)))
    assert (
        sorted(row["doc_id"] or -1 for row in pieces if row["piece"] == 0)
        == expected_ids
    )
    assert_contiguous_packing(
        [(row["sequence_id"], row["offset"], row["length"]) for row in pieces], 4096
    )


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    for table in (DOCUMENTS, LABELS):
        write_rows(tmp_path / f"{table.name}.parquet", table.schema, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
