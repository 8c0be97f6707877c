"""End-to-end tests for the corpus pipeline, with one synthetic test case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import replace_random_words, generate_prose

ITEM = generate_prose(900, 30)
FOOTER = generate_prose(901, 10)
CLEAN_DOCS = {doc_id: generate_prose(doc_id, 120) for doc_id in range(90)}
# "zorblax" is a made-up placeholder for a toxic term.
TOXIC_DOCS = {
    doc_id: f"{generate_prose(doc_id, 60)} zorblax {generate_prose(-doc_id, 9)}"
    for doc_id in range(100, 130)
}
FOOTER_DOCS = {200: FOOTER} | {
    doc_id: f"{generate_prose(doc_id, 120)}\n{FOOTER}" for doc_id in range(201, 206)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[1], 301: replace_random_words(CLEAN_DOCS[2], 1, 2)}
CONTAMINATED_DOCS = {400: f"{generate_prose(400, 120)} {ITEM}"}
EDGE_CASE_DOCS = {
    500: None,
    501: "",
    502: generate_prose(502, 100_000),
    None: generate_prose(503, 120),
}
# Input columns whose names collide with the operators' output columns.
EXTRA_COLUMNS = {
    "score": "mine",
    "predicted": 1,
    "n_dropped": 7,
    "contaminated": True,
    "others": "mine",
    "lang": None,
}


def write_tables(data_dir, n_rows=None):
    texts = (
        CLEAN_DOCS
        | TOXIC_DOCS
        | FOOTER_DOCS
        | DUPLICATE_DOCS
        | CONTAMINATED_DOCS
        | EDGE_CASE_DOCS
    )
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "n_chars": len(text) if text else None,
            **EXTRA_COLUMNS,
        }
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": [*rows, rows[3] | {"lang": "en"}],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id in TOXIC_DOCS)}
            for doc_id in CLEAN_DOCS | TOXIC_DOCS
        ],
        "benchmark": [{"item_id": 0, "text": ITEM}],
    }
    for name, table in tables.items():
        pq.write_table(
            pa.Table.from_pylist(table)[:n_rows], data_dir / f"{name}.parquet"
        )
    return set(texts)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    expected_ids = write_tables(tmp_path)
    input_schema = pq.read_schema(tmp_path / "documents.parquet")
    corpus = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()
    for (stage_name, _), removed_ids in zip(
        corpus_pipeline.STAGES,
        (TOXIC_DOCS, [200], DUPLICATE_DOCS, CONTAMINATED_DOCS),
        strict=False,
    ):
        stage_output = pq.read_table(tmp_path / "out" / stage_name)
        expected_ids -= set(removed_ids)
        assert set(stage_output["doc_id"].to_pylist()) == expected_ids, stage_name
        assert stage_output.schema.equals(input_schema) and set(
            stage_output["score"].to_pylist()
        ) == {"mine"}

    final_docs = {
        row["doc_id"]: (row["text"], row["n_chars"]) for row in stage_output.to_pylist()
    }
    assert (
        final_docs[201] == (generate_prose(201, 120), len(generate_prose(201, 120)))
        and final_docs[205][0] == FOOTER_DOCS[205]
    )
    assert final_docs[500] == (None, None)
    assert len(corpus) == len(expected_ids) and {
        row.doc_id for row in corpus if not row.token_ids
    } == {500, 501}
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in corpus)


def test_empty_input_produces_empty_corpus(spark, tmp_path):
    write_tables(tmp_path, n_rows=0)
    corpus_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        corpus_df.columns == ["doc_id", "token_ids", "n_tokens", "round_trips"]
        and corpus_df.isEmpty()
    )
