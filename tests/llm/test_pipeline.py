import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, collect_by_id, make_documents_df, prose
from tillwise.llm.queries import PIECE_MODEL
from tillwise.llm.tokenizer_files import read_vocabulary

QUESTION = prose(10, 20)
NOTICE = "A notice that many pages carry."
STORY = prose(11, 100)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    pq.write_table(
        pa.table({"doc_id": [1, 2], "quality": [1, 1]}), tmp_path / "labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(session, folder):
    corpus = {
        1: f"{NOTICE}\n{prose(1, 30)}",
        2: f"{NOTICE}\n{STORY}",
        3: f"{NOTICE}\n{prose(3, 30)}",
        4: f"{STORY} more",
        5: f"{prose(5, 30)} {QUESTION}",
        6: NOTICE,
        7: None,
    }
    make_documents_df(session, corpus).write.parquet(f"{folder}/documents.parquet")
    processor = SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))
    actual = {
        doc_id: processor.decode(row.ids)
        for doc_id, row in collect_by_id(corpus_pipeline.run(session, folder)).items()
    }
    assert actual == {1: prose(1, 30), 2: STORY, 3: corpus[3]}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(session, folder, name, stage):
    docs_df = make_documents_df(
        session, [*EDGE_CASE_TEXTS.items(), *EDGE_CASE_TEXTS.items(), (None, STORY)]
    )
    result_df = stage(session, docs_df, folder)
    assert collect_by_id(result_df).keys() == (
        {-(2**63), 2**63 - 1} if name == "quality_rules" else EDGE_CASE_TEXTS.keys()
    )
    assert name == "sentencepiece" or result_df.dtypes == docs_df.dtypes
    assert stage(session, make_documents_df(session, {}), folder).collect() == []
