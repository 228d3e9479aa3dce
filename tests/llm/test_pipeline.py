"""End-to-end tests for the corpus pipeline. All texts, including the insults, are synthetic."""

import shutil

import pytest

import corpus_pipeline
from fareloom.operators.columns import literal_table
from fareloom.sources.saved import VersionedTable
from tests.llm.support import with_colliding_columns, words
from tests.support import to_sorted_tuples

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def make_multiline_text(num_lines, seed):
    return "\n".join(
        " ".join(words(40, f"{seed}.{line}", 900)) for line in range(num_lines)
    )


def write_tables(spark, data_dir, texts, labels):
    rows = [
        (doc_id, text, None, ["a", "b", None][doc_id % 3], text and len(text) or None)
        for doc_id, text in texts
    ]
    documents_df = with_colliding_columns(
        literal_table(spark, rows, SCHEMA), "score", "ids", "copies"
    )
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    literal_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return documents_df


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    toxic_suffix = " you blorkhead, you snivelgrub, you dunderclod"
    texts = [
        (doc_id, make_multiline_text(3, doc_id) + toxic_suffix * (doc_id % 5 == 0))
        for doc_id in range(200)
    ]
    texts += [(200, texts[1][1]), (201, f"{texts[2][1]}\nonly this is new")]
    texts += [
        (202, make_multiline_text(2, "near")),
        (203, make_multiline_text(2, "near") + " copy"),
    ]
    texts += [(204, None), (206, ""), (207, make_multiline_text(500, "long")), texts[3]]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(150)]
    documents_df = write_tables(spark, data_dir, texts, labels)
    corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
    return data_dir, documents_df


def read_stage_output(spark, data_dir, stage_name):
    return VersionedTable(spark, str(data_dir / "out"), stage_name).read()


def test_each_stage_is_applied_and_preserves_clean_documents(spark, finished):
    data_dir, documents_df = finished
    stage_dfs = [
        documents_df,
        *(
            read_stage_output(spark, data_dir, name)
            for name, _ in corpus_pipeline.STAGES
        ),
    ]
    assert all(df.dtypes == documents_df.dtypes for df in stage_dfs[:-1])

    doc_ids = [
        {row.doc_id for row in df.select("doc_id").collect()} for df in stage_dfs
    ]
    assert doc_ids[0] - doc_ids[1] == set(range(0, 200, 5))
    assert doc_ids[1] - doc_ids[2] == {200}
    line_deduped_df = stage_dfs[2].filter("doc_id = 201").select("text", "n_chars")
    assert to_sorted_tuples(line_deduped_df) == [("only this is new", 16)]
    assert doc_ids[2] - doc_ids[3] == {203}
    assert doc_ids[4] <= doc_ids[3] and stage_dfs[4].count() > stage_dfs[3].count()
    first_chunks_df = stage_dfs[5].filter("piece = 0")
    assert to_sorted_tuples(first_chunks_df.select("doc_id")) == to_sorted_tuples(
        stage_dfs[4].select("doc_id")
    )


def test_no_sequence_contains_duplicate_documents(spark, finished):
    packed_df = read_stage_output(spark, finished[0], "packing")
    assert (
        packed_df.select("doc_id", "sequence_id").distinct().count()
        == packed_df.count()
    )


def test_rerun_resumes_from_saved_stages_with_identical_output(spark, finished):
    data_dir, _ = finished
    expected = to_sorted_tuples(read_stage_output(spark, data_dir, "packing"))
    shutil.rmtree(data_dir / "out" / "packing")
    assert (
        to_sorted_tuples(
            corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))
        )
        == expected
    )
    assert len(list((data_dir / "out" / "toxicity").iterdir())) == 1


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
