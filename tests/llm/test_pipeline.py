"""The test credential is synthetic, and the low-quality documents are deliberately corrupted."""

import hashlib

import pytest

import corpus_pipeline
from tastemesh.llm.pieces import decode
from tests.helpers import rows, table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, text, with_conflicting_columns

SECRET = hashlib.sha1(b"made up").hexdigest()
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def write_tables(data_dir, docs_df, labels):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = table(docs_df.sparkSession, "doc_id bigint, quality int", labels)
    labels_df.write.parquet(f"{data_dir}/labels.parquet")


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, tmp_path, publications
):
    texts = [
        text(n) if n % 5 else text(n).upper().replace(" ", "!! ") for n in range(100)
    ]
    texts += [
        texts[1],
        f"{texts[2]} again",
        f'{text(200)} token = "{SECRET}"',
        None,
        "",
    ]
    docs_df = documents(spark, texts, source=lambda index: ["a", "b", None][index % 3])
    write_tables(
        tmp_path,
        docs_df.union(docs_df.limit(4)),
        [(n, int(n % 5 > 0)) for n in range(80)],
    )
    output_dir = f"{tmp_path}/out"
    with publications.stopping_before("source_mixing"):
        corpus_pipeline.run(spark, str(tmp_path), output_dir)
    result_df = corpus_pipeline.run(spark, str(tmp_path), output_dir)
    assert sum(path.endswith("jaccard_join") for path in publications.paths) == 1

    stage_dfs = [
        spark.read.parquet(f"{output_dir}/{name}")
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(df.columns == COLUMNS for df in stage_dfs)
    accepted, deduplicated, redacted, mixed = (
        sorted(rows(df, "doc_id", "text")) for df in stage_dfs
    )
    clean_ids = [n for n in range(100) if n % 5]
    assert sorted({doc_id for doc_id, _ in accepted}) == [*clean_ids, 100, 101, 102]
    assert deduplicated == [(n, texts[n]) for n in [*clean_ids, 102]]
    assert redacted == [
        (n, doc_text.replace(SECRET, "[SECRET]")) for n, doc_text in deduplicated
    ]
    word_counts = [
        sum(len(doc_text.split()) for _, doc_text in stage_rows)
        for stage_rows in (redacted, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=2)
    assert rows(stage_dfs[-1].filter("n_chars != length(text)")) == []
    assert sorted(rows(decode(result_df), "doc_id", "text")) == mixed


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS * 2], ids=["empty", "odd"])
def test_each_stage_handles_edge_case_input(spark, tmp_path, texts):
    docs_df = documents(
        spark, texts, [n % 8 or None for n in range(len(texts))], lambda _: None
    )
    write_tables(tmp_path, docs_df, [])
    docs_df = with_conflicting_columns(
        docs_df, "score", "size", "redacted", "token_ids", "row"
    )
    counts = [
        len(rows(stage(spark, docs_df, str(tmp_path))))
        for _, stage in corpus_pipeline.PIPELINE_STAGES
    ]
    assert counts[:3] + counts[4:] == ([10, 9, 16, 16] if texts else [0] * 4)
    assert 10 <= counts[3] <= 20 if texts else counts[3] == 0
