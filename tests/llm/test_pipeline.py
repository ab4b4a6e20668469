"""Tests that each corpus pipeline stage removes exactly the content it targets."""

import random
import runpy
import subprocess
import sys
import threading
from pathlib import Path

import pytest

from earshot.concurrency import map_concurrently
from earshot.llm.corpus import (
    drop_documents,
    read_table,
    store,
    materialize_with_cleanup,
)
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.metrics import QueryRun


@pytest.fixture(scope="module")
def pipeline() -> dict:
    return runpy.run_path(
        str(Path(__file__).resolve().parents[2] / "corpus_pipeline.py")
    )


def test_stages_remove_injected_cases_among_edge_case_rows(spark, pipeline, tmp_path):
    rng = random.Random(0)
    clean_texts = [
        "\n".join(generate_text(rng, 30) for _ in range(4)) for _ in range(60)
    ]
    # Synthetic low-quality documents and a synthetic benchmark item.
    low_quality_texts = ["$$$ ".join(words(rng, 100)) for _ in range(20)]
    benchmark_item = generate_text(rng, 20)
    injected_texts = {
        80: clean_texts[0],
        81: f"{clean_texts[1]}\n{generate_text(rng, 40)}",
        82: clean_texts[2].replace("\n", " ") + " Fin.",
        83: f"{generate_text(rng, 50)} {benchmark_item} {generate_text(rng, 50)}",
    }
    input_rows, _ = make_edge_case_rows(
        [*clean_texts, *low_quality_texts, *injected_texts.values()]
    )
    labels = [(i, int(i < 60)) for i in range(0, 80, 2)]
    tables = {
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": ([(1, benchmark_item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    docs_df = make_documents_df(spark, input_rows, clashing=True).selectExpr(
        "*", "string(NULL) source", "'en' lang"
    )

    dropped_by_stage = {}
    remaining_ids = set(range(84))
    for name, stage in pipeline["STAGES"][:-1]:
        filtered_df = store(stage(spark, docs_df, str(tmp_path)), name)
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df, texts = filtered_df, dict(
            filtered_df.select("doc_id", "text").collect()
        )
        dropped_by_stage[name], remaining_ids = remaining_ids - set(
            texts
        ), remaining_ids & set(texts)
    assert list(dropped_by_stage.values()) == [set(range(60, 80)), {80}, {82}, {83}]
    assert [texts[i] for i in range(60)] == clean_texts and texts[81] == injected_texts[
        81
    ].split("\n")[-1]
    pieces_df = pipeline["STAGES"][-1][1](spark, docs_df, str(tmp_path))
    assert {row.doc_id for row in pieces_df.collect()} == set(texts)


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, pipeline, sample):
    input_rows, texts = make_edge_case_rows([])
    docs_df = make_documents_df(spark, input_rows, clashing=True).selectExpr(
        "*", "'many' n_chars"
    )
    for _, stage in pipeline["STAGES"]:
        assert {row.doc_id for row in stage(spark, docs_df, sample).collect()} <= set(
            texts
        )
        assert stage(spark, docs_df.limit(0), sample).collect() == []


def test_end_to_end_on_sample(spark, pipeline, sample):
    packed_ids = {
        row.doc_id for row in pipeline["run"](spark, sample).select("doc_id").collect()
    }
    low_quality_ids = {
        row.doc_id
        for row in read_table(spark, sample, "labels").collect()
        if not row.quality
    }
    assert not packed_ids & low_quality_ids and 700 < len(packed_ids) < 850


@pytest.mark.parametrize(
    "given", [[], make_edge_case_rows([])[0]], ids=["empty", "odd"]
)
def test_end_to_end_on_edge_case_tables(spark, pipeline, tmp_path, given):
    tables = {
        "documents": make_documents_df(spark, given, clashing=True),
        "labels": spark.createDataFrame([], "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    packed_ids = {row.doc_id for row in pipeline["run"](spark, str(tmp_path)).collect()}
    assert packed_ids == {
        i
        for i, text in make_edge_case_rows([])[1].items()
        if given and (text or "").strip()
    }


@pytest.mark.parametrize(
    "name", ["quality_classifier", "jaccard_join", "decontamination", "packing"]
)
def test_stage_sends_small_arrow_batches_to_python_workers(
    spark, pipeline, sample, monkeypatch, name
):
    texts_df = spark.range(0, 2_000, 1, 1).selectExpr(
        "id AS doc_id", "repeat(id || ' ab ', 300) text"
    )
    docs_df = store(texts_df, "corpus")
    original_conf = spark.conf.getAll
    rows_sent = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(docs_df).mapInArrow

    def map_in_arrow_spy(df, func, schema):
        def check_batch(batch):
            assert batch.nbytes < 2 << 20
            rows_sent.add(batch.num_rows)
            return batch

        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch, batches)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_in_arrow_spy)
    dict(pipeline["STAGES"])[name](spark, docs_df, sample).count()
    assert rows_sent.value >= 2_000 and spark.conf.getAll == original_conf


def test_drop_documents_avoids_broadcast_and_shuffles_few_retained_rows(spark):
    docs_df = store(
        spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text"), "corpus"
    )
    run = QueryRun(drop_documents(docs_df, docs_df.filter("doc_id % 20 = 0")))
    assert sorted(run.rows) == [(i, str(i)) for i in range(20_000) if i % 20]
    assert 1_000 <= run.rows_shuffled("/corpus-") < 1_200
    assert not [step for step in run.steps() if "Broadcast" in step]


def test_concurrent_materializations_restore_session_config(spark):
    original_conf = spark.conf.getAll
    both_started = threading.Barrier(2)
    first_done = threading.Event()

    def run_job(is_first: bool) -> None:
        def build_df():
            both_started.wait(60)
            assert is_first or first_done.wait(60)
            return spark.range(1)

        materialize_with_cleanup(spark, build_df, "overlapping")
        first_done.set()

    map_concurrently(spark, run_job, [True, False])
    changed_conf = {
        key: value
        for key, value in spark.conf.getAll.items()
        if original_conf.get(key) != value
    }
    assert set(changed_conf.values()) <= {"false"}


def test_pipeline_imports_without_tokenizers_installed():
    script = "import sys; sys.modules['tokenizers'] = None; import corpus_pipeline"
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[2], check=True
    )
