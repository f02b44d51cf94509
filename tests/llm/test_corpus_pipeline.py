from random import Random

import pytest

import corpus_pipeline
from dialmart.scratch import checkpoint
from dialmart.sources.tables import read_table
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    DOCUMENTS_SCHEMA,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_column, collect_rows, write_parquet

CLEAN_DOC_COUNT = 300


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, dict[str, list[int]]]:
    """Write clean and bad documents; return the directory and the IDs each stage should drop."""
    rng = Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    languages = ["aa", "bb"] * (CLEAN_DOC_COUNT // 2)
    texts = [generate_text(rng, 120, language) for language in languages]
    texts[-2], benchmark_item = generate_text(rng, 50_000), generate_text(rng, 25)
    bad_texts_by_stage = {
        "language_id": [None, "", "1234 5678", generate_text(rng, 50, "cc")],
        "exact_dedup": [texts[0], texts[0].replace(" ", "\n"), texts[1]],
        "near_dedup": [
            apply_random_edits(rng, texts[2], 1) + " more",
            texts[4].upper(),
        ],
        "decontamination": [f"{generate_text(rng, 500)} {benchmark_item}."],
    }
    sources = [None, "a", "b", "b"]
    rows = [
        (n, text, languages[n], sources[n % 4], None) for n, text in enumerate(texts)
    ]
    dropped_ids = {}
    for stage, bad_texts in bad_texts_by_stage.items():
        dropped_ids[stage] = list(range(len(rows), len(rows) + len(bad_texts)))
        rows += [
            (n, text, None, "a", 0)
            for n, text in zip(dropped_ids[stage], bad_texts, strict=True)
        ]
    rows += [rows[7], (None, generate_text(rng, 120), None, None, None)]
    write_parquet(data_dir / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    write_parquet(
        data_dir / "benchmark.parquet", [(1, benchmark_item)], BENCHMARK_SCHEMA
    )
    return str(data_dir), dropped_ids


def test_each_stage_drops_only_expected_documents_and_preserves_other_rows(
    spark, planted
):
    data_dir, dropped_ids = planted
    docs_df = with_conflicting_columns(read_table(spark, data_dir, "documents"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = checkpoint(stage(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(collect_rows(filtered_df)) == {
            row for row in collect_rows(docs_df) if row[0] not in dropped_ids[name]
        }
        docs_df = filtered_df
    assert docs_df.count() == CLEAN_DOC_COUNT + 1


def test_pipeline_samples_only_clean_documents(spark, planted):
    sampled_ids = set(collect_column(corpus_pipeline.run(spark, planted[0]), "doc_id"))
    assert len(sampled_ids) > CLEAN_DOC_COUNT / 2 and sampled_ids <= {
        None,
        *range(CLEAN_DOC_COUNT),
    }


def test_rerun_executes_only_incomplete_or_stale_stages(
    store, tmp_path, monkeypatch, capsys
):
    names = [name for name, _ in corpus_pipeline.STAGES]
    started = []
    failing = {"near_dedup"}

    def make_stub_stage(dropped_id: int, name: str):
        def stage(spark, docs, sf_dir):
            started.append(name)
            assertion_sql = f"assert_true({name not in failing} OR doc_id < 8) IS NULL"
            return docs.where(f"{assertion_sql} AND doc_id != {dropped_id}")

        return name, stage

    def run_pipeline() -> list[str]:
        started.clear()
        corpus_pipeline.main(["--input", str(tmp_path), "--store", store.root.path])
        return started

    def write_documents(count: int) -> None:
        rows = [(n, None, None, None, None) for n in range(count)]
        write_parquet(tmp_path / "documents.parquet", rows, DOCUMENTS_SCHEMA)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_stub_stage(*s) for s in enumerate(names)]
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: store.spark)
    write_documents(10)
    write_parquet(tmp_path / "benchmark.parquet", [], BENCHMARK_SCHEMA)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_pipeline()
    failing.clear()
    assert run_pipeline() == names[2:]
    assert "near_dedup: 7 rows in" in capsys.readouterr().out
    assert run_pipeline() == []

    write_parquet(tmp_path / "benchmark.parquet", [(1, "a new item")], BENCHMARK_SCHEMA)
    assert run_pipeline() == names[3:]
    write_documents(7)
    assert run_pipeline() == names
    assert collect_rows(store.load("source_mixing"), "doc_id") == [(5,), (6,)]


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    write_parquet(tmp_path / "documents.parquet", [], DOCUMENTS_SCHEMA)
    write_parquet(tmp_path / "benchmark.parquet", [], BENCHMARK_SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
