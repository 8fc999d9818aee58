from collections import Counter

import corpus_pipeline
from sensorferry.llm.tables import DOCUMENT_COLUMNS
from sensorferry.storage.folders import materialize
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    create_corpus_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(-1_000, 30)


def write_corpus(spark, output_dir, rows):
    create_corpus_df(spark, "documents", rows).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    create_corpus_df(spark, "benchmark", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    sources = ["big"] * 160 + ["small"] * 40 + [None] * 40
    languages = [*SYLLABLES] * 80
    clean = [
        (n, generate_text(n, 120, languages[n]), languages[n], sources[n])
        for n in range(240)
    ]
    clean[-1] = (None, generate_text(239, 50_000), None, None)
    non_alphabetic = [(300, None), (301, ""), (302, "12 34", "aa")]
    duplicates = [(310, *clean[0][1:]), (311, clean[1][1] + " ende", "bb"), clean[2]]
    contaminated = [
        (320, f"{generate_text(320, 100)} {BENCHMARK_ITEM.upper()}", "aa", "small")
    ]
    tables_dir = write_corpus(
        spark, tmp_path, clean + non_alphabetic + duplicates + contaminated
    )

    docs_df, removed_ids = spark.read.parquet(f"{tables_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        input_counts = Counter(row.doc_id for row in docs_df.collect())
        docs_df = materialize(
            stage(spark, with_conflicting_columns(docs_df), tables_dir), name
        )
        removed_ids[name] = sorted(
            input_counts - Counter(row.doc_id for row in docs_df.collect())
        )
        assert name == "sharding" or tuple(docs_df.columns) == DOCUMENT_COLUMNS
    assert len(removed_ids.pop("source_mixing")) == 80
    assert removed_ids == {
        "language_id": [300, 301, 302],
        "jaccard_join": [2, 310, 311],
        "decontamination": [320],
        "sharding": [],
    }
    source_order = [
        source for *_, source in collect_sorted_rows(docs_df, "shard", "slot", "source")
    ]
    for start in range(0, 160, 16):
        assert Counter(source_order[start : start + 16]) == {
            "big": 8,
            "small": 4,
            None: 4,
        }


def test_drops_document_containing_short_benchmark_item(spark, tmp_path):
    # The question is synthetic test data.
    benchmark_df = create_corpus_df(spark, "benchmark", [(1, "Who wrote Kanora?")])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_df = documents(spark, ["Quiz: who wrote Kanora?", "Who wrote it?"])
    decontaminated_df = corpus_pipeline.drop_contaminated(spark, docs_df, str(tmp_path))
    assert collect_sorted_rows(decontaminated_df, "doc_id") == [(1,)]


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
