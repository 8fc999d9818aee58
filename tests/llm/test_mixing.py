import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorferry.llm import queries
from sensorferry.llm.mixing import damped_weights, earliest_deadline_first, mix_sources
from sensorferry.session import overridden
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_corpus_df,
    with_conflicting_columns,
)


def create_documents_by_source(spark, sizes):
    sources = [name for name, size in sizes.items() for _ in range(size)]
    return create_corpus_df(
        spark, "documents", ((n, "", None, name) for n, name in enumerate(sources))
    )


def assert_proportional_to_weights(sequence, weights):
    counts, total = Counter(), sum(weights.values())
    for step, source in enumerate(sequence, 1):
        counts[source] += 1
        assert all(
            abs(counts[name] - Fraction(step * w, total)) < 1
            for name, w in weights.items()
        )


@settings(max_examples=100, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_schedule_keeps_each_source_within_one_block_of_target(quotas):
    schedule = earliest_deadline_first(quotas)
    assignments = sorted(
        (step, source) for source, steps in enumerate(schedule) for step in steps
    )
    assert [step for step, _ in assignments] == list(range(sum(quotas)))
    assert_proportional_to_weights(
        [source for _, source in assignments], dict(enumerate(quotas))
    )


def test_mix_follows_weights_until_a_source_is_exhausted(spark):
    docs_df = create_documents_by_source(spark, {"web": 900, "books": 90, None: 300})
    rows = mix_sources(
        docs_df, {"web": 0.5, "books": 0.3, None: 0.2}, block_size=3
    ).collect()
    selected = sorted((row for row in rows if row.in_mix), key=lambda row: row.position)
    assert len(rows) == 1_290
    assert [row.position for row in selected] == list(range(300))
    assert Counter(row.source for row in selected) == {
        "web": 150,
        "books": 90,
        None: 60,
    }
    assert_proportional_to_weights(
        [row.source for row in selected[::3]], {"web": 5, "books": 3, None: 2}
    )
    assert all(row.release <= row.step < row.deadline for row in rows)


def test_small_source_is_fully_retained_alongside_large_sources(spark):
    sizes = {**{str(n): 5_000 for n in range(20)}, "20": 19}
    docs_df = spark.range(100_019).selectExpr(
        "id AS doc_id", "string(id div 5000) AS source"
    )
    mixed_df = mix_sources(docs_df, damped_weights(sizes)).filter("in_mix")
    assert dict(mixed_df.groupBy("source").count().collect()) == sizes


def test_long_tailed_sources_stay_within_one_block_of_target(spark):
    weights = {str(n): 30_011 // n**4 for n in range(1, 13)}
    mixed_df = mix_sources(
        create_documents_by_source(spark, weights), weights, block_size=1
    )
    order = collect_sorted_rows(mixed_df.filter("in_mix"), "position", "source")
    assert_proportional_to_weights([source for _, source in order], weights)
    names = sorted(weights)
    schedule = earliest_deadline_first([weights[name] for name in names])
    assert order == sorted(
        (step, name) for name, steps in zip(names, schedule) for step in steps
    )


def test_range_partitioned_schedule_matches_sequential_schedule(spark, monkeypatch):
    monkeypatch.setattr("sensorferry.llm.scheduling._EVENTS_PER_RANGE", 64)
    sizes = {"a": 900, "b": 300, "c": 700, "d": 40, "e": 9, "f": 3}
    weights = dict(zip(sizes, [math.pi, math.e, 2**0.5, 0.1 / 3, 0.01 / 7, 0.001 / 9]))
    rows = mix_sources(
        create_documents_by_source(spark, sizes), weights, block_size=1
    ).collect()
    total_weight = sum(Fraction(str(weight)) for weight in weights.values())
    used_steps = set()
    for row in sorted(rows, key=lambda row: (row.deadline, row.source)):
        period = total_weight / Fraction(str(weights[row.source]))
        assert row.release == math.floor(row.block * period)
        assert row.deadline == math.ceil((row.block + 1) * period)
        assert row.step == next(
            step for step in range(row.release, row.deadline) if step not in used_steps
        )
        used_steps.add(row.step)
    assert len(used_steps) == sum(sizes.values())


def test_order_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_documents_by_source(spark, {"a": 200, "b": 100})
    weights = {"a": 2, "b": 1}
    expected = collect_sorted_rows(mix_sources(docs_df, weights), "doc_id", "position")
    with overridden(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            collect_sorted_rows(
                mix_sources(docs_df.repartition(5), weights), "doc_id", "position"
            )
            == expected
        )
    assert (
        collect_sorted_rows(mix_sources(docs_df, weights, seed=1), "doc_id", "position")
        != expected
    )


def test_source_with_negligible_weight_does_not_truncate_mix(spark):
    mixed_df = mix_sources(
        create_documents_by_source(spark, {"a": 40}), {"a": 1, "absent": 1e-9}
    )
    assert mixed_df.filter("in_mix").count() == 40


def test_damping_applies_only_to_large_sources():
    assert damped_weights({"a": 1, "b": 100, None: 400}) == {
        "a": 1,
        "b": 100,
        None: 200,
    }
    assert damped_weights({}) == {}


def test_handles_edge_case_rows_and_empty_tables(spark):
    rows = [(1, "x" * 10**6, None, "a")] * 2 + [
        (None, None, None, "a"),
        (1, "", None, "a"),
    ]
    docs_df = create_corpus_df(
        spark,
        "documents",
        rows + [(2, "", None, "unlisted"), (3, "", None, "off"), (4,)],
    )
    mixed_df = mix_sources(with_conflicting_columns(docs_df), {"a": 1, "off": 0})
    assert collect_sorted_rows(mixed_df, "position") == [(None,)] * 3 + [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    assert_conflicting_columns_preserved(mixed_df, replaced=["weight"])
    assert mix_sources(create_documents_by_source(spark, {}), {}).count() == 0
    with pytest.raises(ValueError):
        mix_sources(docs_df, {"a": -1})


def test_report_covers_all_documents_without_python_udf_or_text_scan(spark, tables):
    report_df = queries.source_mixing(spark, tables)
    assert not any(
        keyword in get_executed_plan(report_df)
        for keyword in ("Python", "text", "SinglePartition")
    )
    assert report_df.select("doc_id").distinct().count() == report_df.count() == 1_000
