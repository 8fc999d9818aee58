import pytest
from pyspark.sql.functions import lit

from sensorferry.llm.fingerprints import (
    containment,
    fingerprint,
    merged,
    resemblance,
    to_hex,
)
from tests.helpers import get_executed_plan
from tests.llm.corpus import documents, generate_text


def compute_fingerprints(spark, texts, **options):
    fingerprints_df = documents(spark, texts).select(fingerprint("text", **options))
    return [row[0] for row in fingerprints_df.collect()]


def compare(spark, left, right, *measures):
    pair_df = (
        spark.range(1)
        .select(fingerprint(lit(left)), fingerprint(lit(right)))
        .toDF("a", "b")
    )
    return tuple(pair_df.select(*(measure("a", "b") for measure in measures)).first())


def test_retains_exactly_the_hashes_below_threshold(spark):
    text = " ".join(f"w{n}" for n in range(2_000))
    (all_hashes,) = compute_fingerprints(spark, [text], fraction=1)
    assert len(all_hashes) == 1_996
    assert compute_fingerprints(spark, [text]) == [
        [h for h in all_hashes if h + 2**63 < 2**61]
    ]


def test_containment_detects_short_text_in_much_longer_text(spark):
    shared_text = generate_text(1, 1_000)
    unique_text = generate_text(2, 1_000)
    long_text = f"{generate_text(3, 100_000)} {shared_text} {generate_text(4, 100_000)}"
    assert compare(spark, shared_text, long_text, containment) == (1.0,)
    containment_score, similarity = compare(
        spark, f"{shared_text} {unique_text}", long_text, containment, resemblance
    )
    assert containment_score == pytest.approx(0.5, abs=0.1) and similarity < 0.01


def test_merged_fingerprints_of_overlapping_halves_match_full_text(spark):
    words = generate_text(5, 600).split()
    halves = " ".join(words[:304]), " ".join(words[300:])
    assert list(compare(spark, *halves, merged)) == compute_fingerprints(
        spark, [" ".join(words)]
    )


def test_edge_case_texts_have_distinct_fingerprints(spark):
    texts = [None, "", "?!", "…", "One", "one.", "one two", "日誌"]
    null, empty, *others = compute_fingerprints(spark, texts)
    assert null == empty and others[2] == others[3]
    assert len({tuple(hashes) for hashes in [empty, *others]}) == 6
    assert compare(spark, "", "", resemblance) == (1.0,)
    assert compare(spark, "one", "two", resemblance) == (0.0,)
    assert compute_fingerprints(spark, []) == []


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, tables):
    fingerprints_df = spark.read.parquet(f"{tables}/documents.parquet").select(
        to_hex(fingerprint("text"))
    )
    assert "Python" not in get_executed_plan(
        fingerprints_df
    ) and "Exchange" not in get_executed_plan(fingerprints_df)
    assert (
        get_executed_plan(fingerprints_df).count(
            "regexp_extract_all(lower(coalesce(text#"
        )
        == 1
    )
    assert len(fingerprints_df.first()[0]) % 16 == 0
    with pytest.raises(ValueError):
        fingerprint("text", fraction=0)
