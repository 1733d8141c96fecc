from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reelwise.llm.rows import store
from tests.llm.corpus import EDGE_CASE_ROWS, collect_multiset, make_df, ascii_lower
from tests.llm.test_mixing import compute_redistributed_targets
from tests.llm.test_packing import check_packing_and_get_fill_ratio
from tests.llm.test_simhash import expected_groups, reference_simhash


def run_and_check_stages(spark, docs, data_dir, encode):
    """Validate each stage after the first against its input; return the first stage's output rows."""
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        results.append(
            list(collect_multiset(docs, "doc_id", "text", "source").elements())
        )
    filtered, exact_deduped, near_deduped, mixed = results

    assert sorted(ascii_lower(row[1]) for row in exact_deduped) == sorted(
        {ascii_lower(row[1]) for row in filtered}
    )
    assert {row[0] for row in near_deduped} == {
        group for _, _, group in expected_groups(exact_deduped)
    }
    fingerprints = [reference_simhash(text) for _, text, _ in near_deduped]
    assert all((a ^ b).bit_count() > 3 for a, b in combinations(fingerprints, 2))

    assert set(mixed) <= set(near_deduped) <= set(exact_deduped) <= set(filtered)
    assert 1 < max(Counter(mixed).values()) <= 3
    (sampled_sizes, _), (_, targets) = compute_redistributed_targets(
        mixed
    ), compute_redistributed_targets(near_deduped)
    max_words = max(len((text or "").split()) for _, text, _ in near_deduped)
    assert all(
        abs(sampled_sizes[source] - target) <= max_words / 2
        for source, target in targets.items()
    )
    check_packing_and_get_fill_ratio(
        corpus_pipeline.STAGES[-1][1](spark, docs, data_dir), mixed, encode, 2048
    )
    return filtered


def test_all_stages_on_generated_corpus(spark, medium, encode):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    retained_ids = {row[0] for row in run_and_check_stages(spark, docs, medium, encode)}
    labels = pq.read_table(f"{medium}/labels.parquet").to_pylist()
    assert (
        sum((x["doc_id"] in retained_ids) != x["quality"] for x in labels)
        <= len(labels) / 100
    )


@pytest.fixture
def unlabelled(spark, tmp_path):
    labels = spark.createDataFrame([(None, 0), (1, None)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_all_stages_handle_edge_cases_and_column_name_collisions(
    spark, unlabelled, encode
):
    filtered = run_and_check_stages(
        spark, make_df(spark, EDGE_CASE_ROWS), unlabelled, encode
    )
    assert Counter(filtered) == Counter(EDGE_CASE_ROWS)


def test_empty_input(spark, unlabelled):
    make_df(spark, []).write.parquet(f"{unlabelled}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabelled).collect() == []
