import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from reelwise.llm import queries, svm
from reelwise.llm.arrays import Ragged, lengths_to_offsets
from reelwise.llm.quality import (
    QualityModel,
    fit_quality_model,
    filter_by_quality_score,
    text_features,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    make_df,
    numbered,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, label int"


def corrupt_text(text):
    """Corrupt the text to create a synthetic low-quality test example."""
    return text.upper().replace(" ", "!! ")


TEXTS = [
    corrupt_text(generate_text(n, 60)) if n % 4 == 0 else generate_text(n, 60)
    for n in range(120)
]
TRUE_LABELS = [(n, int(n % 4 > 0)) for n in range(120)]


def scores(spark, model, rows):
    scored_df = make_df(spark, rows).select(model.score(spark, col("text")))
    return [row[0] for row in scored_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    invalid_labels = [(None, 0), (1, None), (2, 7), (500, 0), (500, 1), (900, 1)]
    docs = make_df(
        spark, [*numbered(TEXTS), (500, "undecided " * 9, None), (None, None, None)]
    )
    labels = spark.createDataFrame(
        [*TRUE_LABELS, *TRUE_LABELS, (3, 0), *invalid_labels], LABELS_SCHEMA
    )
    return fit_quality_model(docs, labels, sample_rows=80)


def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path):
    rows = {row.doc_id: row for row in queries.quality_scores(spark, medium).collect()}
    for row in rows.values():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = pq.read_table(f"{medium}/labels.parquet").to_pylist()
    held_out = [label for label in labels if rows[label["doc_id"]].held_out]
    for quality in (0, 1):
        predictions = [
            rows[x["doc_id"]].predicted for x in held_out if x["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.95 * len(predictions) > 0

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    assert {
        row.doc_id: row for row in queries.quality_scores(spark, tmp_path).collect()
    } == rows


def test_log_count_ratios_use_all_labelled_rows_despite_sampling(model):
    features = text_features(pa.array(TEXTS))
    counts = np.zeros((2, len(model.ratios)))
    np.add.at(
        counts, (np.array(TRUE_LABELS)[features.row_numbers(), 1], features.values), 1
    )
    assert model.ratios.any() and (model.ratios == svm.log_count_ratios(counts)).all()


def test_score_depends_only_on_full_text(spark, model):
    rows = [*EDGE_CASE_ROWS, (11, f"{LONG_TEXT} {TEXTS[0]}", "web")]
    actual = scores(spark, model, rows)
    assert all(0 <= score <= 1 for score in actual)
    assert (
        actual
        == scores(spark, model, numbered([text for _, text, _ in rows[::-1]]))[::-1]
    )
    assert actual[3] == actual[4] == actual[5] and actual[-1] < actual[-3]


def test_filter_keeps_high_quality_unseen_documents_with_all_columns(spark, model):
    docs = make_df(
        spark,
        numbered([generate_text(700, 80), corrupt_text(generate_text(701, 80))]) * 2,
    )
    filtered_df = filter_by_quality_score(docs, model)
    assert filtered_df.dtypes == docs.dtypes and collect_multiset(
        filtered_df, "doc_id", "score"
    ) == {(0, "clash"): 2}


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert scores(spark, loaded, numbered(TEXTS)) == scores(
        spark, model, numbered(TEXTS)
    )


@pytest.mark.parametrize(
    "rows, labels, share",
    [
        ([], TRUE_LABELS, 0.5),
        (EDGE_CASE_ROWS, [], 0.5),
        (EDGE_CASE_ROWS, [(1, 1), (3, 1)], 0.75),
    ],
    ids=["no documents", "no labels", "one class"],
)
def test_score_is_constant_when_a_class_is_missing(spark, rows, labels, share):
    model = fit_quality_model(
        make_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert scores(spark, model, EDGE_CASE_ROWS[:5]) == pytest.approx([share] * 5)


def test_fits_two_examples_with_disjoint_features(spark):
    labels = spark.createDataFrame([(1, 1), (3, 0)], LABELS_SCHEMA)
    model = fit_quality_model(make_df(spark, EDGE_CASE_ROWS), labels)
    assert all(0 < score < 1 for score in scores(spark, model, EDGE_CASE_ROWS[:5]))


def test_coordinate_descent_minimises_regularised_hinge_loss():
    rng = random.Random(4)
    rows = [sorted(rng.sample(range(12), 4)) for _ in range(150)]
    labels = np.array([int(sum(row) + rng.gauss(0, 4) > 22) for row in rows])
    features = Ragged(np.concatenate(rows), lengths_to_offsets([4] * len(rows)))
    ratios = np.linspace(-1, 1, 12, dtype=np.float32)

    def objective(params):
        margins = (2 * labels - 1) * (
            svm.margins(features, ratios, params[:-1]) + params[-1]
        )
        return params @ params / 2 + np.maximum(1 - margins, 0).sum()

    fitted = np.append(*svm.fit_linear_svm(features, labels, ratios, cost=1.0))
    perturbed = fitted + np.random.default_rng(0).normal(0, 0.03, (500, 13))
    assert objective(fitted) <= 1.002 * min(map(objective, perturbed))
