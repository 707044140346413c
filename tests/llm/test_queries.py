"""Test the corpus jobs on the sample tables against reference SQL and ground truth derived from the tables."""

import os
import zlib
from pathlib import Path

import pytest
from panelcast.llm import queries
from tests.helpers import collect_sorted_tuples
from tests.sql_check import connect_duckdb


def test_detects_toxicity_in_held_out_documents(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    conn = connect_duckdb(data_dir)
    conn.register("scores", queries.toxicity_scores(spark, data_dir).toArrow())
    positive_rate_sql = "SELECT avg(predicted) FROM scores JOIN labels USING (doc_id) WHERE held_out GROUP BY toxic"
    (false_positive_rate,), (true_positive_rate,) = conn.sql(
        f"{positive_rate_sql} ORDER BY toxic"
    ).fetchall()
    assert false_positive_rate < 0.01 and true_positive_rate > 0.75


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    assert (scores.n_known == scores.n_tokens)[~scores.held_out].all()
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


@pytest.mark.parametrize(
    "job, holds_for_later_copies",
    [
        (
            queries.near_duplicate_documents,
            "component_id < doc_id AND fingerprint SIMILAR TO '[0-9a-f]{16}'",
        ),
        (queries.repeated_lines, "n_removed = n_lines"),
    ],
)
def test_detects_exact_duplicates(spark, sample_dir, job, holds_for_later_copies):
    conn = connect_duckdb(sample_dir)
    conn.register("result", job(spark, sample_dir).toArrow())
    duplicates_sql = "SELECT doc_id FROM documents QUALIFY doc_id > min(doc_id) OVER (PARTITION BY text)"
    predicate_results = conn.sql(
        f"SELECT DISTINCT {holds_for_later_copies} FROM ({duplicates_sql}) LEFT JOIN result USING (doc_id)"
    )
    assert predicate_results.fetchall() == [(True,)]
