"""Test that upserts and streams produce the same tables regardless of batching, replays or interruptions."""

from contextlib import contextmanager

import pytest

from ratewright.plans import ingest, ingest_sql
from ratewright.sources import storage
from ratewright.sources.tables import MAX_CHANGE_SETS, Table
from ratewright.streaming import claims, claims_sql, feed
from tests import books
from tests.compare import assert_same_rows, to_sorted_pandas, output, run_sql


@contextmanager
def stopping_before_completion_of(table: str):
    """Simulate a job failure after the table's files are written but before the version is committed."""
    original_write_text = storage.write_text

    def write_or_fail(spark, path, text):
        if f"/{table}/v" in path:
            raise OSError("stopped by the test")
        original_write_text(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(storage, "write_text", write_or_fail)
        yield


def test_batched_late_replayed_and_interrupted_updates_match_full_rebuild(
    spark, odd_book, tmp_path
):
    tables = books.edge_case_tables()
    output_dir = tmp_path / "store"
    updates = sorted(tables["claim_updates"], key=lambda update: update["changed_at"])
    early_dir, late_dir, middle_dir = (
        books.write(tmp_path / name, **tables | {"claim_updates": batch})
        for name, batch in {
            "early": updates[:100],
            "late": updates[380:],
            "middle": updates[100:380],
        }.items()
    )
    ingest.policy_master_refresh(spark, early_dir, output_dir=output_dir)
    with stopping_before_completion_of("current_claims"):
        ingest.claim_updates_upsert(spark, late_dir, output_dir=output_dir)
    committed_df = output(spark, output_dir, "current_claims").drop(
        "update_id", "previous_policy_id"
    )
    assert_same_rows(committed_df, run_sql(early_dir, ingest_sql.CLAIM_UPDATES_UPSERT))
    with stopping_before_completion_of("policy_totals"):
        ingest.policy_master_refresh(spark, late_dir, output_dir=output_dir)
    for input_dir in (middle_dir, early_dir):
        totals_df = ingest.policy_master_refresh(
            spark, input_dir, output_dir=output_dir
        )
        assert_same_rows(totals_df, run_sql(odd_book, ingest_sql.POLICY_MASTER_REFRESH))
    merged_df = ingest.claim_updates_upsert(spark, odd_book, output_dir=output_dir)
    assert_same_rows(merged_df, run_sql(odd_book, ingest_sql.CLAIM_UPDATES_UPSERT))


def test_refreshed_totals_reflect_added_removed_and_repriced_policies(spark, tmp_path):
    tables = books.edge_case_tables()
    repriced_policies = [
        policy | {"annual_premium": 123.0} for policy in tables["policies"][50:]
    ]
    for name, policies in {
        "before": tables["policies"][:-50],
        "after": repriced_policies,
    }.items():
        input_dir = books.write(tmp_path / name, **tables | {"policies": policies})
        totals_df = ingest.policy_master_refresh(
            spark, input_dir, output_dir=tmp_path / "store"
        )
    assert_same_rows(totals_df, run_sql(input_dir, ingest_sql.POLICY_MASTER_REFRESH))


def test_long_running_stream_compacts_history_and_avoids_shuffling_it(
    spark, spark_settings, tmp_path
):
    spark_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    latest_table = Table(spark, tmp_path / "latest")
    received_table = Table(spark, tmp_path / "received")
    for version in range(1, 101):
        batch_df = spark.range(100 * version, 100 * version + 100, numPartitions=1)
        if version % 11:
            received_table.add(batch_df, version)
        else:
            feed.ingest_batch(batch_df, "id", latest_table, received_table, version)
    assert (
        len(received_table.folders()) <= MAX_CHANGE_SETS
        and received_table.read().count() == 10_000
    )
    overlapping_batch_df = spark.range(10_100, 10_200).union(spark.range(107, 108))
    seen_keys_df = feed.find_seen_keys(overlapping_batch_df, "id", received_table)
    assert seen_keys_df.collect() == [(107,)] and not any(
        str(tmp_path) in path for path in seen_keys_df.inputFiles()
    )
    assert (
        feed.ingest_batch(
            overlapping_batch_df, "id", latest_table, received_table, 101
        ).new.count()
        == 100
    )


@pytest.mark.parametrize(
    ("name", "source", "table"),
    [
        ("stream_claim_enrichment", "claims", "enriched_claims"),
        ("stream_policy_totals", "claims", "running_policy_totals"),
        ("stream_monthly_fraud_rate", "claims", "monthly_fraud_rates"),
        ("stream_claim_checks", "claim_updates", "daily_update_checks"),
        ("stream_fraud_alerts", "claim_updates", "fraud_alerts"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_book, tmp_path, monkeypatch, name, source, table
):
    monkeypatch.setattr(feed, "MAX_FILES_PER_BATCH", 2)
    job = getattr(claims, name)
    tables = books.edge_case_tables()
    output_dir = tmp_path / "out"
    midpoint = len(tables[source]) // 2
    input_dir = books.write(tmp_path, **tables | {source: tables[source][:midpoint]})
    job(spark, input_dir, output_dir=output_dir)

    books.write(tmp_path, **{source: tables[source][midpoint:]})
    with stopping_before_completion_of(table):
        job(spark, input_dir, output_dir=output_dir)
    job(spark, input_dir, output_dir=output_dir)
    # Delete the checkpoint commit so Spark replays the last batch even though all its tables were written.
    for commit_file in (
        output_dir / table / "progress" / "checkpoint" / "commits"
    ).glob("*3*"):
        commit_file.unlink()
    assert_same_rows(
        job(spark, input_dir, output_dir=output_dir),
        run_sql(odd_book, getattr(claims_sql, name.upper())),
    )


def test_failed_updates_are_recorded_once_regardless_of_time_zone(
    spark, spark_settings, odd_book, tmp_path
):
    spark_settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    daily_checks = claims.stream_claim_checks(
        spark, odd_book, output_dir=tmp_path
    ).toArrow()
    assert_same_rows(daily_checks, run_sql(odd_book, claims_sql.STREAM_CLAIM_CHECKS))
    failed_updates = to_sorted_pandas(output(spark, tmp_path, "failed_updates"))
    assert failed_updates["update_id"].is_unique
    reason_counts = (
        failed_updates["reasons"].explode().value_counts(dropna=False).to_dict()
    )
    assert (
        reason_counts
        == to_sorted_pandas(daily_checks)[["unknown_policy", "negative_amount"]]
        .sum()
        .to_dict()
    )
