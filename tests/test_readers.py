"""Test that readers neither alter nor lose data, regardless of how the input is split into files."""

import gzip

from ratewright.plans import ingest
from ratewright.sources import schemas
from ratewright.sources.readers import count_cast_failures, read_dataset
from tests.compare import output


def write_files(directory, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(directory)


def test_reads_csv_files_with_different_column_order_and_names(spark, tmp_path):
    files = {
        "a.csv": "claim_id,claim_amount,fraud_label,note\n1,100,0,7\n",
        "b +%.csv": "fraud_label,note,claim_id,claim_cost\n1,seven,2,200\n",
        "c.csv.gz": "claim_amount,claim_id\nmuch,3\nNA,4\n",
        "empty.csv": "",
    }
    input_dir = write_files(tmp_path / "in box", files)
    claims = read_dataset(spark, input_dir, declared=schemas.CLAIMS)
    actual = sorted(
        claims.select("claim_id", "claim_amount", "fraud_label", "note").collect()
    )
    assert actual == [
        (1, 100, 0, "7"),
        (2, 200, 1, "seven"),
        (3, None, None, None),
        (4, None, None, None),
    ]
    assert count_cast_failures(spark, input_dir, schemas.CLAIMS) == {"claim_amount": 1}


def test_canonical_column_name_takes_precedence_over_aliases(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {"a.csv": "fraud_flag,fraud_label,delay,claim_report_delay_days\n1,0,9,2\n"},
    )
    row = read_dataset(spark, input_dir, declared=schemas.CLAIMS).first()
    assert row.asDict() == {
        "fraud_flag": 1,
        "fraud_label": 0,
        "delay": 9,
        "claim_report_delay_days": 2,
    }


def test_large_csv_is_splittable_when_multiline_is_disabled(
    spark, spark_settings, tmp_path
):
    input_dir = write_files(
        tmp_path, {"a.csv": "claim_id\n" + "".join(f"{key}\n" for key in range(10_000))}
    )
    spark_settings(
        {
            "spark.ratewright.csv.multiLine": "false",
            "spark.sql.files.maxPartitionBytes": "10000",
        }
    )
    claims = read_dataset(spark, input_dir, declared=schemas.CLAIMS)
    assert (
        claims.rdd.getNumPartitions() > 3
        and claims.distinct().count() == claims.count() == 10_000
    )


def test_ingest_loads_or_reports_every_file(spark, tmp_path):
    csv_text = "policy_id,premium\n1,100\n"
    input_dir = write_files(
        tmp_path / "in",
        {
            "a.csv": csv_text,
            "_b.csv": csv_text,
            "_north/c[1].csv": csv_text,
            "empty.csv": "",
        },
    )
    loaded_df = ingest.policy_files_ingest(
        spark, input_dir, output_dir=tmp_path, loose_files=True
    )
    result_dfs = [
        loaded_df,
        *(
            output(spark, tmp_path, f"{status}_policy_files")
            for status in ("skipped", "refused")
        ),
    ]
    actual = [{row.file_name for row in df.collect()} for df in result_dfs]
    assert actual == [{"a.csv", "_north/c[1].csv"}, {"_b.csv"}, {"empty.csv"}]
    hidden_only_dir = write_files(tmp_path / "hidden", {"_b.csv": csv_text})
    assert ingest.claim_files_ingest(spark, hidden_only_dir, loose_files=True).isEmpty()
