from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from ratewright.errors import MissingSourceError, SettingsError
from ratewright.sources import scratch, storage, tables
from ratewright.sources.tables import Table
from tests import books
from tests.compare import assert_same_rows


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    with pytest.raises(MissingSourceError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('stopped')) AS id")
        )
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == table.read().count() == 5


def test_adding_same_version_is_idempotent(spark, tmp_path):
    table = Table(spark, tmp_path)
    for version in (1, 2, 2):
        table.add(spark.range(3), version)
    assert (table.version(), table.read().count()) == (2, 6)


def test_upserts_keep_latest_row_and_are_compacted_periodically(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 3)
    table = Table(spark, tmp_path, key="id")
    expected = {}
    for step in range(6):
        table.add(spark.range(step, step + 3).selectExpr(f"{step} AS step", "id"))
        expected |= dict.fromkeys(range(step, step + 3), step)
        assert sorted((row.id, row.step) for row in table.read().collect()) == sorted(
            expected.items()
        )
    assert len(table.superseded()) == 4
    assert table.changes_after(1).count() == 12
    assert_same_rows(Table(spark, tmp_path).read(), table.read())


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        *books.REGIONS,
        "NA",
        " ",
        '"',
        "\\",
        "#",
        "a\r\nb",
        "a\rb",
        "\n",
        '\\"',
    ]
    rows = [(text, 0.1 * index, index % 2 == 0) for index, text in enumerate(texts)] + [
        (None, None, None)
    ]
    df = scratch.small_table(spark, rows, "text string, number double, truth boolean")
    assert_same_rows(
        Table(spark, tmp_path, file_format="csv").replace(df), df, tolerance=0
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cleanup_removes_only_files_created_inside_context(spark):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.cleaned_up(spark):
        files = scratch.materialize(spark.range(3)).inputFiles()
    assert not any(storage.exists(spark, path) for path in files)
    assert existing_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(cluster_session)
