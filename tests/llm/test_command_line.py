import pytest

from ratewright import cli
from ratewright.llm import jobs
from tests.compare import output


@pytest.mark.parametrize(
    ("arguments", "rows"),
    [
        (["formatted_conversations", "--learn-closing"], 20),
        (["document_fingerprints"], 200),
    ],
)
def test_corpus_job_writes_all_result_rows(
    spark, small_book, tmp_path, arguments, rows
):
    assert (
        cli.main(
            [*arguments, small_book, "--result", str(tmp_path / "result")],
            modules=[jobs],
        )
        == 0
    )
    assert output(spark, tmp_path, "result").count() == rows
