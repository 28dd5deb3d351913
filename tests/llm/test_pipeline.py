from collections import Counter
from itertools import pairwise

import corpus_pipeline
from ratewright.llm import stages
from ratewright.sources.scratch import small_table
from tests.llm import corpus


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [(n, corpus.random_text(n, 120)) for n in range(100, 130)]
    # Dummy password, used only for this test.
    text_with_secret = corpus.random_text(202, 90) + " passwd=x7Gq2mZk"
    dirty_rows = [
        (200, clean_rows[0][1] + " more"),
        (201, corpus.random_text(500, 40)),
        (202, text_with_secret),
    ]
    documents_df = corpus.documents(
        spark, clean_rows + dirty_rows + corpus.edge_case_rows()
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = small_table(
        spark, [(1, corpus.random_text(500, 20))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    input_id_counts = []

    def spy_on(stage: stages.Stage) -> stages.Stage:
        def run(spark, input_df, source_dir):
            assert input_df.columns == documents_df.columns
            input_id_counts.append(
                Counter(row.doc_id for row in input_df.select("doc_id").collect())
            )
            return stage(spark, input_df, source_dir)

        return run

    spied_stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    output_rows = stages.run_stages(spark, spied_stages, str(tmp_path)).collect()
    dropped_ids = [set(before - after) for before, after in pairwise(input_id_counts)]
    assert dropped_ids == [{1, 2, 3, 4}, {6, 200}, {201}, set()]
    corpus.assert_extra_columns_preserved(output_rows)
    texts = {row.doc_id: row.text for row in output_rows}
    assert texts[202].endswith(" passwd=[SECRET]") and all(
        texts[doc_id] == text for doc_id, text in clean_rows
    )
    assert Counter(row.doc_id for row in output_rows)[100] == 2


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    corpus.documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    small_table(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
