from martlet.llm.__main__ import STEPS, main
from martlet.operators.frames import literal_rows
from tests.llm.corpora import column, make_documents_df, junk, prose


def test_every_step_reads_input_table_and_writes_output_directory(spark, tmp_path):
    executed_steps = set()

    def run_step(step, source, *options):
        executed_steps.add(step)
        main([step, f"{tmp_path}/{source}", f"{tmp_path}/{step}", *options])
        return None if step == "archive" else spark.read.parquet(f"{tmp_path}/{step}")

    # The email address and the secret are fake test values.
    sensitive_text = f"{prose(4)} kim@example.org secret=made-up-value"
    texts = [prose(0), prose(0), junk(0), prose(3), sensitive_text]
    make_documents_df(spark, texts).write.parquet(f"{tmp_path}/raw")
    rows = [(3, prose(3), 1, "http://example.com", "<p>"), (2, None, 0, None, None)]
    aux_df = literal_rows(
        spark, rows, "id long, text string, quality int, url string, html string"
    )
    id_columns = dict.fromkeys(["doc_id", "item_id", "page_id"], aux_df.id)
    aux_df.withColumns(id_columns).write.parquet(aux_path := f"{tmp_path}/others")

    assert column(run_step("score", "raw", "--labels", aux_path), "predicted") == [
        1,
        1,
        0,
        1,
        1,
    ]
    assert column(run_step("cut-repeats", "raw"), "n_removed") == [200, 200, 0, 0, 0]
    assert column(run_step("filter", "raw"), "doc_id") == [0, 1, 3, 4]
    assert column(run_step("deduplicate", "filter"), "doc_id") == [0, 3, 4]
    assert column(
        run_step("decontaminate", "deduplicate", "--benchmark", aux_path), "doc_id"
    ) == [0, 4]
    run_step("redact-personal-data", "decontaminate")
    redacted = column(run_step("redact-secrets", "redact-personal-data"), "text")
    assert redacted == [prose(0), f"{prose(4)} [EMAIL] [ASSIGN]"]
    assert sorted(
        column(run_step("shard", "redact-secrets", "--shards", "2"), "shard")
    ) == [0, 1]
    assert all(column(run_step("tokenize", "shard"), "token_ids"))
    run_step("archive", "others")
    assert sorted(row.payload for row in run_step("extract", "archive").collect()) == [
        b"",
        b"<p>",
    ]
    assert executed_steps == set(STEPS)
