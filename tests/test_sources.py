from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martlet.operators.frames import literal_rows
from martlet.operators.iteration import iterate
from martlet.schemas import PAYMENTS
from martlet.sources import files, scratch
from martlet.sources.raw import CatalogData, RawData, SourceSchemaError
from martlet.sources.warehouse import MissingTableError
from tests.support.compare import assert_same_rows, rows_of
from tests.support.faults import stopped_before_commit_of


class TestStoredTables:
    def test_tables_are_compressed_with_zstd(self, spark, warehouse):
        df = spark.range(4).withColumn("day", F.lit(date(2024, 1, 1)))
        warehouse.table("whole").replace(df)
        warehouse.table("by_day").replace_partitions(df, "day")
        footers = map(pq.read_metadata, Path(warehouse.root).rglob("*.parquet"))
        codecs = {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        assert codecs == {"ZSTD"}

    def test_failed_write_preserves_previous_rows(self, spark, warehouse):
        table = warehouse.table("numbers")
        table.replace(spark.range(2))
        with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
            table.replace(spark.range(9).select((1 / (F.col("id") - 8)).alias("id")))
        with stopped_before_commit_of("numbers"):
            table.replace(spark.range(5))
        assert rows_of(table.read()) == [(0,), (1,)]

    def test_table_can_be_overwritten_from_its_own_snapshot(self, spark, warehouse):
        snapshot_df = warehouse.store("numbers", spark.range(2))
        assert rows_of(warehouse.store("numbers", snapshot_df.filter("id > 0"))) == [
            (1,)
        ]
        assert snapshot_df.count() == 2

    def test_append_is_idempotent_per_tag(self, spark, warehouse):
        table = warehouse.table("numbers")
        for batch_id in (1, 2, 2):
            table.append(spark.range(batch_id), tag=f"batch {batch_id}")
        assert [df.count() for df in table.read_last_write()] == [1, 2]

    def test_compaction_preserves_rows_and_rarely_rewrites_oldest_folder(
        self, spark, warehouse
    ):
        table = warehouse.table("numbers")
        oldest_folders = set()
        for batch_id in range(14):
            table.append(
                spark.range(batch_id, batch_id + 1), f"batch {batch_id}", max_folders=4
            )
            assert len(table.data_folders()) <= 4
            oldest_folders.add(table.data_folders()[0])
        previous_rows, appended_rows = map(rows_of, table.read_last_write())
        assert (previous_rows, appended_rows) == (
            [(batch_id,) for batch_id in range(13)],
            [(13,)],
        )
        assert len(oldest_folders) <= 3

    def test_append_rejects_schema_mismatch(self, spark, warehouse):
        warehouse.store("numbers", spark.range(1))
        with pytest.raises(ValueError, match="Cannot add rows"):
            warehouse.table("numbers").append(spark.range(1).toDF("other"))

    def test_only_specified_partitions_are_replaced_or_cleared(self, spark, warehouse):
        may = date(2020, 5, 1)
        june = date(2020, 6, 1)
        schema = "id int, month date"
        table = warehouse.table("monthly")
        initial_df = literal_rows(spark, [(1, may), (2, june), (3, None)], schema)
        table.replace_partitions(initial_df, "month")
        table.replace_partitions(
            literal_rows(spark, [(4, june)], schema), "month", [june, None]
        )
        assert rows_of(table.read()) == [(1, may), (4, june)]

    def test_obsolete_folders_exclude_current_and_uncommitted_data(
        self, spark, warehouse
    ):
        table = warehouse.table("numbers")
        table.replace(spark.range(1))
        replaced_folders = table.data_folders()
        table.replace(spark.range(2))
        table.append(spark.range(3))
        with stopped_before_commit_of("numbers"):
            table.append(spark.range(4))
        assert table.obsolete_folders() == replaced_folders
        assert [int(Path(path).stem) for path in table.obsolete_commits()] == [1, 2]

    def test_missing_table_error_includes_path(self, warehouse):
        with pytest.raises(MissingTableError, match="warehouse/absent"):
            warehouse.read("absent")

    def test_commit_file_cannot_be_overwritten(self, spark, tmp_path):
        files.write_new_text(spark, f"{tmp_path}/1.json", "first")
        with pytest.raises(FileExistsError):
            files.write_new_text(spark, f"{tmp_path}/1.json", "second")
        assert files.read_text(spark, f"{tmp_path}/1.json") == "first"

    def test_compaction_preserves_upserts_and_deletes(self, spark, warehouse):
        table, expected = warehouse.table("keyed"), {}
        for batch in (
            {1: "a", 2: "b"},
            {1: None, 3: "c"},
            {2: "B"},
            {1: "back"},
            {3: None},
        ):
            batch_df = literal_rows(spark, batch.items(), "id int, text string")
            table.upsert(batch_df, ["id"], remove=F.col("text").isNull(), max_folders=3)
            expected = {key: text for key, text in (expected | batch).items() if text}
            assert rows_of(table.read()) == sorted(expected.items())
            assert len(table.data_folders()) <= 3

    def test_small_upserts_do_not_rewrite_large_table(self, spark, warehouse):
        table = warehouse.table("keyed")
        table.upsert(
            spark.range(100_000).selectExpr("id", "md5(string(id)) AS text"), ["id"]
        )
        [base_folder] = table.data_folders()
        for key in range(7):
            update_df = literal_rows(spark, [(key, "new")], "id long, text string")
            table.upsert(update_df, ["id"], remove=F.col("id") % 2 == 0, max_folders=3)
        assert table.data_folders()[0] == base_folder
        assert rows_of(table.read().filter("id < 7")) == [
            (1, "new"),
            (3, "new"),
            (5, "new"),
        ]

    def test_replace_keys_rewrites_only_files_with_matching_keys(
        self, spark, warehouse
    ):
        df = spark.range(0, 8, 1, 4).selectExpr("nullif(id, 0) AS id")
        table = warehouse.table("numbers")
        old_files = warehouse.store("numbers", df).inputFiles()
        for keys, rows in [([None], [10]), ([], []), ([7, 10], [7, 7])]:
            table.replace_keys(
                *(literal_rows(spark, zip(ids), "id long") for ids in (keys, rows))
            )
        assert rows_of(table.read()) == [(key,) for key in (1, 2, 3, 4, 5, 6, 7, 7)]
        assert len(set(old_files) & set(table.read().inputFiles())) == 2

    def test_commits_are_listed_only_after_external_write(
        self, spark, warehouse, monkeypatch
    ):
        table = warehouse.table("numbers")
        table.replace(spark.range(1))
        warehouse.store("numbers", spark.range(2))
        assert table.read().count() == 2
        monkeypatch.delattr(files, "last_match")
        table.append(spark.range(3))
        assert table.read().count() == 5


class TestInputs:
    def test_missing_source_error_includes_file_name(self, spark, tmp_path):
        with pytest.raises(MissingTableError, match="raw_sellers.parquet"):
            RawData(spark, str(tmp_path)).verify(["raw_sellers"])

    def test_schema_error_lists_missing_and_mistyped_columns(
        self, spark, small, tmp_path
    ):
        sellers_df = small.sellers.drop("seller_city").withColumn(
            "seller_state", F.lit(1)
        )
        sellers_df.write.parquet(f"{tmp_path}/raw_sellers.parquet")
        with pytest.raises(
            SourceSchemaError, match="seller_city .* missing.*seller_state .* int"
        ):
            RawData(spark, str(tmp_path)).verify(["raw_sellers"])

    def test_catalog_columns_are_renamed_and_cast(self, spark, small):
        spark.sql("CREATE DATABASE landing")
        string_df = small.payments.select(
            *(F.col(name).cast("string") for name in PAYMENTS.names)
        )
        string_df.withColumnRenamed("payment_value", "amount").write.saveAsTable(
            "landing.payments"
        )

        renames = {"amount": "payment_value"}
        assert_same_rows(
            CatalogData(spark, "landing", renames).payments, small.payments
        )
        with pytest.raises(SourceSchemaError, match="payment_value"):
            CatalogData(spark, "landing").verify(["raw_payments"])
        with pytest.raises(MissingTableError, match="landing.orders"):
            CatalogData(spark, "landing").verify(["raw_orders"])


class TestScratch:
    def test_materialize_writes_to_shared_folder_and_cleans_up_on_scope_exit(
        self, spark
    ):
        with scratch.scratch_scope(spark):
            materialized_df = scratch.materialize(spark.range(3))
            paths = [
                Path(uri.removeprefix("file://"))
                for uri in materialized_df.inputFiles()
            ]
            shared_folder = scratch.get_shared_folder(spark).removeprefix("file:")
            assert materialized_df.count() == 3
            assert all(path.is_relative_to(shared_folder) for path in paths)
        assert not any(path.exists() for path in paths)

    @pytest.mark.parametrize(
        ("rows", "is_fetched"), [(0, True), (3, True), (4, False), (9, False)]
    )
    def test_collects_only_small_results_and_never_truncates(
        self, spark, rows, is_fetched
    ):
        materialized_df = scratch.materialize_small(spark.range(rows), max_rows=3)
        assert (materialized_df.count(), materialized_df.isLocal()) == (
            rows,
            is_fetched,
        )

    def test_result_above_max_rows_is_computed_only_once(self, spark):
        row_count = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                row_count.add(len(batch))
                yield batch

        totals_df = (
            spark.range(50).mapInArrow(count_rows, "id long").groupBy("id").count()
        )
        assert (
            scratch.materialize_small(totals_df, max_rows=3).count()
            == row_count.value
            == 50
        )

    def test_iterate_retains_only_latest_checkpoint(self, spark):
        with scratch.scratch_scope(spark):
            result_df = iterate(
                spark.range(1), lambda df: df.selectExpr("id + 1 AS id"), 18
            )
            scope_folder = Path(
                result_df.inputFiles()[0].removeprefix("file://")
            ).parents[2]
            assert (rows_of(result_df), len(list(scope_folder.iterdir()))) == (
                [(18,)],
                1,
            )

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
