"""Test published tables, the shared scratch folder and the model store."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from priceloom.plans import midyear, models, monitoring, promotions
from priceloom.runtime.scratch import materialize, get_shared_folder, temporary_tables
from priceloom.schemas import EXAMPLE_COLUMNS, SchemaMismatch
from priceloom.sources.journal import ConcurrentWriteError
from priceloom.sources.model_store import ModelStore
from priceloom.sources.published import KeyedTable, PublishedTable, ScreenedTable
from priceloom.sources.warehouse import Warehouse
from tests.comparison import assert_same_table
from tests.tables import (
    NOW,
    make_list_price_model,
    make_product,
    make_promotion,
    random_model,
    make_saved_model,
)


def read_sorted_ids(table):
    return sorted(row.id for row in table.read().collect())


def test_failed_write_preserves_previous_version(spark, out):
    PublishedTable(spark, out).replace(spark.range(3), source="first")
    failing_df = spark.range(100).withColumn(
        "id", F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error("no"))
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        PublishedTable(spark, out).replace(failing_df, source="second")
    table = PublishedTable(spark, out)
    assert (read_sorted_ids(table), table.version, table.notes) == (
        [0, 1, 2],
        1,
        {"source": "first"},
    )


def test_replace_supports_query_on_same_table(spark, out):
    table = PublishedTable(spark, out)
    table.append(spark.range(2))
    table.append(spark.range(5, 6))
    table.replace(table.read().select((F.col("id") + 1).alias("id")))
    assert read_sorted_ids(table) == [1, 2, 6]


def test_repeated_appends_are_compacted(spark, out, monkeypatch):
    monkeypatch.setattr("priceloom.sources.published.FOLDERS_PER_MERGE", 3)
    for version in range(11):
        table = PublishedTable(spark, out)
        assert table.version == version
        table.append(spark.range(version, version + 1, numPartitions=1))
    assert (read_sorted_ids(table), len(table.folders)) == (list(range(11)), 3)
    assert (
        table.read_last_write().collect(),
        table.read_before_last_write().count(),
    ) == ([(10,)], 10)


def test_second_concurrent_writer_fails(spark, out):
    first_writer = PublishedTable(spark, out)
    second_writer = PublishedTable(spark, out)
    first_writer.replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(spark.range(9))
    assert read_sorted_ids(PublishedTable(spark, out)) == [0]


def test_reading_unpublished_table_raises_file_not_found(spark, out):
    with pytest.raises(FileNotFoundError, match="no table has been published"):
        PublishedTable(spark, out).read()


def test_upserts_survive_compaction(spark, out):
    table = KeyedTable(spark, out, ["id"], max_changes=2)
    expected = {}
    for batch_id in range(5):
        table.upsert(
            spark.range(batch_id, batch_id + 3).withColumn("turn", F.lit(batch_id))
        )
        expected |= dict.fromkeys(range(batch_id, batch_id + 3), batch_id)
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert len(table.folders) <= 3


def test_materialize_uses_shared_folder_and_only_temporary_tables_are_deleted(spark):
    retained_df = materialize(spark.range(3))
    with temporary_tables():
        temp_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            temp_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and temp_file.exists()
        )
    assert not temp_file.exists()
    assert retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_audit_reports_missing_columns_and_type_mismatches(spark, shop):
    data_dir = shop()
    pq.write_table(
        pa.Table.from_pylist([make_product(1, user_id="one")]).drop("cost_price"),
        f"{data_dir}/products.parquet",
    )
    with pytest.raises(
        SchemaMismatch,
        match="user_id should be bigint but is string; cost_price .* is missing",
    ):
        monitoring.audit_pricing_inputs(spark, data_dir)


def test_highest_model_version_is_current_and_versions_are_immutable(spark, shop, out):
    exported_model, latest_model, out_of_order_model, conflicting_model = map(
        random_model, range(4)
    )
    store = ModelStore(
        Warehouse(
            spark, shop(saved_models=[make_saved_model(exported_model, "0000", 5)]), out
        )
    )
    store.save(latest_model, "0000", 2**40)
    store.save(out_of_order_model, "0000", 7)
    store.save(conflicting_model, "0000", 2**40)
    assert (store.load("0000"), store.load("0000", 5), store.load("0")) == (
        latest_model,
        exported_model,
        None,
    )
    assert store.versions().count() == 3
    assert store.next_version("0000") == 2**40 + 1


def test_model_registration_is_idempotent_after_interruption(
    spark, small_shop, out, stop_at
):
    with stop_at("saved_models"):
        models.register_model_versions(spark, small_shop, out)
    first_result = models.register_model_versions(spark, small_shop, out).toArrow()
    assert_same_table(
        models.register_model_versions(spark, small_shop, out).toArrow(), first_result
    )
    assert (
        ModelStore(Warehouse(spark, small_shop, out)).versions().count()
        == first_result.num_rows
    )


def test_older_model_with_lower_error_is_restored_once(spark, shop, out):
    accurate_model = make_list_price_model()
    inaccurate_model = random_model(0)
    examples = [
        {"row_id": n, "split_name": "test", **dict.fromkeys(EXAMPLE_COLUMNS, float(n))}
        for n in range(10)
    ]
    data_dir = shop(
        saved_models=[
            make_saved_model(accurate_model, "0000", 1),
            make_saved_model(inaccurate_model, "0000", 2),
        ],
        training_rows=examples,
    )
    restored_df = models.restore_better_models(spark, data_dir, out)
    assert restored_df.select(
        "model_key", "replaced_version", "model_version", "rmse"
    ).collect() == [("0000", 2, 1, 0.0)]
    assert models.restore_better_models(spark, data_dir, out).isEmpty()
    store = ModelStore(Warehouse(spark, data_dir, out))
    assert (store.load("0000"), store.load("0000", 2), store.versions().count()) == (
        accurate_model,
        inaccurate_model,
        3,
    )


def test_downstream_jobs_read_merged_promotions(spark, shop, out, stop_at):
    update = {
        **make_promotion(1, 1, 5.0, 6.0),
        "effect_text": "2025-06-01",
        "expire_text": "2025-08-01",
    }
    feed = [{"feed_id": 1, **update}, {"feed_id": 2, **update, "expire_text": "soon"}]
    data_dir = shop(
        products=[make_product(1)],
        promotions=[make_promotion(1, 1, 1.0, 100.0)],
        promotion_feed=feed,
    )
    with stop_at("promotions/"):
        promotions.merge_promotion_feed(spark, data_dir, out)
    assert promotions.price_bound_violations(spark, data_dir, out, as_of=NOW).isEmpty()

    for _ in range(2):
        promotions.merge_promotion_feed(spark, data_dir, out)
        violations_df = promotions.price_bound_violations(
            spark, data_dir, out, as_of=NOW
        )
        assert violations_df.select("violation", "limit_price").collect() == [
            ("above_cap", 6.0)
        ]
    assert midyear.price_bound_violations(spark, data_dir).isEmpty()
    quarantined_df = ScreenedTable(spark, f"{out}/parsed_promotion_feed").quarantined()
    assert quarantined_df.select("feed_id", "status", "raw.expire_text").collect() == [
        (2, "bad_time", "soon")
    ]
