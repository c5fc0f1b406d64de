"""Tests for CSV ingestion, quarantine and export, using files on disk."""

import math
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.types import StructType

from priceloom.plans import sales, trades, training_data
from priceloom.shop.trades import synthesize_trades
from priceloom.sources.csv_files import read_lines
from priceloom.sources.published import PublishedTable, ScreenedTable
from priceloom.sources.warehouse import Warehouse
from tests.tables import read_rows


@pytest.fixture
def files(tmp_path):
    """Provide a function that writes test CSV files to one directory and returns its path."""

    def write_files(contents):
        csv_dir = tmp_path / "csv"
        csv_dir.mkdir(exist_ok=True)
        for name, text in contents.items():
            (csv_dir / name).write_bytes(text.encode())
        return str(csv_dir)

    return write_files


def test_line_numbers_are_preserved_across_file_splits(spark, files, settings):
    file_lines = {
        "long file+1.csv": [f"line {n}" if n % 7 else "" for n in range(3000)],
        "short.csv": ["a", "a"],
    }
    csv_dir = files(
        {name: "\r\n".join(lines) + "\n" for name, lines in file_lines.items()}
    )
    with settings({"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_lines(spark, csv_dir).collect()
    assert sorted(
        (Path(name).name, line_no, text) for name, line_no, text in lines
    ) == [
        (name, line_no, text)
        for name in file_lines
        for line_no, text in enumerate(file_lines[name], 1)
    ]


def test_load_quarantines_invalid_lines_and_skips_loaded_files(
    spark, empty_shop, files, out
):
    csv_dir = files(
        {
            "a.csv": '1,2,3,4,5,6,7\n1, "2" ,3,4,5,6,7e0\n1,2\n\nNaN,2,3,4,5,6,7\n1,2,3,4,5,6,7,\n'
        }
    )
    training_data.load_training_csv(spark, empty_shop, out, csv_path=csv_dir)
    files({"b.csv": "header\n7,6,5,4,3,2,1\n"})
    assert (
        training_data.load_training_csv(
            spark, empty_shop, out, csv_path=csv_dir
        ).count()
        == 5
    )

    table = ScreenedTable(spark, f"{out}/loaded_examples")
    assert sorted(
        table.accepted().select("inventory_rate", "target_price").collect()
    ) == [(2.0, 7.0), (6.0, 1.0)]
    assert dict(table.quarantined().select("status", "raw.line_text").collect()) == {
        "incomplete": "1,2",
        "blank": "",
        "bad_number": "NaN,2,3,4,5,6,7",
        "extra_fields": "1,2,3,4,5,6,7,",
    }


def test_load_uses_custom_schema_defaults_and_label(spark, empty_shop, files, out):
    decoded_df = training_data.load_training_csv_with_defaults(
        spark,
        empty_shop,
        out,
        csv_path=files({"a.csv": "header\n,,2.5\n3.0,1.5,\n1.5,1,1\n1,2\n"}),
        schema=StructType.fromDDL("grade int, width double, height double"),
        defaults={"grade": 9, "width": -1.0},
        label="grade",
    )
    assert sorted(decoded_df.drop("file_name").collect()) == [
        (2, [-1.0, 2.5], 9, 2),
        (3, [1.5, 0.0], 3, 1),
    ]
    rejected_df = ScreenedTable(spark, f"{out}/decoded_examples").quarantined()
    assert sorted(row.raw.line_text for row in rejected_df.collect()) == [
        "1,2",
        "1.5,1,1",
    ]


def test_prepare_uses_and_saves_full_dataset_statistics(spark, empty_shop, files, out):
    full_csv = "h\n" + "".join(f"{n},0.1,{n},{n},{n},{10 * n},{n}\n" for n in (1, 2, 3))
    csv_dir = files({"x_all.csv": full_csv, "x_train.csv": "h\n4,9,4,4,4,0,2\n"})
    prepared_df = training_data.prepare_training_data(
        spark, empty_shop, out, csv_path=csv_dir, label="product_cost"
    )
    (row,) = prepared_df.collect()
    assert (row.initial_price, row.inventory_rate, row.target_price, row.label) == (
        2.0,
        None,
        0.0,
        -2.0,
    )
    stats_df = (
        PublishedTable(spark, f"{out}/training_statistics")
        .read()
        .filter("column_name = 'product_cost'")
    )
    assert stats_df.select("mean_value", "deviation").collect() == [(20.0, 10.0)]


def test_rejects_unknown_column_names(spark, empty_shop):
    with pytest.raises(ValueError, match="the label must be one of"):
        training_data.prepare_training_data(spark, empty_shop, label="price")
    with pytest.raises(ValueError, match="not in the schema"):
        training_data.load_training_csv_with_defaults(
            spark, empty_shop, defaults={"price": 1.0}
        )


def test_daily_counts_expand_to_one_indexed_row_per_purchase(spark, odd_shop):
    counts = [tuple(row.values()) for row in read_rows(odd_shop, "pay_counts")]
    valid_counts = sorted(
        (seller, day, count)
        for seller, day, count in counts
        if day and count and count > 0
    )
    rows = sorted(trades.expand_daily_purchases(spark, odd_shop).collect())
    assert [row.row_index for row in rows] == list(range(len(rows)))
    assert [(row.user_id, row.trade_date, row.total_pay) for row in rows] == [
        (seller, datetime(day.year, day.month, day.day), count)
        for seller, day, count in valid_counts
        for _ in range(count)
    ]
    assert all(
        row.product_cost == 0.8 * row.initial_price and row.target_price == 0
        for row in rows
    )


def test_samples_match_expected_distributions_and_are_independent(spark, medium_shop):
    samples = (
        trades.expand_daily_purchases(spark, medium_shop).toArrow().sort_by("row_index")
    )
    sampling_error = 1 / math.sqrt(samples.num_rows)
    grid = np.linspace(0, 0.999, 60)

    def normal_cdf(value, mean, stddev):
        return (1 + math.erf((value - mean) / stddev / math.sqrt(2))) / 2

    expected_cdfs = {
        "initial_price": {price: normal_cdf(price + 1, 17, 5) for price in range(40)},
        "shop_score": {x: normal_cdf(x, 0.8, 0.5) for x in grid} | {-1e-9: 0, 1: 1},
        **{
            name: {x: x for x in grid}
            for name in ("inventory", "product_score", "active_time_left")
        },
    }
    columns = np.array([samples[name].to_numpy() for name in expected_cdfs])
    for values, cdf in zip(columns, expected_cdfs.values(), strict=True):
        assert (
            max(
                abs(np.mean(values <= x) - probability)
                for x, probability in cdf.items()
            )
            < 3 * sampling_error
        )
    with_next_row = np.vstack([columns[:, :-1], columns[:, 1:]])
    assert np.abs(np.corrcoef(with_next_row) - np.eye(10)).max() < 5 * sampling_error


def test_samples_depend_on_seed_but_not_partitioning(spark, odd_shop):
    counts_df = Warehouse(spark, odd_shop).read("pay_counts")
    baseline = sorted(synthesize_trades(counts_df, seed=3).collect())
    assert (
        sorted(synthesize_trades(counts_df.repartition(5), seed=3).collect())
        == baseline
    )
    assert sorted(synthesize_trades(counts_df, seed=4).collect()) != baseline


def test_expanding_empty_input_returns_no_rows(spark, empty_shop):
    assert trades.expand_daily_purchases(spark, empty_shop).isEmpty()


def test_rerun_overwrites_only_export_for_same_run_date(spark, empty_shop, files, out):
    def export_trades(count, run_date):
        csv_dir = files({"counts.csv": f'"Date","Pay_count"\n"2025-01-05",{count}\n'})
        trades.expand_daily_purchases(
            spark, empty_shop, out, csv_path=csv_dir, run_date=run_date
        )

    def count_exported(run_date):
        export_dir = f"{out}/trade_exports/{run_date}"
        return sum(
            row.total_pay_values
            for row in trades.count_exported_trades(
                spark, "", csv_path=export_dir
            ).collect()
        )

    monday = date(2025, 6, 2)
    tuesday = date(2025, 6, 3)
    for count, run_date in [(3, monday), (4, tuesday), (5, monday)]:
        export_trades(count, run_date)
    assert (count_exported(monday), count_exported(tuesday)) == (5, 4)


def test_trades_expanded_from_exported_counts_round_trip_through_csv(
    spark, odd_shop, out
):
    purchase_count = sum(
        row.pay_count
        for row in sales.export_daily_pay_counts(spark, odd_shop, out).collect()
    )
    counts_dir = f"{out}/pay_count_export"
    expanded_df = trades.expand_daily_purchases(
        spark, odd_shop, out, csv_path=counts_dir, run_date=date(2025, 7, 1)
    )
    (trades_dir,) = PublishedTable(spark, f"{out}/trade_exports/2025-07-01").folders
    assert all(
        file.read_text().startswith(",Trade_Date,Initial_Price,")
        for file in Path(trades_dir).glob("*.csv")
    )
    reloaded_df = trades.union_trade_exports(spark, odd_shop, out, csv_path=trades_dir)
    assert expanded_df.count() == purchase_count
    assert sorted(reloaded_df.drop("file_name", "line_no").collect()) == sorted(
        expanded_df.drop("user_id").collect()
    )
