"""Trade exports: one unlabelled feature row per purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from priceloom.functions.draws import normal, uniform
from priceloom.functions.numbers import readable_number, whole_number
from priceloom.functions.prices import clamp
from priceloom.functions.times import parse_iso_time
from priceloom.operators.csv_lines import parse_fields_by_header
from priceloom.operators.generators import explode_range
from priceloom.operators.slicing import SlicedOrder

# Maps each column to its CSV header in a trade export. The index column has an empty header.
TRADE_HEADERS = {
    "row_index": "",
    "trade_date": "Trade_Date",
    "initial_price": "Initial_Price",
    "inventory": "Inventory",
    "total_pay": "Total_Pay",
    "product_score": "Product_Score",
    "shop_score": "Shop_Score",
    "active_time_left": "Active_Time_Left",
    "product_cost": "Product_Cost",
    "target_price": "Target_Price",
}

# Trade columns used as model features, in the order the model expects.
TRADE_FEATURES = (
    "initial_price",
    "inventory",
    "product_score",
    "shop_score",
    "active_time_left",
    "product_cost",
)

# Distribution parameters for synthetic purchases.
AVERAGE_PRICE = 17.0
PRICE_DEVIATION = 5.0
SHOP_SCORE_MEAN = 0.8
SHOP_SCORE_DEVIATION = 0.5
GROSS_MARGIN = 0.2


def parse_trades(lines: DataFrame, whole_prices: bool = True) -> DataFrame:
    """Parse trade export lines into a typed DataFrame. Columns and their order may vary between files.

    Exports contain integer list prices; set `whole_prices` to False to also accept fractional prices.
    """
    parsers = dict.fromkeys(TRADE_HEADERS, readable_number) | {
        "row_index": whole_number,
        "trade_date": parse_iso_time,
        "initial_price": whole_number if whole_prices else readable_number,
        "total_pay": whole_number,
    }
    parsed_cols = {name: parse(F.col(name)) for name, parse in parsers.items()}
    return parse_fields_by_header(lines, TRADE_HEADERS).withColumns(parsed_cols)


def explode_purchases(pay_counts: DataFrame) -> DataFrame:
    """Explode daily counts into one row per purchase, with a 0-based ``row_index`` ordered by seller, date and count.

    Only the daily counts are sorted; each is then expanded into its own index range.
    """
    group_cols = ["user_id", "count_date", "pay_count"]
    counts = pay_counts.filter(
        F.col("count_date").isNotNull() & (F.col("pay_count") > 0)
    )
    totals = counts.groupBy(group_cols).agg(F.sum("pay_count").alias("purchases"))
    ranges = (
        SlicedOrder.measure(counts, [], group_cols)
        .with_sum_before(totals, "purchases", "first_index")
        .select(
            *group_cols,
            "first_index",
            (F.col("first_index") + F.col("purchases") - 1).alias("last_index")
        )
    )
    return explode_range(ranges, "first_index", "last_index", "row_index")


def synthesize_trades(
    pay_counts: DataFrame,
    average_price: float = AVERAGE_PRICE,
    shop_score_mean: float = SHOP_SCORE_MEAN,
    gross_margin: float = GROSS_MARGIN,
    seed: int = 0,
) -> DataFrame:
    """Sample synthetic features for each purchase. The target price is set to 0, to be labelled later."""
    index = F.col("row_index")
    samples = explode_purchases(pay_counts).withColumns(
        {
            "initial_price": normal(
                index, seed, "initial_price", average_price, PRICE_DEVIATION
            ).cast("long"),
            "shop_score": normal(
                index, seed, "shop_score", shop_score_mean, SHOP_SCORE_DEVIATION
            ),
            **{
                name: uniform(index, seed, name)
                for name in ("inventory", "product_score", "active_time_left")
            },
        }
    )
    return samples.select(
        "row_index",
        "user_id",
        F.col("count_date").cast("timestamp_ntz").alias("trade_date"),
        "initial_price",
        "inventory",
        F.col("pay_count").alias("total_pay"),
        "product_score",
        clamp(F.col("shop_score"), 0.0, 1.0).alias("shop_score"),
        "active_time_left",
        (F.col("initial_price") * (1.0 - gross_margin)).alias("product_cost"),
        F.lit(0.0).alias("target_price"),
    )
