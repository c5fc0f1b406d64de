"""DuckDB SQL equivalents of the jobs that read trade exports."""

from priceloom.plans.common_sql import (
    DEFAULT_MODEL_JOIN,
    csv_lines_sql,
    global_limits_sql,
    scoring_sql,
)

_LINES = f"""(
    SELECT * FROM {csv_lines_sql("trade_lines")}
    LEFT JOIN (SELECT file_name, fields AS names FROM {csv_lines_sql("trade_lines")} WHERE line_no = 1) USING (file_name)
)"""
_IS_TRADE = "line_no <> 1 AND trim(line_text, ' ') <> ''"


def _get_text_field(header: str) -> str:
    return f"fields[list_position(names, '{header}')]"


def _get_numeric_field(header: str) -> str:
    return f"numbers[list_position(names, '{header}')]"


def _get_integer_field(header: str) -> str:
    value = _get_numeric_field(header)
    return f"CASE WHEN {value} = trunc({value}) THEN TRY_CAST({_get_text_field(header)} AS BIGINT) END"


COUNT_EXPORTED_TRADES = f"""
    SELECT file_name, count(*) FILTER ({_IS_TRADE}) AS data_rows,
        count({_get_numeric_field("Total_Pay")}) FILTER ({_IS_TRADE}) AS total_pay_values
    FROM {_LINES} GROUP BY file_name
"""

UNION_TRADE_EXPORTS = f"""
    SELECT file_name, line_no, {_get_integer_field("")} AS row_index,
        CASE WHEN regexp_full_match({_get_text_field("Trade_Date")}, '\\d{{4}}-\\d\\d-\\d\\d( ([01]\\d|2[0-3])(:[0-5]\\d){{2}})?')
            AND {_get_text_field("Trade_Date")} NOT LIKE '0000%' THEN TRY_CAST({_get_text_field("Trade_Date")} AS TIMESTAMP)
        END AS trade_date,
        {_get_integer_field("Initial_Price")} AS initial_price, {_get_numeric_field("Inventory")} AS inventory,
        {_get_integer_field("Total_Pay")} AS total_pay, {_get_numeric_field("Product_Score")} AS product_score,
        {_get_numeric_field("Shop_Score")} AS shop_score, {_get_numeric_field("Active_Time_Left")} AS active_time_left,
        {_get_numeric_field("Product_Cost")} AS product_cost, {_get_numeric_field("Target_Price")} AS target_price
    FROM {_LINES} WHERE {_IS_TRADE}
"""

_TRADE_FEATURES = f"""
    SELECT *, {_get_numeric_field("Initial_Price")} AS initial_price, {_get_numeric_field("Inventory")} AS inventory_rate,
        {_get_numeric_field("Product_Score")} AS product_score, {_get_numeric_field("Shop_Score")} AS shop_score,
        {_get_numeric_field("Active_Time_Left")} AS active_time_left, {_get_numeric_field("Product_Cost")} AS product_cost
    FROM {_LINES} {DEFAULT_MODEL_JOIN} WHERE {_IS_TRADE}
"""

SCORE_EXPORTED_TRADES = f"SELECT file_name, line_no, {global_limits_sql('output')} AS target_price FROM {scoring_sql(_TRADE_FEATURES)}"
