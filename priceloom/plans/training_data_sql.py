"""DuckDB SQL implementations of the training data preparation jobs."""

from priceloom.plans.common_sql import EXAMPLE_NAMES, FEATURE_NAMES, csv_lines_sql

_LINES = f"""(
    SELECT *, len([field FOR field IN fields IF field = '']) AS empty_fields, list_count(numbers) AS readable_fields
    FROM {csv_lines_sql("training_lines")} WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)"""

LOAD_TRAINING_CSV = f"""
    SELECT file_name, line_no,
        CASE WHEN len(fields) > 7 THEN 'extra_fields'
             WHEN readable_fields + empty_fields < len(fields) THEN 'bad_number'
             WHEN readable_fields < 7 THEN 'incomplete' ELSE 'ok' END AS status,
        {", ".join(f"numbers[{position}] AS {name}" for position, name in enumerate(EXAMPLE_NAMES, 1))}
    FROM {_LINES}
"""

LOAD_TRAINING_CSV_WITH_DEFAULTS = f"""
    SELECT file_name, line_no, [coalesce(value, 0) FOR value IN numbers[1:6]] AS features,
        coalesce(numbers[7], 0) AS label, empty_fields::INTEGER AS defaulted_fields
    FROM {_LINES} WHERE len(fields) = 7 AND readable_fields + empty_fields = 7
"""


def _standardize(expr: str) -> str:
    from_clause = "FROM examples WHERE ends_with(file_name, '_all.csv')"
    stddev = (
        f"(SELECT stddev_samp({expr}) {from_clause} HAVING count(DISTINCT {expr}) > 1)"
    )
    return f"({expr} - (SELECT avg({expr}) {from_clause})) / {stddev}"


_Z_SCORES = ", ".join(
    f"{_standardize(f'numbers[{position}]')} AS {name}"
    for position, name in enumerate([*FEATURE_NAMES, "label"], 1)
)
PREPARE_TRAINING_DATA = f"""
    WITH examples AS (SELECT * FROM {_LINES} WHERE len(fields) = 7 AND readable_fields = 7)
    SELECT file_name, line_no, regexp_extract(file_name, '_(train|test)[.]csv$', 1) AS split_name, {_Z_SCORES}
    FROM examples WHERE split_name <> ''
"""

TRAINING_COLUMN_STATS = f"""
    SELECT model_key, column_name, count(value) AS value_count, count(*) - count(value) AS missing_count,
        avg(value) AS mean_value, stddev_samp(value) AS deviation
    FROM (
        SELECT coalesce(model_key, '0000') AS model_key, unnest({EXAMPLE_NAMES}) AS column_name,
            unnest([if(isfinite(x), x, NULL) FOR x IN [{", ".join(EXAMPLE_NAMES)}]]) AS value
        FROM training_rows
    )
    GROUP BY ALL
"""
