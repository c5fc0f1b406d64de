"""DuckDB reference SQL for the request streams' output after all requests have been processed."""

from priceloom.plans.common_sql import global_limits_sql
from priceloom.plans.requests_sql import REQUESTS, SCORED_ITEMS

REQUEST_REPLIES = f"""
    SELECT request_id, model_key, if(valid, 'ok', 'invalid') AS status, if(valid, coalesce(prices, []), NULL) AS prices
    FROM {REQUESTS} LEFT JOIN (
        SELECT request_id, list({global_limits_sql("output")} ORDER BY item_no) AS prices FROM {SCORED_ITEMS} GROUP BY request_id
    ) USING (request_id)
"""

MODEL_ERRORS = f"""
    SELECT model_key, requested_at::DATE AS request_date, count(miss) AS item_count,
        avg(miss) AS mean_error, sqrt(avg(miss * miss)) AS rmse
    FROM (SELECT *, {global_limits_sql("output")} - caller_price AS miss FROM {SCORED_ITEMS})
    GROUP BY ALL HAVING item_count > 0
"""
