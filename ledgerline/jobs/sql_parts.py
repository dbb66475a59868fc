"""DuckDB SQL fragments shared by the reference queries of the jobs.

``payload_text_sql`` mirrors the scalar-text rule of the payload readers:
strings unquoted, numbers as digits, booleans as true/false, and NULL for
an absent key, JSON null, an object or an array.
"""

from __future__ import annotations


def payload_text_sql(key: str, column: str = "payload") -> str:
    return (
        f"(CASE WHEN json_type({column}, '$.\"{key}\"') IN ('OBJECT', 'ARRAY') THEN NULL "
        f"ELSE json_extract_string({column}, '$.\"{key}\"') END)"
    )


def payload_long_sql(key: str, column: str = "payload") -> str:
    return f"CAST({payload_text_sql(key, column)} AS BIGINT)"


def payload_bool_sql(key: str, column: str = "payload") -> str:
    text = payload_text_sql(key, column)
    return f"(CASE lower({text}) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END)"


def utc_date_sql(column: str) -> str:
    return f"CAST(timezone('UTC', {column}) AS DATE)"


def facts_cte(source: str = "sale_records") -> str:
    """Typed sale facts of a table of sales, as a common table expression."""
    return f"""facts AS (
    SELECT order_id, date_time, log_source,
           {payload_long_sql('customer_id')} AS customer_id,
           {payload_long_sql('product_id')} AS product_id,
           {payload_long_sql('quantity')} AS quantity,
           {payload_long_sql('revenue')} AS revenue,
           {payload_bool_sql('is_proper')} AS is_proper
    FROM {source}
)"""


def joined_cte(source: str = "sale_records", customers: str = "customer_master") -> str:
    """Sale facts joined to both masters (15 columns) as ``joined``."""
    return f"""{facts_cte(source)},
joined AS (
    SELECT f.order_id, f.date_time, f.quantity, f.revenue, f.is_proper,
           c.customer_id, c.customer_name, c.birthday, c.gender, c.prefecture, c.is_premium,
           p.product_id, p.product_name, p.product_category, p.cost
    FROM facts f
    JOIN {customers} c ON f.customer_id = c.customer_id
    JOIN product_master p ON f.product_id = p.product_id
)"""


FACTS_CTE = facts_cte()
JOINED_CTE = joined_cte()
