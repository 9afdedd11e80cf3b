"""Reference DuckDB SQL over the input tables for price elasticity, the only model with an exact expected result."""

from tillmart.sql_fragments import COMPLETED_ORDERS

PRICE_ELASTICITIES = f"""
SELECT product_id, count(*) AS weeks, round(regr_slope(ln(units), ln(price)), 6) AS elasticity,
       round(regr_intercept(ln(units), ln(price)), 6) AS intercept
FROM (
    SELECT product_id, sum(quantity) AS units, sum(quantity * unit_price) / sum(quantity) AS price
    FROM {COMPLETED_ORDERS} WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY product_id, date_trunc('week', order_date)
)
GROUP BY product_id
HAVING count(*) >= 8 AND max(price) > 1.01 * min(price)
"""
