"""DuckDB reference queries that compute the expected results of the basket and identity jobs from the input tables."""

from tillmart.sql_fragments import PURCHASES

_BASKETS_CTE = f"""
held AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id AS item
    FROM {PURCHASES} WHERE product_id IS NOT NULL
), overall AS (SELECT count(DISTINCT basket) AS all_baskets FROM held)
"""

PRODUCT_PAIRS = f"""
WITH {_BASKETS_CTE}, counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM held)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pair_baskets, a.baskets AS baskets_a,
       b.baskets AS baskets_b, count(*) / a.baskets AS confidence,
       count(*) * (FROM overall) / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets
HAVING count(*) >= 3
"""


def _build_itemset_cte(size: int) -> str:
    return f"""
    sets_{size} AS MATERIALIZED (
        SELECT basket, list_append(items, item) AS items FROM sets_{size - 1} AS smaller JOIN held USING (basket)
        WHERE item > smaller.items[-1]
        QUALIFY count(*) OVER (PARTITION BY smaller.items, item) >= greatest(3, 0.0003 * (FROM overall))
    )"""


FREQUENT_PRODUCT_SETS = f"""
WITH {_BASKETS_CTE}, sets_1 AS (SELECT basket, [item] AS items FROM held), {", ".join(map(_build_itemset_cte, (2, 3, 4)))}
SELECT array_to_string(items, '|') AS products, len(items)::INT AS set_size, count(*) AS baskets,
       count(*) / (FROM overall) AS support
FROM (FROM sets_2 UNION ALL FROM sets_3 UNION ALL FROM sets_4)
GROUP BY items
"""


def _build_pagerank_cte(step: int) -> str:
    return f"""
    scores_{step} AS MATERIALIZED (
        SELECT item, neighbours,
               (0.15 + 0.85 * coalesce(sum(score) FILTER (neighbours = 0) OVER (), 0)) / count(*) OVER ()
                   + 0.85 * coalesce(received, 0) AS score
        FROM scores_{step - 1}
        LEFT JOIN (
            SELECT target AS item, sum(score * portion) AS received FROM links JOIN scores_{step - 1} USING (item)
            GROUP BY target
        ) USING (item)
    )"""


PRODUCT_PAGERANK = f"""
WITH {_BASKETS_CTE}, links AS MATERIALIZED (
    SELECT a.item, b.item AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.item) AS portion
    FROM held AS a JOIN held AS b ON a.basket = b.basket AND a.item <> b.item GROUP BY a.item, b.item
), scores_0 AS MATERIALIZED (
    SELECT item, count(target) AS neighbours, 1 / count(*) OVER () AS score
    FROM (SELECT DISTINCT item FROM held) LEFT JOIN links USING (item) GROUP BY item
), {", ".join(map(_build_pagerank_cte, range(1, 21)))}
SELECT item AS product_id, neighbours, score FROM scores_20
"""

ACCOUNT_CLUSTERS = """
WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM (SELECT customer_id, email FROM raw_customers UNION ALL SELECT customer_id, email FROM customer_updates)
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other FROM accounts AS a JOIN accounts AS b USING (address)
    WHERE address LIKE '%@%' AND address NOT LIKE '%.invalid'
), reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION SELECT other, origin FROM reached JOIN links USING (customer_id) WHERE origin < other
)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached GROUP BY customer_id
"""
