WITH amounts AS (
    SELECT o_custkey, CASE WHEN isfinite(o_totalprice) THEN CAST(round(o_totalprice * 100) AS BIGINT) END AS amount
    FROM orders
),
spending AS (
    SELECT c_custkey, n_name, count(o_custkey) AS order_count, coalesce(sum(amount), 0) AS cents, max(amount) AS largest
    FROM customer
    LEFT JOIN nation ON n_nationkey = c_nationkey
    LEFT JOIN amounts ON o_custkey = c_custkey
    GROUP BY c_custkey, n_name
),
placed AS (
    SELECT *, row_number() OVER (ORDER BY order_count = 0, cents DESC, c_custkey) AS place FROM spending
)
SELECT c_custkey, n_name, order_count, order_count = 0 AS never_ordered, cents / 100 AS total_spend,
       largest / 100 AS largest_order, sum(cents) OVER (PARTITION BY n_name) / 100 AS nation_spend,
       coalesce(cents > (SELECT avg(cents) FROM spending WHERE order_count > 0), false) AS above_mean,
       CAST(CASE WHEN order_count > 0 AND place <= 2 THEN place END AS INTEGER) AS top_place
FROM placed
