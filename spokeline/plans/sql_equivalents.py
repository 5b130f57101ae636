"""Plain SQL statements of what the batch reports return, for the default period
2021-03-01 to 2021-05-31.

They are written for DuckDB over views named after the eight tables and serve
as an independent statement of each report's rules: the tests run both and
compare the rows.
"""

# Each line once: the earliest-loaded copy of every (order_id, item_id).
_LINES = (
    "(SELECT order_id, item_id, product_id, quantity, list_price, discount FROM order_items "
    "QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY loaded_at) = 1)"
)
_PERIOD = "o.order_date BETWEEN DATE '2021-03-01' AND DATE '2021-05-31'"

ORDERS_IN_PERIOD_SQL = f"SELECT * FROM store_orders o WHERE {_PERIOD}"

PRODUCTS_SOLD_BEFORE_SQL = f"""
SELECT DISTINCT i.product_id
FROM store_orders o JOIN {_LINES} i ON i.order_id = o.order_id
WHERE o.order_date < DATE '2021-03-01'
"""

PRODUCT_STORE_SALES_SQL = f"""
SELECT p.product_id, p.product_name, b.brand_name AS brand, c.category_name AS category, s.store_name,
       CAST(SUM(l.quantity) AS BIGINT) AS units_sold, MIN(o.order_date) AS first_order_date
FROM store_orders o
JOIN {_LINES} l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
JOIN brands b ON b.brand_id = p.brand_id
JOIN categories c ON c.category_id = p.category_id
JOIN stores s ON s.store_id = o.store_id
WHERE {_PERIOD}
GROUP BY p.product_id, p.product_name, b.brand_name, c.category_name, s.store_name
"""

NEW_PRODUCT_REPORT_SQL = f"""
SELECT p.product_id, p.product_name, b.brand_name AS brand, c.category_name AS category, s.store_name,
       CAST(SUM(l.quantity) AS BIGINT) AS units_sold
FROM store_orders o
JOIN {_LINES} l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
JOIN brands b ON b.brand_id = p.brand_id
JOIN categories c ON c.category_id = p.category_id
JOIN stores s ON s.store_id = o.store_id
WHERE {_PERIOD}
  AND NOT EXISTS (
    SELECT 1 FROM store_orders o2 JOIN {_LINES} i2 ON i2.order_id = o2.order_id
    WHERE o2.order_date < DATE '2021-03-01' AND i2.product_id = p.product_id)
GROUP BY p.product_id, p.product_name, b.brand_name, c.category_name, s.store_name
"""

# The same rows, unless a product is missing on any line ordered before the period.
NEW_PRODUCT_REPORT_COMPAT_SQL = f"""
WITH unnamed AS (
  SELECT COUNT(*) AS n FROM order_items
  WHERE product_id IS NULL AND order_id IN (SELECT order_id FROM store_orders WHERE order_date < DATE '2021-03-01'))
SELECT report.* FROM ({NEW_PRODUCT_REPORT_SQL}) report, unnamed WHERE unnamed.n = 0
"""

CUSTOMER_ORDER_COUNTS_SQL = f"""
SELECT c.first_name, c.last_name, c.street, c.city, c.state, c.zip_code,
       CAST(COUNT(*) AS BIGINT) AS order_count, CAST(COUNT(DISTINCT c.customer_id) AS BIGINT) AS customer_ids
FROM store_orders o JOIN customers c ON c.customer_id = o.customer_id
WHERE {_PERIOD}
GROUP BY c.first_name, c.last_name, c.street, c.city, c.state, c.zip_code
"""

BRAND_TOTALS_SQL = f"""
SELECT b.brand_name, CAST(COUNT(*) AS BIGINT) AS line_count, CAST(SUM(l.quantity) AS BIGINT) AS units,
       SUM(l.quantity * l.list_price) AS gross_value
FROM {_LINES} l JOIN products p ON p.product_id = l.product_id JOIN brands b ON b.brand_id = p.brand_id
GROUP BY b.brand_name
"""

STORE_HEADCOUNT_SQL = """
SELECT s.store_id, s.store_name, CAST(COUNT(f.staff_id) AS BIGINT) AS employee_count
FROM stores s LEFT JOIN staffs f ON f.store_id = s.store_id
GROUP BY s.store_id, s.store_name
"""

STORE_CUSTOMERS_SERVED_SQL = f"""
SELECT s.store_id, CAST(COUNT(DISTINCT o.customer_id) AS BIGINT) AS customers_served,
       CAST(COUNT(o.order_id) FILTER (WHERE o.customer_id IS NULL) AS BIGINT) AS anonymous_orders
FROM stores s LEFT JOIN store_orders o ON o.store_id = s.store_id AND {_PERIOD}
GROUP BY s.store_id
"""

STORE_CUSTOMER_SALES_SQL = f"""
SELECT o.store_id, o.customer_id, CAST(COUNT(*) AS BIGINT) AS joined_rows,
       SUM(l.quantity * l.list_price * (1 - l.discount)) AS net_value
FROM store_orders o LEFT JOIN {_LINES} l ON l.order_id = o.order_id
WHERE {_PERIOD}
GROUP BY o.store_id, o.customer_id
"""

LINE_VALUES_SQL = f"""
SELECT order_id, item_id, product_id, quantity * list_price AS gross_value,
       quantity * list_price * (1 - discount) AS net_value
FROM {_LINES} l
"""

CUSTOMER_PROFILES_SQL = """
SELECT customer_id, first_name || ' ' || last_name AS full_name,
       {'street_address': street, 'city': city, 'state': state, 'zip_code': zip_code} AS address
FROM customers
"""

PERIOD_ORDER_LINES_SQL = f"""
SELECT l.order_id, l.item_id, o.order_date, o.customer_id, o.store_id, s.store_name, l.product_id,
       p.product_name, b.brand_name, c.category_name, l.quantity,
       l.quantity * l.list_price AS gross_value, l.quantity * l.list_price * (1 - l.discount) AS net_value
FROM store_orders o
JOIN {_LINES} l ON l.order_id = o.order_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN brands b ON b.brand_id = p.brand_id
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN stores s ON s.store_id = o.store_id
WHERE {_PERIOD}
"""

CUSTOMER_BRAND_REPORT_SQL = f"""
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.street, c.city, c.state, c.zip_code,
       b.brand_name, CAST(SUM(l.quantity) AS BIGINT) AS bicycles_purchased,
       SUM(l.quantity * l.list_price) AS order_value
FROM customers c
JOIN store_orders o ON o.customer_id = c.customer_id
JOIN {_LINES} l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
JOIN brands b ON b.brand_id = p.brand_id
WHERE {_PERIOD}
GROUP BY c.customer_id, c.first_name, c.last_name, c.street, c.city, c.state, c.zip_code, b.brand_name
"""

# Every identity's orders in the period times every brand's lines and gross value of all time.
CUSTOMER_BRAND_REPORT_COMPAT_SQL = f"""
WITH identities AS (
  SELECT first_name, last_name, street, city, state, zip_code, COUNT(*) AS n_orders
  FROM (SELECT customer_id FROM store_orders o WHERE {_PERIOD}) JOIN customers USING (customer_id)
  GROUP BY ALL),
brand_lines AS (
  SELECT brand_name, COUNT(*) AS n_lines, SUM(quantity * l.list_price) AS gross
  FROM brands JOIN products USING (brand_id) JOIN {_LINES} l USING (product_id)
  GROUP BY brand_name)
SELECT first_name || ' ' || last_name AS full_name, street, city, state, zip_code, brand_name,
       CAST(n_orders * n_lines AS BIGINT) AS bicycles_purchased, n_orders * gross AS order_value
FROM identities, brand_lines
"""

STORE_ACTIVITY_REPORT_SQL = f"""
WITH sales AS (
  SELECT o.store_id, o.customer_id, SUM(l.quantity * l.list_price * (1 - l.discount)) AS net
  FROM store_orders o LEFT JOIN {_LINES} l ON l.order_id = o.order_id
  WHERE {_PERIOD}
  GROUP BY o.store_id, o.customer_id),
heads AS (SELECT store_id, COUNT(*) AS n FROM staffs GROUP BY store_id),
served AS (SELECT store_id, COUNT(customer_id) AS n FROM sales GROUP BY store_id)
SELECT s.store_id, s.store_name, s.city AS store_city, CAST(COALESCE(h.n, 0) AS BIGINT) AS employee_count,
       CAST(COALESCE(v.n, 0) AS BIGINT) AS customers_served, x.customer_id,
       c.first_name || ' ' || c.last_name AS customer_name, x.net AS customer_sales_value
FROM stores s
LEFT JOIN heads h ON h.store_id = s.store_id
LEFT JOIN served v ON v.store_id = s.store_id
LEFT JOIN sales x ON x.store_id = s.store_id
LEFT JOIN customers c ON c.customer_id = x.customer_id
"""

# Rows and value of each store's customers, times the store's headcount; an order without lines is one row.
STORE_ACTIVITY_REPORT_COMPAT_SQL = f"""
WITH per_order AS (
  SELECT order_id, COUNT(*) AS n_lines, SUM(quantity * list_price * (1 - discount)) AS net FROM {_LINES} l GROUP BY order_id),
visits AS (
  SELECT store_id, customer_id, SUM(COALESCE(n_lines, 1)) AS n_rows, SUM(net) AS net
  FROM store_orders o LEFT JOIN per_order USING (order_id) WHERE {_PERIOD} GROUP BY store_id, customer_id),
heads AS (SELECT store_id, COUNT(*) AS n_staff FROM staffs GROUP BY store_id)
SELECT store_id, customer_id, store_name, stores.city AS store_city, CAST(n_staff * n_rows AS BIGINT) AS employee_count,
       CAST(IF(customer_id IS NULL, 0, n_staff * n_rows) AS BIGINT) AS customers_served,
       (SELECT MAX(first_name || ' ' || last_name) FROM customers c WHERE c.customer_id = visits.customer_id) AS customer_name,
       n_staff * net AS customer_sales_value
FROM visits JOIN heads USING (store_id) JOIN stores USING (store_id)
"""

ORDER_TOTALS_SQL = f"""
SELECT o.order_id, o.store_id, o.customer_id, o.order_date, CAST(COUNT(l.item_id) AS BIGINT) AS lines,
       CAST(SUM(l.quantity) AS BIGINT) AS units, SUM(l.quantity * l.list_price) AS gross_value,
       SUM(l.quantity * l.list_price * (1 - l.discount)) AS net_value
FROM store_orders o LEFT JOIN {_LINES} l ON l.order_id = o.order_id
GROUP BY o.order_id, o.store_id, o.customer_id, o.order_date
"""

ORDERS_WITHOUT_LINES_SQL = f"""
SELECT o.order_id, o.store_id, o.customer_id, o.order_status, o.order_date
FROM store_orders o
WHERE {_PERIOD} AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)
"""

BRAND_STORE_SALES_SQL = f"""
SELECT b.brand_id, b.brand_name, s.store_id, s.store_name, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(l.quantity) AS BIGINT) AS units, SUM(l.quantity * l.list_price) AS gross_value,
       SUM(l.quantity * l.list_price * (1 - l.discount)) AS net_value,
       SUM(l.quantity * l.list_price - l.quantity * l.list_price * (1 - l.discount)) AS discount_given
FROM store_orders o
JOIN {_LINES} l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
JOIN brands b ON b.brand_id = p.brand_id
JOIN stores s ON s.store_id = o.store_id
WHERE {_PERIOD}
GROUP BY b.brand_id, b.brand_name, s.store_id, s.store_name
"""

CATEGORY_BRAND_ROLLUP_SQL = f"""
WITH x AS (
  SELECT b.brand_name, c.category_name, l.quantity, l.quantity * l.list_price * (1 - l.discount) AS net
  FROM store_orders o
  JOIN {_LINES} l ON l.order_id = o.order_id
  JOIN products p ON p.product_id = l.product_id
  LEFT JOIN brands b ON b.brand_id = p.brand_id
  LEFT JOIN categories c ON c.category_id = p.category_id
  WHERE {_PERIOD})
SELECT 'brand_category' AS level, brand_name, category_name, CAST(SUM(quantity) AS BIGINT) AS units, SUM(net) AS net_value
FROM x GROUP BY brand_name, category_name
UNION ALL
SELECT 'brand', brand_name, NULL, CAST(SUM(quantity) AS BIGINT), SUM(net) FROM x GROUP BY brand_name
UNION ALL
SELECT 'category', NULL, category_name, CAST(SUM(quantity) AS BIGINT), SUM(net) FROM x GROUP BY category_name
UNION ALL
SELECT 'total', NULL, NULL, CAST(SUM(quantity) AS BIGINT), SUM(net) FROM x
"""

MONTHLY_STORE_ACTIVITY_SQL = f"""
WITH per_order AS (
  SELECT o.order_id, o.store_id, o.customer_id, date_trunc('month', o.order_date)::DATE AS month,
         SUM(l.quantity) AS units, SUM(l.quantity * l.list_price * (1 - l.discount)) AS net
  FROM store_orders o JOIN stores s ON s.store_id = o.store_id
  LEFT JOIN {_LINES} l ON l.order_id = o.order_id
  GROUP BY o.order_id, o.store_id, o.customer_id, month)
SELECT store_id, month, CAST(COUNT(*) AS BIGINT) AS orders, CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers,
       CAST(SUM(units) AS BIGINT) AS units, SUM(net) AS net_sales
FROM per_order GROUP BY store_id, month
"""

MONTHLY_CUSTOMER_BRAND_TOTALS_SQL = f"""
SELECT c.customer_id, b.brand_name, date_trunc('month', o.order_date)::DATE AS month,
       CAST(SUM(l.quantity) AS BIGINT) AS bicycles_purchased, SUM(l.quantity * l.list_price) AS order_value
FROM customers c
JOIN store_orders o ON o.customer_id = c.customer_id
JOIN {_LINES} l ON l.order_id = o.order_id
JOIN products p ON p.product_id = l.product_id
JOIN brands b ON b.brand_id = p.brand_id
GROUP BY c.customer_id, b.brand_name, month
"""

STORE_SALES_PERIOD_OVER_PERIOD_SQL = f"""
WITH cur AS (
  SELECT o.store_id, SUM(l.quantity * l.list_price * (1 - l.discount)) AS v
  FROM store_orders o JOIN {_LINES} l ON l.order_id = o.order_id WHERE {_PERIOD} GROUP BY o.store_id),
prev AS (
  SELECT o.store_id, SUM(l.quantity * l.list_price * (1 - l.discount)) AS v
  FROM store_orders o JOIN {_LINES} l ON l.order_id = o.order_id
  WHERE o.order_date BETWEEN DATE '2020-11-29' AND DATE '2021-02-28' GROUP BY o.store_id)
SELECT s.store_id, COALESCE(cur.v, 0) AS net_sales, COALESCE(prev.v, 0) AS previous_net_sales,
       COALESCE(cur.v, 0) - COALESCE(prev.v, 0) AS change,
       CASE WHEN COALESCE(prev.v, 0) = 0 THEN NULL
            ELSE CAST(COALESCE(cur.v, 0) - COALESCE(prev.v, 0) AS DOUBLE) / CAST(prev.v AS DOUBLE) END AS change_ratio
FROM stores s LEFT JOIN cur ON cur.store_id = s.store_id LEFT JOIN prev ON prev.store_id = s.store_id
"""

TOP_CUSTOMERS_PER_STORE_SQL = f"""
WITH per_pair AS (
  SELECT o.store_id, o.customer_id, SUM(l.quantity * l.list_price * (1 - l.discount)) AS net_sales
  FROM store_orders o JOIN {_LINES} l ON l.order_id = o.order_id
  WHERE {_PERIOD} AND o.customer_id IS NOT NULL
  GROUP BY o.store_id, o.customer_id
  HAVING SUM(l.quantity * l.list_price * (1 - l.discount)) IS NOT NULL),
ranked AS (SELECT *, CAST(RANK() OVER (PARTITION BY store_id ORDER BY net_sales DESC) AS INTEGER) AS rank FROM per_pair)
SELECT r.store_id, r.customer_id, c.first_name || ' ' || c.last_name AS customer_name, r.net_sales, r.rank
FROM ranked r LEFT JOIN customers c ON c.customer_id = r.customer_id
WHERE r.rank <= 10
"""

TOP_NEW_PRODUCTS_SQL = f"""
WITH new_lines AS (
  SELECT l.product_id, l.quantity, o.store_id
  FROM store_orders o JOIN {_LINES} l ON l.order_id = o.order_id
  WHERE {_PERIOD} AND l.product_id IS NOT NULL
    AND NOT EXISTS (
      SELECT 1 FROM store_orders o2 JOIN {_LINES} i2 ON i2.order_id = o2.order_id
      WHERE o2.order_date < DATE '2021-03-01' AND i2.product_id = l.product_id)),
per_product AS (
  SELECT n.product_id, p.product_name, CAST(SUM(n.quantity) AS BIGINT) AS units_sold,
         CAST(COUNT(DISTINCT n.store_id) AS BIGINT) AS stores
  FROM new_lines n JOIN products p ON p.product_id = n.product_id
  GROUP BY n.product_id, p.product_name HAVING SUM(n.quantity) IS NOT NULL),
ranked AS (SELECT *, CAST(RANK() OVER (ORDER BY units_sold DESC) AS INTEGER) AS rank FROM per_product)
SELECT * FROM ranked WHERE rank <= 20
"""

NEW_CUSTOMERS_BY_STORE_SQL = f"""
WITH pairs AS (SELECT DISTINCT o.store_id, o.customer_id FROM store_orders o WHERE {_PERIOD} AND o.customer_id IS NOT NULL),
prior AS (SELECT DISTINCT customer_id FROM store_orders WHERE order_date < DATE '2021-03-01')
SELECT s.store_id,
       CAST(COUNT(p.customer_id) FILTER (WHERE p.customer_id NOT IN (SELECT customer_id FROM prior WHERE customer_id IS NOT NULL)) AS BIGINT) AS new_customers,
       CAST(COUNT(p.customer_id) FILTER (WHERE p.customer_id IN (SELECT customer_id FROM prior)) AS BIGINT) AS returning_customers
FROM stores s LEFT JOIN pairs p ON p.store_id = s.store_id
GROUP BY s.store_id
"""

UNSOLD_PRODUCTS_SQL = f"""
SELECT p.product_id, p.product_name,
       (SELECT MAX(o.order_date) FROM store_orders o JOIN {_LINES} i ON i.order_id = o.order_id
        WHERE i.product_id = p.product_id AND o.order_date < DATE '2021-03-01') AS last_sale_date
FROM products p
WHERE NOT EXISTS (
  SELECT 1 FROM store_orders o JOIN {_LINES} i ON i.order_id = o.order_id
  WHERE i.product_id = p.product_id AND {_PERIOD})
"""

PRODUCT_FIRST_SALES_SQL = f"""
WITH x AS (
  SELECT l.product_id, l.quantity, o.order_date, o.store_id
  FROM store_orders o JOIN {_LINES} l ON l.order_id = o.order_id WHERE l.product_id IS NOT NULL),
f AS (SELECT product_id, MIN(order_date) AS first_sale_date, CAST(SUM(quantity) AS BIGINT) AS total_units FROM x GROUP BY product_id)
SELECT f.product_id, p.product_name, f.first_sale_date,
       (SELECT CAST(COUNT(DISTINCT x.store_id) AS BIGINT) FROM x WHERE x.product_id = f.product_id AND x.order_date = f.first_sale_date) AS stores_first_day,
       f.total_units
FROM f LEFT JOIN products p ON p.product_id = f.product_id
"""

SALES_PER_STAFF_SQL = f"""
WITH o AS (SELECT * FROM store_orders o WHERE {_PERIOD}),
per_staff AS (
  SELECT o.staff_id, COUNT(DISTINCT o.order_id) AS orders, SUM(l.quantity * l.list_price * (1 - l.discount)) AS net
  FROM o LEFT JOIN {_LINES} l ON l.order_id = o.order_id GROUP BY o.staff_id),
heads AS (SELECT store_id, COUNT(*) AS n FROM staffs WHERE store_id IS NOT NULL GROUP BY store_id)
SELECT f.staff_id, f.store_id, CAST(COALESCE(p.orders, 0) AS BIGINT) AS orders,
       CAST(COALESCE(p.net, 0) AS DECIMAL(38,4)) AS net_sales, CAST(h.n AS BIGINT) AS store_headcount
FROM staffs f LEFT JOIN per_staff p ON p.staff_id = f.staff_id LEFT JOIN heads h ON h.store_id = f.store_id
"""

STORE_STAFF_COVERAGE_SQL = f"""
SELECT 'unstaffed_store' AS kind, s.store_id AS id, CAST(COUNT(*) AS BIGINT) AS orders
FROM stores s JOIN store_orders o ON o.store_id = s.store_id AND {_PERIOD}
WHERE NOT EXISTS (SELECT 1 FROM staffs f WHERE f.store_id = s.store_id)
GROUP BY s.store_id
UNION ALL
SELECT 'staff_without_store', f.staff_id,
       CAST((SELECT COUNT(*) FROM store_orders o WHERE o.staff_id = f.staff_id AND {_PERIOD}) AS BIGINT)
FROM staffs f
WHERE f.store_id IS NULL OR f.store_id NOT IN (SELECT store_id FROM stores)
"""

CUSTOMER_NAME_ADDRESS_GROUPS_SQL = """
SELECT first_name, last_name, street, city, state, zip_code, list_sort(list(customer_id)) AS ids
FROM customers
GROUP BY first_name, last_name, street, city, state, zip_code
HAVING COUNT(*) >= 2
"""

CLEAN_ORDER_LINES_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, item_id ORDER BY loaded_at) AS rn,
         COUNT(*) OVER (PARTITION BY order_id, item_id) - 1 AS copies
  FROM order_items)
SELECT c.order_id, c.item_id, c.product_id, c.quantity, c.list_price, c.discount, c.loaded_at,
       CAST(c.copies AS BIGINT) AS copies,
       CASE WHEN NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = c.order_id) THEN 'unknown_order'
            WHEN c.product_id IS NULL THEN 'null_product'
            WHEN NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = c.product_id) THEN 'unknown_product'
            WHEN c.quantity IS NULL OR c.quantity < 1 THEN 'bad_quantity'
            WHEN c.list_price IS NULL THEN 'null_price'
            WHEN c.discount IS NULL OR c.discount < 0 OR c.discount > 1 THEN 'bad_discount'
       END AS reason
FROM c WHERE rn = 1
"""

INVALID_ORDERS_SQL = """
SELECT * FROM (
  SELECT o.order_id,
         CASE WHEN NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = o.store_id) THEN 'unknown_store'
              WHEN o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer'
              WHEN o.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staffs f WHERE f.staff_id = o.staff_id) THEN 'unknown_staff'
              WHEN o.order_status IS NULL OR o.order_status NOT BETWEEN 1 AND 4 THEN 'bad_status'
              WHEN o.shipped_date < o.order_date THEN 'shipped_before_ordered'
              WHEN o.shipped_date IS NOT NULL AND o.order_status <> 4 THEN 'shipped_not_completed'
         END AS reason
  FROM store_orders o) x
WHERE reason IS NOT NULL
"""


_REFERENCES = """
store_orders.customer_id customers.customer_id
store_orders.store_id stores.store_id
store_orders.staff_id staffs.staff_id
order_items.order_id store_orders.order_id
order_items.product_id products.product_id
products.brand_id brands.brand_id
products.category_id categories.category_id
staffs.store_id stores.store_id
staffs.manager_id staffs.staff_id
"""


def _integrity_sql() -> str:
    parts = []
    for reference in _REFERENCES.split("\n")[1:-1]:
        child, ccol, parent, pcol = reference.replace(".", " ").split()
        parts.append(
            f"""SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent,
       CAST(COUNT(*) AS BIGINT) AS child_rows,
       CAST(COUNT(*) FILTER (WHERE c.{ccol} IS NULL) AS BIGINT) AS null_refs,
       CAST(COUNT(*) FILTER (WHERE c.{ccol} IS NOT NULL AND c.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS BIGINT) AS dangling_rows,
       CAST(COUNT(DISTINCT c.{ccol}) FILTER (WHERE c.{ccol} IS NOT NULL AND c.{ccol} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)) AS BIGINT) AS dangling_values
FROM {child} c"""
        )
    return "\nUNION ALL\n".join(parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = _integrity_sql()

ORPHAN_ORDER_LINES_SQL = """
WITH orphans AS (SELECT * FROM order_items i WHERE NOT EXISTS (SELECT 1 FROM store_orders o WHERE o.order_id = i.order_id)),
first_copy AS (
  SELECT order_id, item_id, quantity, list_price FROM orphans
  QUALIFY row_number() OVER (PARTITION BY order_id, item_id ORDER BY loaded_at) = 1)
SELECT r.order_id, r.lines, r.rows, r.first_loaded_at, g.gross_value
FROM (SELECT order_id, CAST(COUNT(DISTINCT item_id) AS BIGINT) AS lines, CAST(COUNT(*) AS BIGINT) AS rows,
             MIN(loaded_at) AS first_loaded_at FROM orphans GROUP BY order_id) r
JOIN (SELECT order_id, SUM(quantity * list_price) AS gross_value FROM first_copy GROUP BY order_id) g
  ON g.order_id = r.order_id
"""

LATE_LINE_RESTATEMENT_SQL = f"""
WITH l AS (
  SELECT i.order_id, i.item_id, o.store_id, o.loaded_at AS order_loaded_at, i.loaded_at,
         i.quantity * i.list_price * (1 - i.discount) AS net
  FROM store_orders o JOIN order_items i ON i.order_id = o.order_id
  WHERE {_PERIOD}
  QUALIFY row_number() OVER (PARTITION BY i.order_id, i.item_id ORDER BY i.loaded_at) = 1),
k AS (SELECT *, loaded_at <= TIMESTAMPTZ '2021-06-02 00:00:00+00' AND order_loaded_at <= TIMESTAMPTZ '2021-06-02 00:00:00+00' AS known FROM l),
per_store AS (
  SELECT store_id, SUM(net) FILTER (WHERE known) AS at_cutoff, SUM(net) AS final,
         COUNT(*) FILTER (WHERE NOT known) AS late_lines
  FROM k GROUP BY store_id)
SELECT s.store_id, CAST(COALESCE(p.at_cutoff, 0) AS DECIMAL(38,4)) AS net_at_cutoff,
       CAST(COALESCE(p.final, 0) AS DECIMAL(38,4)) AS net_final, CAST(COALESCE(p.late_lines, 0) AS BIGINT) AS late_lines,
       COALESCE(p.final, 0) <> COALESCE(p.at_cutoff, 0) AS restated
FROM stores s LEFT JOIN per_store p ON p.store_id = s.store_id
"""

MONTHLY_NEW_PRODUCTS_SQL = f"""
WITH l AS (
  SELECT l.product_id, l.quantity, o.order_date, o.store_id
  FROM store_orders o JOIN {_LINES} l ON l.order_id = o.order_id WHERE l.product_id IS NOT NULL),
f AS (SELECT product_id, CAST(date_trunc('month', MIN(order_date)) AS DATE) AS month FROM l GROUP BY product_id)
SELECT f.month, p.product_id, s.store_name, p.product_name, b.brand_name AS brand, c.category_name AS category,
       CAST(SUM(l.quantity) AS BIGINT) AS units_sold
FROM l JOIN f ON f.product_id = l.product_id AND CAST(date_trunc('month', l.order_date) AS DATE) = f.month
JOIN products p ON p.product_id = l.product_id
JOIN brands b ON b.brand_id = p.brand_id
JOIN categories c ON c.category_id = p.category_id
JOIN stores s ON s.store_id = l.store_id
WHERE f.month BETWEEN DATE '2017-01-01' AND DATE '2025-12-01'
GROUP BY f.month, p.product_id, s.store_name, p.product_name, b.brand_name, c.category_name
"""

# Exact values the estimates are checked against.
EXACT_CUSTOMERS_SERVED_SQL = f"""
SELECT s.store_id, CAST(COUNT(DISTINCT o.customer_id) AS DOUBLE) AS exact
FROM stores s LEFT JOIN store_orders o ON o.store_id = s.store_id AND {_PERIOD}
GROUP BY s.store_id
"""

EXACT_BRAND_CUSTOMER_REACH_SQL = """
SELECT b.brand_name, CAST(COUNT(DISTINCT o.customer_id) AS DOUBLE) AS exact
FROM store_orders o JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id JOIN brands b ON b.brand_id = p.brand_id
WHERE o.customer_id IS NOT NULL
GROUP BY b.brand_name
"""

ORDER_VALUES_SQL = f"""
SELECT o.store_id, o.order_id, CAST(SUM(l.quantity * l.list_price * (1 - l.discount)) AS DOUBLE) AS value
FROM store_orders o JOIN {_LINES} l ON l.order_id = o.order_id
WHERE {_PERIOD}
GROUP BY o.store_id, o.order_id
HAVING SUM(l.quantity * l.list_price * (1 - l.discount)) IS NOT NULL
"""

PRODUCT_UNIT_SHARES_SQL = f"""
WITH u AS (
  SELECT l.product_id, SUM(l.quantity) AS units
  FROM store_orders o JOIN {_LINES} l ON l.order_id = o.order_id
  WHERE {_PERIOD} AND l.product_id IS NOT NULL AND l.quantity IS NOT NULL
  GROUP BY l.product_id)
SELECT product_id, CAST(units AS DOUBLE) / (SELECT SUM(units) FROM u) AS share FROM u
"""

# A customer's months with orders, against the month of the first one.
CUSTOMER_RETENTION_COHORTS_SQL = """
WITH active AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
                FROM store_orders WHERE customer_id IS NOT NULL),
cohort AS (SELECT customer_id, MIN(m) AS c FROM active GROUP BY customer_id),
months AS (SELECT DISTINCT CAST(date_trunc('month', order_date) AS DATE) AS m FROM store_orders WHERE customer_id IS NOT NULL),
sizes AS (SELECT c, COUNT(*) AS n FROM cohort GROUP BY c)
SELECT s.c AS cohort_month, m.m AS order_month, CAST(date_diff('month', s.c, m.m) AS INT) AS months_since,
       s.n AS cohort_size, COUNT(a.customer_id) AS returning_customers, COUNT(a.customer_id) / s.n AS share
FROM sizes s JOIN months m ON m.m > s.c
LEFT JOIN (SELECT cohort.c, active.* FROM cohort JOIN active USING (customer_id)) a ON a.c = s.c AND a.m = m.m
GROUP BY s.c, m.m, s.n
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH held AS (SELECT DISTINCT l.order_id, l.product_id FROM {_LINES} l
              WHERE l.product_id IS NOT NULL AND l.order_id IN (SELECT order_id FROM store_orders)),
per AS (SELECT product_id, COUNT(*) AS n FROM held GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS orders_together,
       ANY_VALUE(a.n) AS orders_a, ANY_VALUE(b.n) AS orders_b,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM held) / (CAST(ANY_VALUE(a.n) AS DOUBLE) * ANY_VALUE(b.n)) AS lift
FROM held x JOIN held y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN per a ON a.product_id = x.product_id JOIN per b ON b.product_id = y.product_id
GROUP BY x.product_id, y.product_id
"""

# Brands of each purchase day against those of the customer's next one.
BRAND_SWITCHING_SQL = f"""
WITH bought AS (SELECT DISTINCT o.customer_id, o.order_date, b.brand_name
                FROM store_orders o JOIN {_LINES} l ON l.order_id = o.order_id
                JOIN products p ON p.product_id = l.product_id JOIN brands b ON b.brand_id = p.brand_id
                WHERE o.customer_id IS NOT NULL),
days AS (SELECT customer_id, order_date, LEAD(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date
         FROM (SELECT DISTINCT customer_id, order_date FROM bought))
SELECT x.brand_name AS from_brand, y.brand_name AS to_brand, COUNT(*) AS steps, COUNT(DISTINCT d.customer_id) AS customers,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY x.brand_name) AS share
FROM days d JOIN bought x ON x.customer_id = d.customer_id AND x.order_date = d.order_date
JOIN bought y ON y.customer_id = d.customer_id AND y.order_date = d.next_date
GROUP BY x.brand_name, y.brand_name
"""

# Every order against every day on which it waits.
OPEN_ORDER_BACKLOG_SQL = """
SELECT s.store_id, CAST(d.day AS DATE) AS day, COUNT(o.order_id) AS open_orders,
       COUNT(o.order_id) FILTER (WHERE o.required_date < d.day) AS overdue_orders, MIN(o.order_date) AS oldest_order_date
FROM stores s CROSS JOIN generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) d(day)
LEFT JOIN store_orders o ON o.store_id = s.store_id AND o.order_date <= d.day AND o.order_status <> 3
     AND (o.shipped_date > d.day OR o.shipped_date IS NULL AND o.order_status <> 4)
GROUP BY s.store_id, d.day
"""

CUSTOMER_VALUE_SCORES_SQL = f"""
WITH v AS (SELECT o.customer_id, MAX(o.order_date) AS last_order_date, COUNT(DISTINCT o.order_id) AS orders,
                  COALESCE(SUM(l.quantity * l.list_price * (1 - l.discount)), 0) AS net_value
           FROM store_orders o LEFT JOIN {_LINES} l ON l.order_id = o.order_id
           WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id)
SELECT customer_id, last_order_date, orders, CAST(net_value AS DECIMAL(38,4)) AS net_value,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_order_date) - 1) // COUNT(*) OVER () AS INT) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY orders) - 1) // COUNT(*) OVER () AS INT) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY net_value) - 1) // COUNT(*) OVER () AS INT) AS value_score
FROM v
"""
