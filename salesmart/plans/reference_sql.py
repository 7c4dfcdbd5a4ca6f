"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is a complete query over the raw exports registered as views
under their table names (``transactions``, ``stands``, ``menu``,
``pos_lines``, ``staged_csv``, ``extract_state``, ``sale_exports``), written the obvious
single-machine way: global windows, ``QUALIFY`` and ``row_number()``.  The
tests run them on small exports and compare with the distributed jobs, which
reach the same results without any global ordering.  "File order" is the scan
order of a view, ``row_number() OVER ()``.
"""

# Shared definitions: first row per id in file order, parsed times, clean sales, catalog dimensions.
STAR_CTES = r"""
WITH tx AS (
    SELECT *, row_number() OVER () AS file_order FROM transactions
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                THEN TRY_CAST(timestamp AS TIMESTAMP) END AS instant
    FROM tx
),
firsts AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_id) AS id_rows FROM parsed
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_order) = 1
),
sales AS (
    SELECT transaction_id, instant AS timestamp, vendor_id, product_id, quantity,
           CAST(amount AS DECIMAL(18,2)) AS amount
    FROM firsts WHERE instant IS NOT NULL
),
dim_vendor AS (
    SELECT vendor_id, vendor_name FROM (SELECT *, row_number() OVER () AS file_order FROM stands)
    QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY file_order) = 1
),
dim_product AS (
    SELECT product_id, product_name, CAST(price AS DECIMAL(18,2)) AS price
    FROM (SELECT *, row_number() OVER () AS file_order FROM menu)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_order) = 1
),
dim_time AS (
    SELECT row_number() OVER (ORDER BY instant) AS time_id, instant AS timestamp,
           CAST(hour(instant) AS INT) AS hour, CAST(day(instant) AS INT) AS day,
           CAST(month(instant) AS INT) AS month, CAST(year(instant) AS INT) AS year
    FROM (SELECT DISTINCT instant FROM parsed WHERE instant IS NOT NULL)
),
fact_sales AS (
    SELECT row_number() OVER (ORDER BY s.transaction_id) AS sale_id, s.transaction_id, s.vendor_id, s.product_id,
           t.time_id, s.quantity, s.amount
    FROM sales s JOIN dim_time t ON s.timestamp = t.timestamp
),
cursor_now AS (
    SELECT COALESCE(TRY_CAST(NULLIF(trim(arg_max(cursor_text, run_id), ' ' || chr(9) || chr(13) || chr(10)), '') AS BIGINT), 0) AS cursor
    FROM extract_state
)
"""

SLICE_ROWS_SQL = STAR_CTES + "SELECT transaction_id, timestamp, vendor_id, product_id, quantity, amount FROM sales"

DATE_BOUNDS_SQL = STAR_CTES + "SELECT MIN(CAST(timestamp AS DATE)) AS dmin, MAX(CAST(timestamp AS DATE)) AS dmax FROM dim_time"

VENDOR_OPTIONS_SQL = STAR_CTES + "SELECT vendor_id, vendor_name FROM dim_vendor"

PRODUCT_OPTIONS_SQL = STAR_CTES + "SELECT product_id, product_name FROM dim_product"

ROW_COUNTS_SQL = STAR_CTES + """
SELECT 'dim_vendor' AS table_name, COUNT(*) AS row_count FROM dim_vendor
UNION ALL SELECT 'dim_product', COUNT(*) FROM dim_product
UNION ALL SELECT 'dim_time', COUNT(*) FROM dim_time
UNION ALL SELECT 'fact_sales', COUNT(*) FROM sales
"""

LABELLED_ROW_COUNTS_SQL = STAR_CTES + """
SELECT CASE table_name WHEN 'dim_vendor' THEN 'Registered vendors' WHEN 'dim_product' THEN 'Menu items in catalog'
            WHEN 'dim_time' THEN 'Distinct clock times in history' WHEN 'fact_sales' THEN 'Individual sale lines'
            ELSE table_name END AS "Area", row_count AS "Rows"
FROM (
    SELECT 'dim_vendor' AS table_name, COUNT(*) AS row_count FROM dim_vendor
    UNION ALL SELECT 'dim_product', COUNT(*) FROM dim_product
    UNION ALL SELECT 'dim_time', COUNT(*) FROM dim_time
    UNION ALL SELECT 'fact_sales', COUNT(*) FROM sales
)
"""

KPI_TOTAL_REVENUE_SQL = STAR_CTES + "SELECT CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS total_revenue FROM sales"

KPI_TOTAL_TRANSACTIONS_SQL = STAR_CTES + "SELECT COUNT(*) AS total_transactions FROM sales"

KPI_AVERAGE_TICKET_SQL = STAR_CTES + """
SELECT COALESCE(CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0), 0.0) AS average_ticket FROM sales
"""

KPI_ACTIVE_VENDORS_SQL = STAR_CTES + "SELECT COUNT(DISTINCT vendor_id) AS active_vendors FROM sales"

SALES_SNAPSHOT_SQL = STAR_CTES + """
SELECT total_revenue, total_transactions, average_ticket, active_vendors,
       '$' || format('{:,.2f}', total_revenue) AS revenue_text,
       format('{:,}', total_transactions) AS transactions_text,
       '$' || format('{:,.2f}', average_ticket) AS ticket_text,
       format('{:,}', active_vendors) AS vendors_text
FROM (
    SELECT CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS total_revenue, COUNT(*) AS total_transactions,
           COALESCE(CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0), 0.0) AS average_ticket,
           COUNT(DISTINCT vendor_id) AS active_vendors
    FROM sales
)
"""

RECENT_SALES_SQL = STAR_CTES + """
SELECT s.transaction_id, s.timestamp, v.vendor_name, p.product_name, s.quantity, CAST(s.amount AS DOUBLE) AS amount
FROM sales s JOIN dim_vendor v USING (vendor_id) JOIN dim_product p USING (product_id)
ORDER BY s.transaction_id DESC LIMIT 20
"""

LABELLED_RECENT_SALES_SQL = STAR_CTES + """
SELECT s.transaction_id AS "Transaction id", s.timestamp AS "Timestamp", v.vendor_name AS "Vendor name",
       p.product_name AS "Product name", s.quantity AS "Quantity", CAST(s.amount AS DOUBLE) AS "Amount"
FROM sales s JOIN dim_vendor v USING (vendor_id) JOIN dim_product p USING (product_id)
ORDER BY s.transaction_id DESC LIMIT 20
"""

REVENUE_BY_DAY_SQL = STAR_CTES + """
SELECT strftime(CAST(timestamp AS DATE), '%Y-%m-%d') AS period, CAST(SUM(amount) AS DOUBLE) AS revenue
FROM sales GROUP BY 1 ORDER BY 1
"""

REVENUE_TIMELINE_SQL = STAR_CTES + """
SELECT CAST(timestamp AS DATE) AS period, CAST(SUM(amount) AS DOUBLE) AS revenue FROM sales GROUP BY 1 ORDER BY 1
"""

REVENUE_BY_HOUR_SQL = STAR_CTES + """
SELECT CAST(hour(timestamp) AS INT) AS hour, COUNT(*) AS sales, CAST(SUM(amount) AS DOUBLE) AS revenue
FROM sales GROUP BY 1 ORDER BY 1
"""

TOP_VENDORS_SQL = STAR_CTES + """
SELECT v.vendor_id, v.vendor_name, CAST(SUM(s.amount) AS DOUBLE) AS revenue
FROM sales s JOIN dim_vendor v USING (vendor_id) GROUP BY v.vendor_id, v.vendor_name
ORDER BY revenue DESC NULLS LAST, v.vendor_id
"""

TOP_PRODUCTS_SQL = STAR_CTES + """
SELECT p.product_id, p.product_name, CAST(SUM(s.amount) AS DOUBLE) AS revenue
FROM sales s JOIN dim_product p USING (product_id) GROUP BY p.product_id, p.product_name
ORDER BY revenue DESC NULLS LAST, p.product_id
"""

VENDOR_PRODUCT_REVENUE_SQL = STAR_CTES + """
SELECT v.vendor_id, v.vendor_name, p.product_id, p.product_name, CAST(SUM(s.amount) AS DOUBLE) AS revenue
FROM sales s JOIN dim_vendor v USING (vendor_id) JOIN dim_product p USING (product_id)
GROUP BY v.vendor_id, v.vendor_name, p.product_id, p.product_name
"""

VENDOR_DAILY_REVENUE_SQL = STAR_CTES + """
SELECT v.vendor_id, v.vendor_name, CAST(s.timestamp AS DATE) AS day, COUNT(*) AS sales,
       CAST(SUM(s.amount) AS DOUBLE) AS revenue
FROM sales s JOIN dim_vendor v USING (vendor_id) GROUP BY 1, 2, 3
"""

VENDOR_SCORECARD_SQL = STAR_CTES + """
SELECT v.vendor_id, v.vendor_name, CAST(SUM(s.amount) AS DOUBLE) AS revenue, COUNT(*) AS sales,
       CAST(SUM(s.amount) AS DOUBLE) / NULLIF(COUNT(s.amount), 0) AS average_ticket,
       COUNT(DISTINCT s.product_id) AS products, MIN(s.timestamp) AS first_sale, MAX(s.timestamp) AS last_sale
FROM sales s JOIN dim_vendor v USING (vendor_id) GROUP BY 1, 2
"""

VENDOR_HOURLY_REVENUE_SQL = STAR_CTES + """
SELECT v.vendor_id, v.vendor_name, CAST(hour(s.timestamp) AS INT) AS hour, COUNT(*) AS sales,
       CAST(SUM(s.amount) AS DOUBLE) AS revenue
FROM sales s JOIN dim_vendor v USING (vendor_id) GROUP BY 1, 2, 3
"""

PEAK_HOURS_SQL = STAR_CTES + """
SELECT day, hour, sales, revenue FROM (
    SELECT CAST(timestamp AS DATE) AS day, CAST(hour(timestamp) AS INT) AS hour, COUNT(*) AS sales,
           CAST(SUM(amount) AS DOUBLE) AS revenue
    FROM sales GROUP BY 1, 2
) QUALIFY row_number() OVER (PARTITION BY day ORDER BY revenue DESC NULLS LAST, hour) = 1
ORDER BY day
"""

SEASON_TOTALS_SQL = STAR_CTES + """
SELECT CAST(year(timestamp) AS INT) AS year, CAST(COALESCE(SUM(amount), 0) AS DOUBLE) AS total_revenue,
       COUNT(*) AS total_transactions,
       COALESCE(CAST(SUM(amount) AS DOUBLE) / NULLIF(COUNT(amount), 0), 0.0) AS average_ticket,
       COUNT(DISTINCT vendor_id) AS active_vendors
FROM sales GROUP BY 1 ORDER BY 1
"""

LOAD_DIM_VENDOR_SQL = STAR_CTES + "SELECT vendor_id, vendor_name FROM dim_vendor"

LOAD_DIM_PRODUCT_SQL = STAR_CTES + "SELECT product_id, product_name, price FROM dim_product"

LOAD_DIM_TIME_SQL = STAR_CTES + "SELECT time_id, timestamp, hour, day, month, year FROM dim_time"

ASSIGN_SALE_KEYS_SQL = """
SELECT transaction_id, row_number() OVER (ORDER BY transaction_id) AS sale_id
FROM (SELECT DISTINCT transaction_id FROM transactions)
"""

LOAD_FACT_SALES_SQL = STAR_CTES + "SELECT * FROM fact_sales"

LOAD_STAR_SQL = STAR_CTES + """
SELECT 'dim_vendor' AS table_name, COUNT(*) AS first_run, 0 AS second_run FROM dim_vendor
UNION ALL SELECT 'dim_product', COUNT(*), 0 FROM dim_product
UNION ALL SELECT 'dim_time', COUNT(*), 0 FROM dim_time
UNION ALL SELECT 'fact_sales', COUNT(*), 0 FROM sales
"""

STAR_INTEGRITY_SQL = STAR_CTES + """
SELECT 'dup_sale_id' AS check_name, 0 AS violations
UNION ALL SELECT 'dup_transaction_id', 0
UNION ALL SELECT 'dup_time_id', 0
UNION ALL SELECT 'dup_timestamp', 0
UNION ALL SELECT 'unresolved_time', 0
UNION ALL SELECT 'orphan_vendor', COUNT(*) FROM sales WHERE vendor_id IS NULL OR vendor_id NOT IN (SELECT vendor_id FROM dim_vendor)
UNION ALL SELECT 'orphan_product', COUNT(*) FROM sales WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product)
"""

REJECTED_SALES_SQL = STAR_CTES + """
SELECT CASE WHEN timestamp IS NULL THEN 'null_time' ELSE 'bad_time' END AS reason, COUNT(*) AS ids, SUM(id_rows) AS rows
FROM firsts WHERE instant IS NULL GROUP BY 1
"""

NORMALIZE_TIMESTAMPS_SQL = STAR_CTES + "SELECT timestamp AS text, any_value(instant) AS parsed, COUNT(*) AS rows FROM parsed GROUP BY 1"

DEDUPE_TRANSACTIONS_SQL = STAR_CTES + """
SELECT f.transaction_id, f.timestamp, f.vendor_id, f.product_id, f.quantity, f.amount, f.id_rows AS copies,
       d.n_distinct > 1 AS differing
FROM firsts f JOIN (
    SELECT transaction_id, COUNT(DISTINCT (timestamp, vendor_id, product_id, quantity, amount)) AS n_distinct
    FROM transactions GROUP BY 1
) d USING (transaction_id)
"""

DEDUPE_CATALOG_SQL = """
WITH s AS (SELECT *, row_number() OVER () AS file_order FROM stands),
     m AS (SELECT *, CAST(price AS DECIMAL(18,2)) AS cents, row_number() OVER () AS file_order FROM menu)
SELECT 'vendor' AS kind, vendor_id AS id, vendor_name AS name, CAST(NULL AS DECIMAL(18,2)) AS price,
       count(*) OVER (PARTITION BY vendor_id) AS copies,
       count(DISTINCT (vendor_name,)) OVER (PARTITION BY vendor_id) > 1 AS conflicting
FROM s QUALIFY row_number() OVER (PARTITION BY vendor_id ORDER BY file_order) = 1
UNION ALL
SELECT 'product', product_id, product_name, cents, count(*) OVER (PARTITION BY product_id),
       count(DISTINCT (product_name, cents)) OVER (PARTITION BY product_id) > 1
FROM m QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_order) = 1
"""

ORPHAN_SALES_SQL = STAR_CTES + """
SELECT transaction_id, vendor_id, product_id, amount,
       vendor_id IS NULL OR vendor_id NOT IN (SELECT vendor_id FROM stands WHERE vendor_id IS NOT NULL) AS unknown_vendor,
       product_id IS NULL OR product_id NOT IN (SELECT product_id FROM menu WHERE product_id IS NOT NULL) AS unknown_product
FROM sales
WHERE vendor_id IS NULL OR vendor_id NOT IN (SELECT vendor_id FROM stands WHERE vendor_id IS NOT NULL)
   OR product_id IS NULL OR product_id NOT IN (SELECT product_id FROM menu WHERE product_id IS NOT NULL)
"""

AMOUNT_MISMATCHES_SQL = STAR_CTES + """
SELECT s.transaction_id, s.product_id, s.quantity, s.amount, p.price,
       CAST(s.quantity * p.price AS DECIMAL(18,2)) AS expected,
       CAST(s.amount - CAST(s.quantity * p.price AS DECIMAL(18,2)) AS DECIMAL(18,2)) AS difference
FROM sales s JOIN dim_product p USING (product_id)
WHERE s.quantity IS NOT NULL AND s.amount IS NOT NULL AND p.price IS NOT NULL
  AND s.amount <> CAST(s.quantity * p.price AS DECIMAL(18,2))
"""

SCAN_TRANSACTIONS_SQL = "SELECT transaction_id, timestamp, vendor_id, product_id, quantity, amount FROM transactions"

EXTRACT_INCREMENTAL_SQL = (
    "SELECT transaction_id, timestamp, vendor_id, product_id, quantity, amount FROM transactions "
    "WHERE transaction_id > 0 ORDER BY transaction_id"
)

STAGED_BATCH_SQL = """
SELECT transaction_id, NULLIF(timestamp, '') AS timestamp, vendor_id, product_id, quantity, amount
FROM transactions WHERE transaction_id > 0
"""

EXTRACT_JOB_SQL = STAR_CTES + """
SELECT transaction_id, timestamp, vendor_id, product_id, quantity, amount FROM transactions
WHERE transaction_id > (SELECT cursor FROM cursor_now) ORDER BY transaction_id
"""

EXTRACT_AFTER_CRASH_SQL = STAR_CTES + """
SELECT transaction_id, NULLIF(timestamp, '') AS timestamp, vendor_id, product_id, quantity, amount FROM transactions
WHERE transaction_id > (SELECT cursor FROM cursor_now)
"""

EXTRACT_WATERMARK_SQL = STAR_CTES + """
SELECT c.cursor AS cursor_before, COUNT(t.transaction_id) AS rows_extracted,
       COALESCE(MAX(t.transaction_id), c.cursor) AS cursor_after
FROM cursor_now c LEFT JOIN transactions t ON t.transaction_id > c.cursor GROUP BY c.cursor
"""

ELT_CYCLE_SQL = STAR_CTES + """
SELECT (SELECT COUNT(*) FROM transactions WHERE transaction_id > c.cursor) AS rows_extracted,
       c.cursor AS cursor_before,
       COALESCE((SELECT MAX(transaction_id) FROM transactions WHERE transaction_id > c.cursor), c.cursor) AS cursor_after,
       (SELECT COUNT(*) FROM sales) AS sales_loaded,
       (SELECT COUNT(*) FROM firsts WHERE instant IS NULL) AS rejected
FROM cursor_now c
"""

CURSOR_HISTORY_SQL = """
SELECT run_id, run_at, cursor, COALESCE(cursor < lag(cursor) OVER (ORDER BY run_id), false) AS reset
FROM (
    SELECT DISTINCT run_id, run_at,
           COALESCE(TRY_CAST(NULLIF(trim(cursor_text, ' ' || chr(9) || chr(13) || chr(10)), '') AS BIGINT), 0) AS cursor
    FROM extract_state
)
ORDER BY run_id
"""

SETUP_DATABASE_SQL = """
SELECT 'vendors' AS table_name, COUNT(DISTINCT vendor_id) AS row_count FROM stands
UNION ALL SELECT 'products', COUNT(DISTINCT product_id) FROM menu
UNION ALL SELECT 'transactions', 0
UNION ALL SELECT 'dim_vendor', 0
UNION ALL SELECT 'dim_product', 0
UNION ALL SELECT 'dim_time', 0
UNION ALL SELECT 'fact_sales', 0
"""

SEED_CATALOG_SQL = STAR_CTES + """
SELECT 'vendor' AS kind, vendor_id AS id, vendor_name AS name, CAST(NULL AS DECIMAL(18,2)) AS price FROM dim_vendor
UNION ALL SELECT 'product', product_id, product_name, price FROM dim_product
"""

PRICE_SALE_LINES_SQL = STAR_CTES + """
SELECT l.line_id, l.vendor_id, l.product_id, l.quantity, p.price, CAST(l.quantity * p.price AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT * FROM pos_lines) l JOIN dim_product p USING (product_id)
WHERE p.price IS NOT NULL
"""

SALE_GENERATOR_SQL = STAR_CTES + """
SELECT (SELECT MAX(transaction_id) FROM transactions) + row_number() OVER (ORDER BY l.rung_at, l.line_id) AS transaction_id,
       l.line_id, strftime(l.rung_at, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp, l.vendor_id, l.product_id, l.quantity,
       CAST(l.quantity * p.price AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT * FROM pos_lines) l JOIN dim_product p USING (product_id)
WHERE p.price IS NOT NULL
"""

APPEND_TRANSACTIONS_SQL = """
SELECT transaction_id, timestamp, vendor_id, product_id, quantity, amount FROM transactions
UNION ALL
SELECT transaction_id, timestamp, vendor_id, product_id, quantity, CAST(amount AS DOUBLE) FROM (
""" + SALE_GENERATOR_SQL + """
)
"""

# Staged line parsing: strip one CR, split on commas, unquote, type-check.
STAGED_LINES_CTES = r"""
WITH l AS (
    SELECT file_name, line_no,
           CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line
    FROM staged_csv
),
f AS (
    SELECT *, string_split(line, ',') AS parts FROM l
),
u AS (
    SELECT *, len(parts) AS n,
           list_transform(parts, lambda x: CASE WHEN length(x) >= 2 AND prefix(x, '"') AND suffix(x, '"')
                                           THEN x[2:length(x) - 1] ELSE x END) AS v
    FROM f
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(v[1], '-?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS transaction_id,
           CASE WHEN regexp_full_match(v[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                THEN TRY_CAST(v[2] AS TIMESTAMP) END AS timestamp,
           CASE WHEN regexp_full_match(v[3], '-?[0-9]+') THEN TRY_CAST(v[3] AS BIGINT) END AS vendor_id,
           CASE WHEN regexp_full_match(v[4], '-?[0-9]+') THEN TRY_CAST(v[4] AS BIGINT) END AS product_id,
           CASE WHEN regexp_full_match(v[5], '-?[0-9]+') THEN TRY_CAST(v[5] AS INT) END AS quantity,
           CASE WHEN regexp_full_match(v[6], '-?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN TRY_CAST(v[6] AS DECIMAL(18,2)) END AS amount
    FROM u
),
classified AS (
    SELECT *,
           CASE WHEN line_no = 1 AND line = 'transaction_id,timestamp,vendor_id,product_id,quantity,amount' THEN 'header'
                WHEN n <> 6 THEN 'fields'
                WHEN transaction_id IS NULL THEN 'id'
                WHEN timestamp IS NULL THEN 'time'
                WHEN (v[3] <> '' AND vendor_id IS NULL) OR (v[4] <> '' AND product_id IS NULL)
                  OR (v[5] <> '' AND quantity IS NULL) OR (v[6] <> '' AND amount IS NULL) THEN 'number'
           END AS reason
    FROM typed
)
"""

READ_STAGING_CSV_SQL = STAGED_LINES_CTES + """
SELECT file_name, line_no, transaction_id, timestamp, vendor_id, product_id, quantity, amount
FROM classified WHERE reason IS NULL
"""

STAGING_QUARANTINE_SQL = STAGED_LINES_CTES + """
SELECT file_name, line_no, line, reason FROM classified WHERE reason IS NOT NULL AND reason <> 'header'
"""

DUPLICATE_STAGED_BATCHES_SQL = STAGED_LINES_CTES + """,
sets AS (
    SELECT file_name, list_sort(list(DISTINCT transaction_id)) AS ids, COUNT(DISTINCT transaction_id) AS sales
    FROM classified WHERE reason IS NULL GROUP BY file_name
)
SELECT file_name, first_file, sales FROM (
    SELECT file_name, sales, min(file_name) OVER (PARTITION BY ids) AS first_file FROM sets
) WHERE file_name <> first_file
"""

LOAD_FROM_STAGING_SQL = STAGED_LINES_CTES + """,
winners AS (
    SELECT * FROM classified WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1
),
times AS (
    SELECT timestamp, row_number() OVER (ORDER BY timestamp) AS time_id FROM (SELECT DISTINCT timestamp FROM winners)
)
SELECT row_number() OVER (ORDER BY w.transaction_id) AS sale_id, w.transaction_id, w.vendor_id, w.product_id,
       t.time_id, w.quantity, w.amount
FROM winners w JOIN times t USING (timestamp)
"""

MISSED_CORRECTIONS_SQL = r"""
WITH versions AS (
    SELECT *, CAST(amount AS DECIMAL(18,2)) AS cents,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                THEN TRY_CAST(timestamp AS TIMESTAMP) END AS instant,
           row_number() OVER (PARTITION BY transaction_id ORDER BY export_no, row_no) AS from_first,
           row_number() OVER (PARTITION BY transaction_id ORDER BY export_no DESC, row_no DESC) AS from_last
    FROM sale_exports
)
SELECT f.transaction_id, f.instant IS NOT NULL AS in_star, f.instant AS first_time, l.instant AS last_time,
       f.vendor_id IS DISTINCT FROM l.vendor_id AS vendor_changed,
       f.product_id IS DISTINCT FROM l.product_id AS product_changed,
       f.quantity IS DISTINCT FROM l.quantity AS quantity_changed,
       f.cents AS first_amount, l.cents AS last_amount
FROM versions f JOIN versions l ON f.transaction_id = l.transaction_id AND f.from_first = 1 AND l.from_last = 1
WHERE f.instant IS DISTINCT FROM l.instant OR f.vendor_id IS DISTINCT FROM l.vendor_id
   OR f.product_id IS DISTINCT FROM l.product_id OR f.quantity IS DISTINCT FROM l.quantity
   OR f.cents IS DISTINCT FROM l.cents
"""

PRODUCT_PRICE_HISTORY_SQL = STAR_CTES + """,
used AS (
    SELECT product_id, CAST(timestamp AS DATE) AS day,
           CAST(sign(amount) * floor((200 * abs(amount) + quantity) / (2 * quantity)) / 100 AS DECIMAL(18,2)) AS unit_price
    FROM sales WHERE product_id IS NOT NULL AND quantity > 0 AND amount IS NOT NULL
),
counted AS (SELECT product_id, day, unit_price, count(*) AS n FROM used GROUP BY ALL),
daily AS (
    SELECT *, sum(n) OVER (PARTITION BY product_id, day) AS day_sales FROM counted
    QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY n DESC, unit_price) = 1
),
periods AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
              - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY day) AS period
    FROM daily
)
SELECT product_id, min(day) AS valid_from, max(day) AS valid_to, unit_price, CAST(sum(day_sales) AS BIGINT) AS sales
FROM periods GROUP BY product_id, unit_price, period
"""

LOAD_EXPORT_FILES_SQL = r"""
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                   THEN TRY_CAST(timestamp AS TIMESTAMP) END AS instant
    FROM sale_exports
),
firsts AS (
    SELECT export_no, count(instant) AS new_sales, count(*) - count(instant) AS new_rejected,
           CAST(COALESCE(sum(CASE WHEN instant IS NOT NULL THEN CAST(amount AS DECIMAL(18,2)) END), 0) AS DOUBLE) AS revenue
    FROM (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY export_no, row_no) = 1)
    GROUP BY export_no
)
SELECT e.export_no, e.n AS rows, COALESCE(f.new_sales, 0) AS new_sales, COALESCE(f.new_rejected, 0) AS new_rejected,
       e.ids - COALESCE(f.new_sales + f.new_rejected, 0) AS known_ids, COALESCE(f.revenue, 0.0) AS revenue
FROM (SELECT export_no, count(*) AS n, count(DISTINCT transaction_id) AS ids FROM sale_exports GROUP BY export_no) e
LEFT JOIN firsts f USING (export_no)
"""

FIRST_EXPORTED_SALES_SQL = r"""
SELECT transaction_id, instant AS timestamp, vendor_id, product_id, quantity, CAST(amount AS DECIMAL(18,2)) AS amount
FROM (
    SELECT *, CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                   THEN TRY_CAST(timestamp AS TIMESTAMP) END AS instant
    FROM sale_exports QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY export_no, row_no) = 1
) WHERE instant IS NOT NULL
"""

FILTERED_PAGE_SQL = STAR_CTES + """,
slice AS (SELECT * FROM sales WHERE CAST(timestamp AS DATE) BETWEEN DATE '2025-08-21' AND DATE '2025-09-01'),
by_vendor AS (SELECT vendor_id, vendor_name, CAST(sum(amount) AS DOUBLE) AS revenue
              FROM slice JOIN dim_vendor USING (vendor_id) GROUP BY ALL),
by_product AS (SELECT product_id, product_name, CAST(sum(amount) AS DOUBLE) AS revenue
               FROM slice JOIN dim_product USING (product_id) GROUP BY ALL),
page (panel, position, metric, transaction_id, timestamp, vendor_id, vendor_name, product_id, product_name, quantity, value) AS (
    SELECT 'kpi', 1, 'total_revenue', NULL, NULL, NULL, NULL, NULL, NULL, NULL, CAST(COALESCE(sum(amount), 0) AS DOUBLE) FROM slice
    UNION ALL SELECT 'kpi', 2, 'total_transactions', NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(*) FROM slice
    UNION ALL SELECT 'kpi', 3, 'average_ticket', NULL, NULL, NULL, NULL, NULL, NULL, NULL,
                     COALESCE(CAST(sum(amount) AS DOUBLE) / NULLIF(count(amount), 0), 0.0) FROM slice
    UNION ALL SELECT 'kpi', 4, 'active_vendors', NULL, NULL, NULL, NULL, NULL, NULL, NULL, count(DISTINCT vendor_id) FROM slice
    UNION ALL (SELECT 'recent_sales', row_number() OVER (ORDER BY transaction_id DESC), NULL, transaction_id, timestamp,
                      NULL, vendor_name, NULL, product_name, quantity, CAST(amount AS DOUBLE)
               FROM slice JOIN dim_vendor USING (vendor_id) JOIN dim_product USING (product_id)
               ORDER BY transaction_id DESC LIMIT 20)
    UNION ALL SELECT 'revenue_by_day', row_number() OVER (ORDER BY CAST(timestamp AS DATE)),
                     strftime(CAST(timestamp AS DATE), '%Y-%m-%d'), NULL, NULL, NULL, NULL, NULL, NULL, NULL,
                     CAST(sum(amount) AS DOUBLE) FROM slice GROUP BY CAST(timestamp AS DATE)
    UNION ALL SELECT 'top_vendors', row_number() OVER (ORDER BY revenue DESC NULLS LAST, vendor_id), NULL, NULL, NULL,
                     vendor_id, vendor_name, NULL, NULL, NULL, revenue FROM by_vendor
    UNION ALL SELECT 'top_products', row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id), NULL, NULL, NULL,
                     NULL, NULL, product_id, product_name, NULL, revenue FROM by_product
    UNION ALL SELECT 'vendor_product_revenue', NULL, NULL, NULL, NULL, vendor_id, vendor_name, product_id, product_name, NULL,
                     CAST(sum(amount) AS DOUBLE)
              FROM slice JOIN dim_vendor USING (vendor_id) JOIN dim_product USING (product_id) GROUP BY ALL
)
SELECT * FROM page
"""

BACKFILL_TILL_SEASONS_SQL = STAR_CTES + """,
lines AS (SELECT DISTINCT * FROM pos_lines),
seasons AS (
    SELECT CAST(year(rung_at) AS INT) AS season, count(DISTINCT line_id) AS lines, count(price) AS appended,
           CAST(COALESCE(sum(CASE WHEN price IS NOT NULL THEN quantity * price END), 0) AS DOUBLE) AS revenue
    FROM lines LEFT JOIN dim_product USING (product_id) GROUP BY season
),
added AS (SELECT *, CAST(sum(appended) OVER (ORDER BY season) AS BIGINT) AS so_far FROM seasons)
SELECT season, lines, appended, (SELECT max(transaction_id) FROM transactions) + so_far AS cursor_after,
       appended AS sales_loaded, revenue, (SELECT count(*) FROM sales) + so_far AS fact_rows
FROM added
"""

COMPACT_STAR_SQL = STAR_CTES + """
SELECT f.sale_id, f.transaction_id, t.timestamp, f.vendor_id, v.vendor_name, f.product_id, p.product_name, p.price, f.quantity, f.amount
FROM fact_sales f JOIN dim_time t USING (time_id)
LEFT JOIN dim_vendor v ON f.vendor_id = v.vendor_id LEFT JOIN dim_product p ON f.product_id = p.product_id
"""

RESET_STORE_SQL = STAR_CTES + """,
sizes AS (
    SELECT 'vendors' AS area, (SELECT COUNT(*) FROM dim_vendor) AS before, (SELECT COUNT(*) FROM dim_vendor) AS after
    UNION ALL SELECT 'products', (SELECT COUNT(*) FROM dim_product), (SELECT COUNT(*) FROM dim_product)
    UNION ALL SELECT 'transactions', (SELECT COUNT(*) FROM transactions), 0
    UNION ALL SELECT 'dim_vendor', (SELECT COUNT(*) FROM dim_vendor), 0
    UNION ALL SELECT 'dim_product', (SELECT COUNT(*) FROM dim_product), 0
    UNION ALL SELECT 'dim_time', (SELECT COUNT(*) FROM dim_time), 0
    UNION ALL SELECT 'fact_sales', (SELECT COUNT(*) FROM sales), 0
    UNION ALL SELECT 'staging', (SELECT COUNT(*) FROM transactions WHERE transaction_id > 0), 0
    UNION ALL SELECT 'cursor', (SELECT COALESCE(MAX(transaction_id), 0) FROM transactions), 0
)
SELECT * FROM sizes
"""

SEASON_TO_DATE_SQL = STAR_CTES + """,
days AS (SELECT DISTINCT CAST(timestamp AS DATE) AS day FROM sales)
SELECT d.day, CAST(COALESCE(SUM(s.amount), 0) AS DOUBLE) AS total_revenue, COUNT(*) AS total_transactions,
       COALESCE(CAST(SUM(s.amount) AS DOUBLE) / NULLIF(COUNT(s.amount), 0), 0.0) AS average_ticket,
       COUNT(DISTINCT s.vendor_id) AS active_vendors
FROM days d JOIN sales s ON CAST(s.timestamp AS DATE) BETWEEN date_trunc('year', d.day) AND d.day
GROUP BY d.day
"""

STAGE_SKIPPED_SALES_SQL = r"""
WITH firsts AS (SELECT * FROM sale_exports QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY export_no, row_no) = 1),
files AS (
    SELECT export_no, COALESCE(max(greatest(max(transaction_id), 0)) OVER (
        ORDER BY export_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS passed_by
    FROM sale_exports GROUP BY export_no
)
SELECT transaction_id, NULLIF(timestamp, '') AS timestamp, vendor_id, product_id, quantity, amount, export_no, passed_by
FROM firsts JOIN files USING (export_no) WHERE transaction_id <= passed_by
"""

APPLY_CORRECTIONS_SQL = r"""
WITH parsed AS (
    SELECT transaction_id, export_no, row_no, vendor_id, product_id, quantity, CAST(amount AS DECIMAL(18,2)) AS amount,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                THEN TRY_CAST(timestamp AS TIMESTAMP) END AS instant
    FROM sale_exports
),
firsts AS (SELECT * FROM parsed QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY export_no, row_no) = 1),
arrived AS (SELECT transaction_id, export_no FROM firsts WHERE instant IS NOT NULL),
lasts AS (
    SELECT * FROM parsed WHERE instant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY export_no DESC, row_no DESC) = 1
)
SELECT row_number() OVER (ORDER BY a.export_no NULLS LAST, l.transaction_id) AS sale_id, l.transaction_id, l.instant AS timestamp,
       l.vendor_id, l.product_id, l.quantity, l.amount,
       CASE WHEN a.transaction_id IS NULL THEN 'added'
            WHEN (l.instant, l.vendor_id, l.product_id, l.quantity, l.amount)
                 IS DISTINCT FROM (f.instant, f.vendor_id, f.product_id, f.quantity, f.amount) THEN 'changed'
            ELSE 'same' END AS change
FROM lasts l JOIN firsts f USING (transaction_id) LEFT JOIN arrived a ON a.transaction_id = l.transaction_id
"""

WITHDRAW_EXPORT_SQL = r"""
WITH parsed AS (
    SELECT transaction_id, export_no, row_no, vendor_id, product_id, quantity, CAST(amount AS DECIMAL(18,2)) AS amount,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
                THEN TRY_CAST(timestamp AS TIMESTAMP) END AS instant,
           first_value(export_no) OVER (PARTITION BY transaction_id ORDER BY export_no, row_no) = 3 AS replaced
    FROM sale_exports
)
SELECT transaction_id, export_no, instant AS timestamp, vendor_id, product_id, quantity, amount, replaced
FROM (
    SELECT * FROM parsed WHERE export_no <> 3
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY export_no, row_no) = 1
) WHERE instant IS NOT NULL
"""

MERGE_STORES_SQL = f"""
SELECT row_number() OVER (ORDER BY place, transaction_id) AS sale_id, store, transaction_id AS source_id, timestamp,
       vendor_id, product_id, quantity, amount
FROM (
    SELECT 1 AS place, 'table' AS store, * FROM ({SLICE_ROWS_SQL})
    UNION ALL SELECT 2, 'staging', * FROM ({STAGED_LINES_CTES}
        SELECT transaction_id, timestamp, vendor_id, product_id, quantity, amount FROM classified WHERE reason IS NULL
        QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY file_name, line_no) = 1)
    UNION ALL SELECT 3, 'exports', * FROM ({FIRST_EXPORTED_SALES_SQL})
)
"""
