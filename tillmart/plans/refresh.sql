-- Rebuild the three revenue marts from the CSV folders, as one Spark SQL script. Its parameters are
-- the URLs raw_location and processed_location; `tillmart refresh --sql-script` fills them in.
-- The tables, folders and rows are those of tillmart.plans.refresh, and the two can take turns.

BEGIN
    DECLARE generation STRING DEFAULT '/g' || UNIX_MILLIS(CURRENT_TIMESTAMP()) || '-0';
    -- Dropping a managed table deletes its folder, so every table is first pointed here, at nothing.
    DECLARE nowhere STRING DEFAULT '${processed_location}/unused' || generation;

    CREATE NAMESPACE IF NOT EXISTS sales;
    CREATE NAMESPACE IF NOT EXISTS sales_processed;

    -- Each raw table is a typed view of its folder's lines. The CSV source skips the headers. The text
    -- source gives back the lines that it wrongly takes for blank, or for the header after a blank first line.
    FOR raw AS VALUES
        ('orders', ARRAY('order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'order_date', 'status')),
        ('customers', ARRAY('customer_id', 'name', 'email', 'region', 'signup_date')),
        ('products', ARRAY('product_id', 'product_name', 'unit_price', 'category'))
        AS folders(folder, columns)
    DO BEGIN
        DECLARE view_name STRING DEFAULT 'sales.' || raw.folder;
        DECLARE typed_columns STRING DEFAULT ARRAY_JOIN(TRANSFORM(raw.columns, (label, place) -> REPLACE(CASE
            WHEN label = 'quantity' THEN r"IF(@ RLIKE r'^[+-]?\d+\z', TRY_CAST(@ AS INT), NULL)"
            WHEN label = 'unit_price' THEN r"IF(@ RLIKE r'^ *[+-]?(\d++\.?\d*|\.\d+) *\z', TRY_CAST(@ AS DOUBLE), NULL)"
            WHEN label LIKE '%date' THEN r"IF(@ RLIKE r'^\d{4}-\d\d-\d\d\z', TRY_CAST(@ AS DATE), NULL)"
            ELSE r"IF(@ IN ('', r'\N'), NULL, @)"
        END, '@', 'GET(fields, ' || place || ')') || ' AS ' || label), ', ');

        BEGIN
            DECLARE EXIT HANDLER FOR WRONG_COMMAND_FOR_OBJECT_TYPE BEGIN
                EXECUTE IMMEDIATE 'ALTER TABLE IDENTIFIER(?) SET LOCATION ?' USING view_name, nowhere;
                DROP TABLE IDENTIFIER(view_name);
            END;
            DROP VIEW IF EXISTS IDENTIFIER(view_name);
        END;

        FOR lines AS VALUES ('csv'), ('text') AS sources(source) DO
            DROP TABLE IF EXISTS IDENTIFIER(view_name || '_' || lines.source);
            EXECUTE IMMEDIATE FORMAT_STRING(r"
                CREATE TABLE %s_%s (line STRING) USING %<s
                OPTIONS (recursiveFileLookup 'true', header 'true', sep '\r\r', quote '\r') LOCATION ?
            ", view_name, lines.source) USING '${raw_location}/' || raw.folder;
        END FOR;

        EXECUTE IMMEDIATE FORMAT_STRING(r"
            CREATE VIEW %s AS
            WITH numbered AS (
                SELECT _metadata.file_path, _metadata.file_block_start, MONOTONICALLY_INCREASING_ID() AS position,
                       line, line RLIKE r'[^\x00-\x20]' AS is_visible
                FROM %<s_text
            ), splits AS (
                SELECT file_block_start, MIN(position) AS first_position,
                       COLLECT_LIST((position, line)) FILTER (WHERE NOT is_visible AND TRIM(line) <> '') AS passed_over,
                       MIN((position, line)) FILTER (WHERE is_visible AND file_block_start = 0) AS taken_as_header
                FROM numbered GROUP BY file_path, file_block_start
            ), data_lines AS (
                SELECT line FROM %<s_csv
                UNION ALL
                SELECT line FROM splits
                LATERAL VIEW INLINE(ARRAY_APPEND(passed_over, taken_as_header)) AS position, line
                WHERE line IS NOT NULL AND (file_block_start > 0 OR position > first_position)
            )
            SELECT %s FROM (SELECT EXPLODE(ARRAY(SPLIT(line, ',', %d))) AS fields FROM data_lines)
        ", view_name, typed_columns, SIZE(raw.columns) + 1);
    END; END FOR;

    -- Money is added as whole cents and as millionths of a cent. Both are whole numbers, so a total
    -- does not depend on the order of addition.
    CREATE OR REPLACE TEMPORARY VIEW completed_sales AS
    SELECT order_id, customer_id, product_id, TRUNC(order_date, 'month') AS month, quantity,
           RINT(unit_price * 200) AS half_cents,
           quantity * IF(half_cents / 200 = unit_price, half_cents / 2, unit_price * 100) AS cents
    FROM sales.orders
    WHERE status = 'completed';

    -- Parsing the order files once serves all three marts, and no order row is ever shuffled.
    EXECUTE IMMEDIATE "
        INSERT OVERWRITE DIRECTORY ? USING parquet
        SELECT GROUPING(month) = 0 AS is_month, customer_id, product_id, month,
               COUNT(order_id) AS orders, SUM(quantity) AS units, COUNT(cents) AS valued,
               SUM(RINT(cents)) AS whole_cents, SUM(NANVL(RINT((cents - RINT(cents)) * 1e6), 0)) AS millionths
        FROM completed_sales
        GROUP BY GROUPING SETS ((customer_id), (product_id), (month))
    " USING '${processed_location}/subtotals' || generation;
    EXECUTE IMMEDIATE 'CREATE OR REPLACE TEMPORARY VIEW sales_subtotals USING parquet OPTIONS (path ?)'
        USING '${processed_location}/subtotals' || generation;

    -- The subtotals have a row per id and are far larger than their files, so they are never broadcast.
    CREATE OR REPLACE TEMPORARY VIEW new_revenue_by_region AS
    SELECT region, total_orders, ROUND(cents) / 100 AS total_revenue,
           ROUND(TRY_DIVIDE(cents, valued)) / 100 AS avg_order_value
    FROM (
        SELECT /*+ MERGE(sales_subtotals) */
               region, SUM(orders * listings) AS total_orders, SUM(valued * listings) AS valued,
               SUM(whole_cents * listings) + SUM(millionths * listings) / 1e6 AS cents
        FROM sales_subtotals
        JOIN (SELECT customer_id, region, COUNT(*) AS listings FROM sales.customers GROUP BY ALL) USING (customer_id)
        GROUP BY region
    );

    CREATE OR REPLACE TEMPORARY VIEW new_revenue_by_product AS
    SELECT /*+ MERGE(sales_subtotals) */
           product_id, product_name, category, SUM(units * listings) AS units_sold,
           ROUND(SUM(whole_cents * listings) + SUM(millionths * listings) / 1e6) / 100 AS total_revenue
    FROM sales_subtotals
    JOIN (SELECT product_id, product_name, category, COUNT(*) AS listings FROM sales.products GROUP BY ALL)
        USING (product_id)
    GROUP BY ALL;

    CREATE OR REPLACE TEMPORARY VIEW new_monthly_trend AS
    SELECT DATE_FORMAT(month, 'yyyy-MM') AS month, orders AS total_orders,
           ROUND(whole_cents + millionths / 1e6) / 100 AS total_revenue
    FROM sales_subtotals
    WHERE is_month;

    -- Each mart is written to a new folder. Once that is complete, its name is made anew over it,
    -- so nothing survives of an older table's columns or partitions.
    FOR mart AS VALUES
        ('revenue_by_region', 'total_revenue DESC'),
        ('revenue_by_product', 'total_revenue DESC'),
        ('monthly_trend', 'month')
        AS marts(label, ordering)
    DO BEGIN
        DECLARE mart_name STRING DEFAULT 'sales_processed.' || mart.label;
        DECLARE mart_folder STRING DEFAULT '${processed_location}/' || mart.label || generation;
        EXECUTE IMMEDIATE FORMAT_STRING("
            INSERT OVERWRITE DIRECTORY ? USING parquet OPTIONS (compression 'snappy') SELECT * FROM new_%s ORDER BY %s
        ", mart.label, mart.ordering) USING mart_folder;
        EXECUTE IMMEDIATE 'CREATE TABLE IF NOT EXISTS IDENTIFIER(?) (unused INT) USING parquet LOCATION ?'
            USING mart_name, nowhere;
        EXECUTE IMMEDIATE 'ALTER TABLE IDENTIFIER(?) SET LOCATION ?' USING mart_name, nowhere;
        DROP TABLE IDENTIFIER(mart_name);
        EXECUTE IMMEDIATE 'CREATE TABLE IDENTIFIER(?) USING parquet LOCATION ?' USING mart_name, mart_folder;
    END; END FOR;
END
