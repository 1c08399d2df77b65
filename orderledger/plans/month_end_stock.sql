-- Stock on hand and its value at every month end.
WITH lines AS (
    SELECT id, company_id, product_id, picking_code, CAST(date_trunc('month', scheduled_date + INTERVAL 9 HOUR) AS DATE) AS month, unnest(move_lines) AS l
    FROM stock_move
    WHERE state = 'done' AND (sale_line_id IS NOT NULL OR purchase_line_id IS NOT NULL)
      AND picking_code IN ('incoming', 'outgoing') AND scheduled_date IS NOT NULL
), monthly AS (
    SELECT company_id, product_id, month, coalesce(sum(l.qty_done) FILTER (picking_code = 'incoming'), 0) AS received,
           coalesce(sum(l.qty_done) FILTER (picking_code = 'outgoing'), 0) AS shipped
    FROM lines WHERE l.state = 'done' GROUP BY ALL
), months AS (
    SELECT company_id, product_id, CAST(unnest(generate_series(min(month), (SELECT max(month) FROM monthly), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM monthly GROUP BY company_id, product_id
), filled AS (
    SELECT m.*, coalesce(received, 0) AS received, coalesce(shipped, 0) AS shipped FROM months m LEFT JOIN monthly USING (company_id, product_id, month)
), balances AS (
    SELECT *, CAST(sum(received - shipped) OVER (PARTITION BY company_id, product_id ORDER BY month) AS DECIMAL(21, 4)) AS on_hand FROM filled
)
SELECT b.*, on_hand * CAST(cost AS DECIMAL(16, 4)) AS value FROM balances b LEFT JOIN product p ON p.id = b.product_id
