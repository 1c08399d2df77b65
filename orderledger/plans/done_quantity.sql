-- Done quantity of each move from its done move lines.
WITH ml AS (
    SELECT id AS move_id, sale_line_id, purchase_line_id, state, unnest(move_lines) AS l FROM stock_move
)
SELECT move_id, CAST(sum(l.qty_done) AS DECIMAL(38, 4)) AS qty_done
FROM ml
WHERE state = 'done' AND (sale_line_id IS NOT NULL OR purchase_line_id IS NOT NULL) AND l.state = 'done'
GROUP BY move_id
