-- Done moves sharing a procurement group with a company-1 sales move of January 2025 (Tokyo days).
WITH seed AS (
    SELECT DISTINCT group_id FROM stock_move
    WHERE state = 'done' AND company_id = 1 AND picking_code = 'outgoing'
      AND group_id IS NOT NULL AND group_sale_id IS NOT NULL
      AND scheduled_date >= TIMESTAMP '2024-12-31 15:00:00' AND scheduled_date < TIMESTAMP '2025-01-31 15:00:00'
)
SELECT id AS move_id, group_id, picking_code FROM stock_move
WHERE state = 'done' AND group_id IN (SELECT group_id FROM seed)
