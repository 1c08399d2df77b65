-- Documents due for the next automatic workflow step.
SELECT 'confirm_order' AS step, id AS document_id FROM sale_order WHERE state = 'draft'
UNION ALL
SELECT DISTINCT 'validate_picking', picking_id FROM stock_move
WHERE picking_state IN ('draft', 'confirmed', 'assigned') AND picking_id IS NOT NULL
UNION ALL
SELECT 'create_invoice', id FROM sale_order WHERE state IN ('sale', 'done') AND invoice_status = 'to invoice'
UNION ALL
SELECT 'validate_invoice', id FROM invoice WHERE type = 'out_invoice' AND state = 'draft'
