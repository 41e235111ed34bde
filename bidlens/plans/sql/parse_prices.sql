SELECT *, {price:vendor_price} AS price
FROM (SELECT DISTINCT eval_id, vendor_price FROM vendor_evaluations)
