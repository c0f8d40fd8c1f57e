-- Total amount by vendor (rows) and payment type (columns) over every in-period row.
PIVOT (SELECT VendorID, payment_type, total_amount FROM period_trips)
ON payment_type IN (0, 1, 2, 3, 4) USING sum(total_amount) GROUP BY VendorID
