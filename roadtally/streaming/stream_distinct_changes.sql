SELECT DISTINCT change_id, received_at, op, num_acc, num_acc IS NOT NULL AND op IN ('I', 'U', 'D') AS valid
FROM rectifications
