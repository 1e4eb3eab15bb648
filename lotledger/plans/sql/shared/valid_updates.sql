SELECT DISTINCT * FROM contact_updates
WHERE contact_id IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('upsert', 'delete')
