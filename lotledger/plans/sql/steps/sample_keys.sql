SELECT unnest(['registrations', 'tax_lots']) AS feed, unnest([registration_keys, lot_keys]) AS keys FROM $join_guard
