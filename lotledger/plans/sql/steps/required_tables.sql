SELECT delivery_id, missing_files,
    count(record_no) FILTER (file_name IN ('hpd_contacts.csv', 'hpd_registrations.csv', 'pluto.csv')) AS records
FROM $stream_file_intake JOIN feed_files USING (delivery_id) LEFT JOIN $csv_string_scan USING (file_id)
GROUP BY ALL
