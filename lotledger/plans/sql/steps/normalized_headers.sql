SELECT file_id, headers FROM $readable_records WHERE record_no = 0
