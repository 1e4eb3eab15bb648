SELECT row_no, block, regexp_replace(block, '\.0(\n?)\z', '\1') AS stripped FROM registrations
