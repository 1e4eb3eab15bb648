SELECT row_no, boro, block, lot, keyed.bbl FROM registrations JOIN $keyed_registrations keyed USING (row_no)
