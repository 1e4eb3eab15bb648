SELECT row_no, bbl, zipcode FROM $prepare_lots SEMI JOIN $target_zips USING (zipcode)
