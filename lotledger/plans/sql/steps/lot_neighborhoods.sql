SELECT row_no, zipcode, neighborhood FROM $prepare_lots LEFT JOIN $target_zips USING (zipcode)
