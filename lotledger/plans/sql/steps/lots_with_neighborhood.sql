SELECT row_no, zipcode, neighborhood FROM $prepare_lots JOIN $target_zips USING (zipcode)
