SELECT row_no, landuse, coalesce(trim(landuse, $spaces) = '04', false) AS mixed_use_flag FROM $prepare_lots
