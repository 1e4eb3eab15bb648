SELECT row_no, bbl, unitsres FROM $prepare_lots WHERE unitsres BETWEEN 25 AND 120
