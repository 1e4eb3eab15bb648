SELECT row_no, unitsres, yearbuilt FROM $cleaned_lots
