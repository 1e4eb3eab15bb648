SELECT row_no, raw.zipcode, cleaned.zipcode AS normalized FROM tax_lots raw JOIN $cleaned_lots cleaned USING (row_no)
