SELECT row_no, raw_key, bbl FROM $keyed_lots
