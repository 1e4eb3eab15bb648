-- The valid lot key in the column raw_key, else null.
list_transform(
    [regexp_replace(regexp_replace(trim(raw_key, $spaces), '\.0\z', ''), '\P{Nd}', '', 'g')],
    lambda digits: CASE WHEN length(digits) <= 10 THEN nullif(lpad(digits, 10, '0'), '0000000000') END)[1]
