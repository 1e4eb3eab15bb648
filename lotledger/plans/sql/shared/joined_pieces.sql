-- Borough, block and lot in the list column pieces, each padded, as one raw key.
array_to_string(list_transform(
    list_transform(pieces, lambda piece: trim(regexp_replace(coalesce(piece, 'nan'), '\.0\n?\z', ''), $spaces)),
    lambda piece, place: repeat('0', [1, 5, 4][place] - length(piece)) || piece), '')
