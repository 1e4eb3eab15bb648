'[' || $spaces || ']+'
