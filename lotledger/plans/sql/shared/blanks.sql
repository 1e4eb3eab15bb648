SELECT unnest(['', 'nan', 'none', 'n/a', 'null'])
