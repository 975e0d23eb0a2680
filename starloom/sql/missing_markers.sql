-- The spellings of "no value".
'', 'nan', 'NaN', '-nan', '-NaN', 'NA', 'N/A', 'n/a', '<NA>', 'NULL', 'null', '#N/A', '#NA',
'#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
