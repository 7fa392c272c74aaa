-- The raw rows with empty cells and missing markers as nulls.
SELECT
    COLUMNS('^(row_seq|pulled_at)$'),
    list_filter(
        [COLUMNS(lambda name: name NOT IN ('row_seq', 'pulled_at'))],
        lambda cell: cell NOT IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        )
    )[1]
FROM inspection_rows
