"""Training corpus preparation: extraction, filtering, deduplication, mixing and tokenization.

Operators take and return DataFrames. They read only the specified columns, so other columns may
have any name. Columns added by an operator overwrite input columns of the same name.
Nothing else in the library depends on this package.
"""
