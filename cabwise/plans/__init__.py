"""Jobs: each public function with (spark, tables, ...) runs one query.

`tables` is the folder holding the input Parquet tables.  Every job is also
split into a DataFrame-to-DataFrame core that can be reused on other inputs.
"""
