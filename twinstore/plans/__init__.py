"""Jobs built from stores, functions and operators.

Each module offers DataFrame-level functions that work on any store, and
runners taking (spark, tables_dir) that apply them to the archive's tables
read from a folder of Parquet files.
"""
