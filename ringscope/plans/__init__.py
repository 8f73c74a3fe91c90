"""Named queries over a folder of tables: ``fn(spark, tables_dir) -> DataFrame``.

Each plan reads the tables it needs with their declared schemas and composes
operators; parameters have the documented defaults. Plans that publish
tables write below the session's shared checkpoint folder unless given an
output folder.
"""
