"""Named queries over a snapshot folder, each a function of `(spark, folder)`.

Each query applies operators to the snapshot's tables and defines the output columns. Queries that
can be expressed in SQL have an equivalent of the same name in `sql/`, and tests compare the two.
"""
