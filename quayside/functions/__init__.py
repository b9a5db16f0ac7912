"""Column expressions that use only built-in Spark functions, with no Python UDFs.

The functions in :mod:`.padding` and :mod:`.convert`, which are applied to every field of a table,
take a column name. The others take a ``Column``.
"""
