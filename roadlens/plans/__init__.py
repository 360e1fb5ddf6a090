"""Runnable jobs over a folder of tables, one function per query, with SQL statements of their results."""
