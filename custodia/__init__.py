"""custodia: Spark jobs over public custody records.

The package ingests booking pages (HTML or already-extracted entries),
validates and upserts them into four stored tables, and answers the
descriptive, text-classification and clustering questions asked of that
store.  Everything runs as DataFrame / Spark SQL plans; Python runs on
executors only where HTML parsing, stemming or numeric blocks need it.

Layout:
    sources/    table and page readers, the versioned table store
    functions/  column-expression builders (coercion, rules, text)
    operators/  DataFrame -> DataFrame operators
    plans/      runnable jobs over a table location
    streaming/  the streaming ingest
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
