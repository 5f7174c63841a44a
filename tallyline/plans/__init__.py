"""Jobs: the extractor, producer, consumer and query tool, and table-level queries.

Functions named after a query take ``(spark, tables_dir)``, read the named
tables of that folder (``case_reports``, ``api_pages``, ``topic_messages``,
``case_store``, ``saved_queries``) and return the query's result.  Jobs that
write working tables put them in a fresh folder under the session's shared
checkpoint folder.
"""
