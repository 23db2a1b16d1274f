"""Jobs, one per query: ``job(spark, tables_dir) -> DataFrame`` over the topic tables."""
