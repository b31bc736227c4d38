"""Jobs over a tables folder: each takes ``(spark, tables_dir)`` and returns its result;
``run_*`` functions also write their outputs."""
