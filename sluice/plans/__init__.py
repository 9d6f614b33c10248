"""The jobs. Each public query function takes ``(spark, data_dir)`` and returns a DataFrame;
``run_*`` functions also perform the job's writes."""
