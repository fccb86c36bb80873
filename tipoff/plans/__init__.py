"""End-to-end jobs and reports over a folder of landed tables.

Each report function takes ``(spark, tables_dir)`` and returns a DataFrame;
``tables_dir`` holds ``game_schedule``, ``scoreboard_feed``, ``teams`` and
``conferences`` as Parquet.
"""
