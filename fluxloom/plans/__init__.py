"""Batch jobs. Each reads input tables, chains operators, writes its outputs and returns a DataFrame.

A job is called as `job(spark, tables)`, where `tables` is the folder of input tables. Jobs that write take an
`output` folder, which defaults to a new folder under `spark.checkpoint.dir`. Jobs that apply a saved model
take a `models` folder, which defaults to `tables`. Each `*_sql` module provides simple DuckDB SQL reference
implementations of the corresponding jobs, which the tests compare against.
"""
