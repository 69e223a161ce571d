"""Scans and sinks.

Raw folders are read with declared schemas from their root, and folder keys
are filtered as columns, so Spark prunes Hive partitions (``ano=/mes=/uf=``)
or pushes the same filters into Parquet row groups when the keys are stored
as columns.
"""
