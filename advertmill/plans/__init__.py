"""Named jobs and reports. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that write results also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Most have a companion `.sql` file with the equivalent query in plain SQL.
"""
