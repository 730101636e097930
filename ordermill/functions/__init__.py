"""Column-expression helpers shared by the jobs; all of them are Spark built-ins."""
