"""Column expressions shared by the jobs. All use built-in Spark functions and run in the JVM."""
