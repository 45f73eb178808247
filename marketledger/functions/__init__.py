"""Column expressions for rules shared by all jobs. All of them run natively in the JVM."""
