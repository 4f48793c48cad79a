"""Column expressions shared by the operators. All are built-in Spark
expressions, so they run in the JVM and stay inside whole-stage codegen."""
