"""Column-expression builders.  Everything here compiles to built-in Spark SQL
expressions, so it runs inside the JVM (and inside whole-stage codegen where
Spark supports it); nothing ships rows to Python."""
