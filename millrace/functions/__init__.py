"""Column expressions. All of them run in the JVM and none causes a shuffle."""
