"""Column expressions shared across jobs. All of them are evaluated in the JVM."""
