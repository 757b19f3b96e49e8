"""Column expressions shared by the register's jobs (all JVM-side, no UDFs)."""
