"""Column expressions shared by the tables and reports. All of them run inside the JVM."""
