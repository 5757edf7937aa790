"""Column expressions. Everything here runs inside the JVM and never starts a job."""
