"""Column expressions. All run in the JVM and ignore the session's time zone and ANSI mode."""
