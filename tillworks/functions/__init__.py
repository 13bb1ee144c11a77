"""Column expressions for parsing untrusted text. All of them run inside the JVM."""
