"""Fault-tolerant sinks that let a job be safely stopped and rerun at any point."""
