"""Batch jobs that load delivered files into the record log, archive and warehouse."""
