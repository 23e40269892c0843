"""Readers and writers: input tables, CSV deliveries, power stores and restartable outputs."""
