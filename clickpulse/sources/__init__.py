"""Readers and writers for the shop's data: topic records, rolled log files and
the write logs of the three lookup stores. Every reader declares its schema."""
