"""Structured Streaming jobs over a landing folder.

New landing files are picked up by Spark's file source, whose checkpoint
records every file taken, so a stopped and restarted query neither skips nor
re-reads a file.  A re-sent copy under a new name is a new file and is loaded
like any other.
"""
