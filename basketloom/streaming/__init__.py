"""Structured Streaming jobs that incrementally update stored tables.

Each job reads one or two input tables as file streams and returns its stored result once all
available files are processed. Rerunning with the same ``target`` processes only new files.
"""
