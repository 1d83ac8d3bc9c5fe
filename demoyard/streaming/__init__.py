"""Streaming jobs that update tables incrementally as files arrive.

Each job processes the files that have arrived since its last run with the same output folder,
then stops and returns the table. `files_per_batch` limits the number of files per micro-batch.
"""
