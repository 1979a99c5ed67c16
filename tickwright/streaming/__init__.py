"""Structured Streaming jobs.

Each `start_*` function takes a streaming DataFrame and returns the running query. With `every`
set to a trigger interval such as "10 seconds", the query runs until it is stopped; otherwise it
processes all available data and stops. Restarting with the same checkpoint resumes the query.
"""
