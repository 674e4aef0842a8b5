"""Structured Streaming versions of the monitoring and extract jobs.

Each function starts a query and returns it. With an ``interval`` such as ``"5 minutes"`` it runs
until stopped; without one it processes the available data and terminates. Restarting with the same
checkpoint folder resumes the query. There are no watermarks, so late-arriving rows always update
the results for their day.
"""
