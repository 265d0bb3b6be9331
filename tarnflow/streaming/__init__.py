"""Structured Streaming jobs for the pipeline layers.

Each function starts a query and returns it. By default, the query processes the available data and
stops, which suits scheduled runs. Set `every` to a trigger interval, such as "1 minute", to keep it running.
"""
