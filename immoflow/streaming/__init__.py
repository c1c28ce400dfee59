"""Structured Streaming over landed card files: the daily rerun as an
incremental file stream, first sightings of links, and running page counts.

All three read a folder of landed files with a fixed schema and run with
``trigger(availableNow=True)``: every file present is processed, progress and
state are kept in the checkpoint, and a restart on the same checkpoint only
reads files it has not committed yet.
"""
