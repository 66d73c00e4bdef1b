"""Structured Streaming jobs that incrementally update output tables as files arrive in the data folder.

Each job processes all new input and returns the output table. Rerun it with the same ``output_dir`` to resume, or set
``every`` to a trigger interval (such as '1 minute') to keep it running. Late rows are never dropped, duplicates are
counted once, and results do not depend on arrival order, batch boundaries or restarts.
"""
