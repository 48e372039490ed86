"""Jobs: each reads the station tables from a base folder and composes operators into one query.

Every job takes ``(spark, base_dir)`` plus keyword parameters with documented defaults and returns
a DataFrame.  Jobs that maintain a table (alert log, observation history, settings) also write it,
to a new run folder below the session's shared folder, and return what they wrote.
"""

from datetime import datetime

# The natural evaluation time of the stored history: the end of 2025, local station time.
DEFAULT_AS_OF = datetime(2026, 1, 1, 0, 0, 0)
