"""changeflow: keyed event-log analytics on Spark.

Batch and Structured Streaming jobs over keyed logs of `(seq, key, value)`
records: text tokenizing and word counts, self-correcting preference tallies,
running account balances with exactly-once output, and purchase enrichment
from a changing profile table, either as the table stands now or as it stood
when each purchase arrived.
"""

__version__ = "0.1.0"
