"""twinstore: move and reconcile one dataset held in two stores, as Spark jobs.

A relational table (read over JDBC, or a Parquet folder) and a document
collection (MongoDB, or a JSON Lines folder) hold the same daily records.
The package copies between them with de-duplication, syncs the rows whose
key one side lacks, binds data to declared record schemas, carries calendar
dates safely through stores that only hold instants, exports and imports
text files, and reports how far the two stores agree.  Every job is a
DataFrame plan: nothing is collected to the Spark driver.
"""

from twinstore.records import (
    DAILY_TEMPERATURE,
    DOCUMENT,
    KEY,
    PAYLOAD,
    RATING,
    READINGS,
)

__all__ = ["DAILY_TEMPERATURE", "DOCUMENT", "KEY", "PAYLOAD", "RATING", "READINGS"]
