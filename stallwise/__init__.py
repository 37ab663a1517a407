"""stallwise: reservation-marketplace analytics on Spark DataFrames.

The package turns raw exports of a parking marketplace (rentals, facilities,
searches, availability slots, venues and events) into the ledgers, features,
metrics and operator reports a data team publishes.  Every job is a function
from DataFrames (or a session and a data folder) to a DataFrame, built only
from Spark's own relational operators so Catalyst plans and distributes it.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
