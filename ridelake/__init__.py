"""ridelake: a Spark-native trip and weather lake.

Raw for-hire-vehicle trip records, a zone lookup, a licence/base lookup and
scraped hourly weather text are validated, cleaned and modelled as a
five-table Parquet star schema (trip, weather, datetime, location, hvl).
Analyses answer questions about demand, revenue and trip length by weather,
time, operator and place.

Everything is expressed with DataFrame operations so that Catalyst plans the
work; nothing runs on import.
"""

__all__ = ["schemas"]
