"""Daily weather-station observations on Spark.

Reads yearly observation archives, validates and deduplicates the readings,
merges them into a wide daily table that accepts late corrections (in batch
or as files arrive), and reports on that table: data-quality audits, station
search, Fahrenheit reports and same-calendar-day comparisons across years.
"""

__version__ = "0.1.0"
