"""tidewater: DataFrame and Structured Streaming jobs for personal-data marts.

The library turns raw landed inputs (nested wearable exports, a revised
forecast message stream, football feed documents and salary files, scanned
mail text and model replies) into analysis-ready tables.  Every job is a
composition of Spark DataFrame operators so that Catalyst plans it, and every
job takes the folder holding its input tables as an argument.

Layout:
    sources/    readers and writers for landed tables, inboxes and streams
    functions/  column expressions (time parsing, keys, bands, redaction)
    operators/  generic DataFrame -> DataFrame operators (merge, quality,
                interval joins, statistics, nearest neighbours, models)
    plans/      the domain jobs: weather, health, mail, football, features
    streaming/  micro-batch upserts, inbox ingestion and mart refresh
"""

__version__ = "0.1.0"
