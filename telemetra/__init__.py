"""Distributed ingest, cleaning, forecasting and reporting of IoT sensor telemetry on Spark.

Three sensor families share one message topic: distance (EM310), air quality (EM500) and noise
(WS302).  The package turns CSV exports into envelope messages, routes and validates messages into
reading tables and documents, prepares eight forecast series, fits and compares regressors per
series, forecasts the next 24 hours, and answers the dashboard's reporting queries.  Every step is
a DataFrame transformation; nothing is collected to the driver.
"""

__all__ = ["families"]
