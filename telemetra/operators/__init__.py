"""DataFrame -> DataFrame operators: message handling, series preparation, models and reports."""
