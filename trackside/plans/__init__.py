"""Business logic for rail and weather data.

Functions that take DataFrames are composable transformations that implement the business rules.
Functions that take ``(spark, folder)`` are predefined queries that apply those transformations
to a directory of tables.
"""
