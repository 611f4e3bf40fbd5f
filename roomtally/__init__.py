"""roomtally: Spark jobs for short-term rental listing data.

Typing of delivered CSV extracts, loads into a nested document collection
and a star schema, the same questions answered on both models, checks
between them, and batch and streaming jobs over later update extracts.
"""
