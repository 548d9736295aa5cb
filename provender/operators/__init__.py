"""Reusable DataFrame -> DataFrame operators: row selection by key, validity
intervals and point-in-time joins, SCD2 history maintenance, sessions and checks."""
