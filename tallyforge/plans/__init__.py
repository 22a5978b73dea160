"""Batch jobs, organized into one package per domain.

In each package, the topic modules define DataFrame transformations, ``queries`` binds them to a
directory of tables, and ``sql`` provides independent reference implementations for the tests.
"""
