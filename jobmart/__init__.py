"""A job-postings data mart on PySpark: from stored search pages to a star schema and its dashboard."""

__version__ = "0.1.0"
