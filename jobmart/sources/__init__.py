"""Sources and sinks for postings: tables, raw files, pages, topics and stores."""
