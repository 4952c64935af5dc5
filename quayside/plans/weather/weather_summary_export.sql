SELECT * EXCLUDE (fetched_at) FROM week_summaries
