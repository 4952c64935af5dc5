SELECT * FROM week_summaries
