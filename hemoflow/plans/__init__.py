"""Jobs: each takes a session and a folder of stored tables and returns a lazy
DataFrame (the query's answer); `writers` persist the tables a job changes."""
