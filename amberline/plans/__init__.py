"""Jobs that take a session and a folder of tables and return a report, grouped by topic.

A job with an `output_dir` publishes its tables there, replacing earlier ones, and returns what it
published; without one it uses scratch space that lasts until the application ends. Beside each topic's
`jobs.py` lie plain SQL definitions of its reports, which the tests hold the jobs to.
"""
