"""DataFrame operators shared by the jobs: ordered scans, windows and panes,
top-N, joins, watermarks, sketches, redistribution, per-task and per-chunk
Python functions, and the user-function helpers."""
