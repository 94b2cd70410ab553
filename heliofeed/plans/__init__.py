"""The jobs. Each takes a session and the folder of landed tables and returns a DataFrame.

``raw``: loads and per-record views; ``staging``: typed relations; ``marts``:
outlook, timeline and the full transform; ``exports``: snapshot, archive and
calendar views; ``live``: the live Kp feed; ``monitoring``: feed health and
history; ``analytics``: space-weather analyses. ``sql`` holds DuckDB
statements of what many of them return, used by the tests.
"""
