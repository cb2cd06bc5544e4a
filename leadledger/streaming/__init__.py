"""Structured Streaming jobs that incrementally update stored tables as exports arrive.

Exports can be days or weeks late and duplicates can arrive arbitrarily far apart, so no job uses a
watermark: late data is never dropped, and state is kept on disk. Results do not depend on arrival
order or restarts.
"""
