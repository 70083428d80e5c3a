"""DataFrame operators over the practice tables.

Every operator takes a ``Tables`` mapping first and returns a lazy DataFrame.
Nothing is collected to the driver except a few bounded figures used to plan
the work: quantile boundaries for a distributed ranking, the time range of a
batch of booking requests, and a table's largest key for a stream.
"""
