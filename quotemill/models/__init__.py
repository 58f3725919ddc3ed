"""Models trained on the quote archive and poll cycles.

Spark aggregates the data into statistics of bounded size, such as counts per feature combination,
and the fitted model scores rows as a column expression. Training therefore takes a fixed number of
passes regardless of input size. Only clustering iterates, using MLlib on one row per series.
All models are deterministic.
"""
