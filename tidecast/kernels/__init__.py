"""NumPy kernels for model fitting inside Spark tasks.

Only computations that are sequential in time belong here. Each kernel is vectorised over many fits,
one per *lane* (an index along the last axis of every array). Lanes are sorted by descending series
length, so the active lanes at any time step form a leading slice.
"""
