"""Jobs over stored tables: each takes (spark, location, parameters) and returns a DataFrame.

``location`` is the folder holding one ``<table>.parquet`` per table. The jobs
only compose the operators of ``reelyard.operators``; writing results is left
to the sinks in ``reelyard.sources`` so a job can be previewed, tested and
then stored.
"""
