"""DataFrame operators: profiling, dedup, type detection, missing values, outliers, masking, dirt injection."""
