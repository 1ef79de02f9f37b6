"""Reports, detections and models that transform event DataFrames into findings."""
