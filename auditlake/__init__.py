"""Ingest, deliver and analyse AI platforms' audit logs, chats and agent telemetry on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
