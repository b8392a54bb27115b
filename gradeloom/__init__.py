"""Exam-result analytics on Apache Spark: from CSV exports to grades, statistics and reports."""

import sys

from pyspark import cloudpickle

from gradeloom.model import ExamTables

# Pickle the few Python functions that run in tasks by value, so executors don't need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["ExamTables"]
